"""Readers and writers for warehouse ingestion and export."""
