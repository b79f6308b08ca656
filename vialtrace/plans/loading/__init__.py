"""Feed ingestion and export jobs."""
