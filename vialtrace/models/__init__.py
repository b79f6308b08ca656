"""Spark ML models trained on a study's historical data and ground-truth labels."""
