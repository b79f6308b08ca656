"""Data quality reports, and evaluation metrics for the audit and the anomaly detectors."""
