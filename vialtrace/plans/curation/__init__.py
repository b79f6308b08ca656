"""Build current records, verdicts and alerts from published batches."""
