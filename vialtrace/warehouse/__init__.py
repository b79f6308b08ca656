"""Table storage: plain Parquet directories, committed through a small JSON manifest.

Data files are immutable and never deleted. Each table assumes a single writer at a time.
"""
