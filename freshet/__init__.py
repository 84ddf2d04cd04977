"""Keyed tables and incrementally maintained views on Spark and plain Parquet."""

__version__ = "0.1.0"
