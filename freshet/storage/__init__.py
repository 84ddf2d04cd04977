"""Storage for job results: versioned Parquet folders and catalog tables."""
