"""Writers that export results to consumers outside Spark."""
