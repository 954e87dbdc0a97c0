"""Named queries: each takes a SparkSession and a directory of input tables and returns a DataFrame."""
