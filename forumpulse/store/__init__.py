"""Storage layer: keyed Parquet tables and other job output directories."""
