"""The warehouse's Parquet tables in the Spark catalog, and scratch space on shared storage."""
