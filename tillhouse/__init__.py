"""Tillhouse: an incremental sales lakehouse for an online shop, on plain PySpark and Parquet."""
