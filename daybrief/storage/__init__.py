"""Storage for jobs: scratch folders on shared storage and date-partitioned Parquet tables."""
