"""Event ingestion: parsing exports, partitioning by date, auditing and deduplication."""
