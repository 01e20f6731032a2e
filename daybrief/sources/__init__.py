"""Read event tables from files and SQL databases and validate them against declared schemas."""
