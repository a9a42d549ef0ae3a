"""Writers: Parquet logs and snapshots, JSON lines, text lines and JDBC tables."""
