"""Table schemas and data I/O: Parquet, CSV, JDBC and ad-hoc SQL."""
