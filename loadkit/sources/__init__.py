"""Sources and sinks: Parquet tables, CSV, text, catalog and JDBC tables, counted loads."""
