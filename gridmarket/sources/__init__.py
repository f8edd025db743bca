"""Sources and sinks: the table catalog, raw report files, monthly and keyed Parquet tables, and CSV exports."""
