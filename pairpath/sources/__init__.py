"""Sources and sinks: Parquet tables, delimited text lines, staged tables and sorted text output."""
