"""Sources and sinks: declared schemas, Parquet and CSV readers and writers."""
