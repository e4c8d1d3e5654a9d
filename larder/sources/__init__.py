"""Sources and sinks: export-file parsing, Parquet staging and the layer-table store."""
