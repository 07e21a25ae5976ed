"""Output sinks: the console and Parquet tables with idempotent writes."""
