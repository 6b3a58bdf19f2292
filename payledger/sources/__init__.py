"""Table sources and sinks: Parquet folders, the state store and databases."""
