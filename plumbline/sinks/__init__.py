"""Output sinks: atomically updated Parquet tables and a relational result table."""
