"""Sources and sinks: fixed-schema table readers, CSV import and export, Parquet export."""

from lendspark.sources.tables import lookup_table, read_table, read_tables, register_lookups, table_path, table_scan

__all__ = ["lookup_table", "read_table", "read_tables", "register_lookups", "table_path", "table_scan"]
