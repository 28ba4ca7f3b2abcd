"""Readers and writers: Parquet tables with column resolution and type coercion."""

from carecast.sources.tables import (
    TABLE_SPECS, ColumnSpec, load_table, read_table, resolve_columns, write_table,
)

__all__ = ["TABLE_SPECS", "ColumnSpec", "load_table", "read_table",
           "resolve_columns", "write_table"]
