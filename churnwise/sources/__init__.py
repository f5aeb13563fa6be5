"""Readers and writers for the retention tables."""

from churnwise.sources.tables import (
    normalize_column_names,
    read_raw_lines,
    read_table,
    table_path,
    union_parts,
)

__all__ = [
    "normalize_column_names",
    "read_raw_lines",
    "read_table",
    "table_path",
    "union_parts",
]
