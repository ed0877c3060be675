"""Typed reads of the raw lending tables."""

from .tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
