"""Readers: warehouse tables, change topics and relational extracts."""

from ledgerworks.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
