"""Readers and writers: Parquet table folders, CSV, and JDBC targets."""

from orderlens.sources.tables import read_extract, read_orders_csv, read_star, read_table, table_path

__all__ = ["read_extract", "read_orders_csv", "read_star", "read_table", "table_path"]
