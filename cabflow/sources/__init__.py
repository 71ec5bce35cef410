"""Readers and writers: raw tables, CSV text, the landed lake, warehouse tables and JDBC."""

from cabflow.sources.tables import RawTrips, read_table, table_path

__all__ = ["RawTrips", "read_table", "table_path"]
