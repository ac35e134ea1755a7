"""Table sources and sinks."""

from bizlens.sources.tables import SCHEMAS, read_table, read_tables
from bizlens.sources.sinks import register_view, write_table

__all__ = ["SCHEMAS", "read_table", "read_tables", "write_table", "register_view"]
