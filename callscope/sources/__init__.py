"""Readers: table loader, fixed metric schema and file stream, event logs."""
from callscope.sources.tables import read_table

__all__ = [ "read_table"]
