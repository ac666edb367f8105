"""Readers: project tables, text files and folder trees as DataFrames."""
from millrace.sources.tables import read_table

__all__ = [ "read_table"]
