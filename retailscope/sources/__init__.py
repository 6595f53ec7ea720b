"""Readers and writers: Parquet tables, CSV files and web order lines."""
from retailscope.sources.tables import read_table
from retailscope.sources.web_lines import parse_web_lines, web_records

__all__ = [ "parse_web_lines", "read_table", "web_records"]
