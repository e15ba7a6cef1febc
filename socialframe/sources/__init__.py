"""Readers and writers: delimited base tables, report folders, uploads."""
from socialframe.sources.uploads import parse_upload_lines, load_upload

__all__ = [
    "parse_upload_lines",
    "load_upload",
]
