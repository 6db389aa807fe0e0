"""Readers and writers: Parquet tables, text and delimited files, and build-once saved tables."""

from quarry.sources.files import (
    append_sorted_parquet,
    literal_table,
    materialize_once,
    read_delimited,
    read_header_csv,
    read_lines,
    read_log_files,
    read_quoted_csv,
    write_lines,
    write_single_file,
)
from quarry.sources.tables import read_table

__all__ = [
    "append_sorted_parquet",
    "literal_table",
    "materialize_once",
    "read_delimited",
    "read_header_csv",
    "read_lines",
    "read_log_files",
    "read_quoted_csv",
    "read_table",
    "write_lines",
    "write_single_file",
]
