"""Readers and writers.  Jobs never open files themselves; they receive DataFrames
from these functions and hand results back to them."""
from atmos.sources.files import (
    normalize_header,
    read_csv,
    read_parquet,
    read_table,
    read_table_stream,
    write_csv,
    write_parquet,
)
from atmos.sources.topics import read_topic, read_topic_files, write_topic, write_topic_files

__all__ = [
    "normalize_header",
    "read_csv",
    "read_parquet",
    "read_table",
    "read_table_stream",
    "read_topic",
    "read_topic_files",
    "write_csv",
    "write_parquet",
    "write_topic",
    "write_topic_files",
]
