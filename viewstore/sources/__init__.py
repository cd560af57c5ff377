"""Readers: raw hourly dumps, the partitioned store and the delivery listing."""
from viewstore.sources.dumps import (
    check_dump_file_names,
    parse_lines,
    read_dump_files,
    stamp_hour,
    valid_lines,
)
from viewstore.sources.store import LIVE_AREA, read_store, read_store_table

__all__ = [
    "LIVE_AREA",
    "check_dump_file_names",
    "parse_lines",
    "read_dump_files",
    "read_store",
    "read_store_table",
    "stamp_hour",
    "valid_lines",
]
