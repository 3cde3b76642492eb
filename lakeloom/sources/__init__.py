"""File scans and the lake store."""

from lakeloom.sources.readers import (
    FORMATS,
    read_source,
    scan_csv,
    scan_json,
    scan_tsv_gz,
    stream_source,
)
from lakeloom.sources.lake import Lake, TableNotFound

__all__ = [
    "FORMATS",
    "read_source",
    "stream_source",
    "scan_csv",
    "scan_json",
    "scan_tsv_gz",
    "Lake",
    "TableNotFound",
]
