"""Readers of station export files, station metadata and the landing log."""

from hazelake.sources.files import (
    register_csv_table,
    register_external,
    sanitize_header,
    scan_raw_csv,
    scan_stations_csv,
)
from hazelake.sources.tables import Lake

__all__ = ["Lake", "register_csv_table", "register_external", "sanitize_header", "scan_raw_csv", "scan_stations_csv"]
