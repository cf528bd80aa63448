"""Sources and sinks: table folders, catalog tables, zone files and exports."""

from fraudlake.sources.files import (
    TIMESTAMP_FORMAT,
    scan_csv,
    scan_json_array,
    scan_processed,
    scan_raw,
    sink_csv,
    sink_json,
    sink_parquet,
)
from fraudlake.sources.tables import read_table, scan_catalog, table_path

__all__ = [
    "TIMESTAMP_FORMAT",
    "read_table",
    "scan_catalog",
    "scan_csv",
    "scan_json_array",
    "scan_processed",
    "scan_raw",
    "sink_csv",
    "sink_json",
    "sink_parquet",
    "table_path",
]
