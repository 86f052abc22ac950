"""Reading raw tick tables and storing derived tables."""

from lagscope.sources.store import TableStore, storage_root, write_hourly_clustered
from lagscope.sources.ticks import (
    CADENCE_SCHEMA,
    TICK_SCHEMA,
    SchemaMismatchError,
    read_cadence,
    read_ticks,
    scan_both_venues,
    scan_time_range,
    table_path,
)

__all__ = [
    "CADENCE_SCHEMA",
    "TICK_SCHEMA",
    "SchemaMismatchError",
    "TableStore",
    "read_cadence",
    "read_ticks",
    "scan_both_venues",
    "scan_time_range",
    "storage_root",
    "table_path",
    "write_hourly_clustered",
]
