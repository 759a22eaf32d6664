"""Parquet sources and sinks for the transit tables."""

from headway.sources.sinks import read_back, sink_daily_partitions, sink_days, sink_nested, sink_table
from headway.sources.tables import (
    DEFAULT_WEEK,
    FULL_SPAN,
    MissingServiceDay,
    Period,
    TransitTables,
    as_period,
    require_service_days,
    scan_daily_files,
    scan_filtered,
    scan_parquet,
    scan_projected,
    table_path,
)

__all__ = [
    "DEFAULT_WEEK",
    "FULL_SPAN",
    "MissingServiceDay",
    "Period",
    "TransitTables",
    "as_period",
    "read_back",
    "require_service_days",
    "scan_daily_files",
    "scan_filtered",
    "scan_parquet",
    "scan_projected",
    "sink_daily_partitions",
    "sink_days",
    "sink_nested",
    "sink_table",
    "table_path",
]
