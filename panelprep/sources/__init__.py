"""Sources and sinks: the panel tables, CSV files and raw CSV delivery lines."""

from panelprep.sources.csv import read_csv, write_csv
from panelprep.sources.feed import FEED_COLUMNS, parse_feed
from panelprep.sources.tables import (
    FEED_LINES_SCHEMA,
    HORIZON_DAYS_SCHEMA,
    STORE_DAYS_SCHEMA,
    STORE_META_SCHEMA,
    load_raw,
    load_typed,
    typed,
)

__all__ = [
    "FEED_COLUMNS",
    "FEED_LINES_SCHEMA",
    "HORIZON_DAYS_SCHEMA",
    "STORE_DAYS_SCHEMA",
    "STORE_META_SCHEMA",
    "load_raw",
    "load_typed",
    "parse_feed",
    "read_csv",
    "typed",
    "write_csv",
]
