"""Table readers with fixed schemas, and sinks that publish tables and views."""

from tablewright.sources.tables import (
    FEED_COLUMNS,
    FEED_SCHEMA,
    read_feed,
    read_regional_feeds,
    read_text_table,
    read_table,
    table_path,
)
from tablewright.sources.store import TableStore, publish_view, work_root

__all__ = [
    "FEED_COLUMNS",
    "FEED_SCHEMA",
    "read_feed",
    "read_regional_feeds",
    "read_text_table",
    "read_table",
    "table_path",
    "TableStore",
    "publish_view",
    "work_root",
]
