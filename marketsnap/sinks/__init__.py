"""Sinks: raw appends, laid-out refined tables, versioned publishing and catalog declarations."""

from marketsnap.sinks.catalog import create_tables
from marketsnap.sinks.tables import (
    append_raw,
    day_layout,
    publish_snapshot,
    published_version,
    read_published,
    write_clustered,
    write_partitioned,
)

__all__ = ["append_raw", "create_tables", "day_layout", "publish_snapshot", "published_version",
           "read_published", "write_clustered", "write_partitioned"]
