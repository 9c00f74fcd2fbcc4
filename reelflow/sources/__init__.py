"""Readers of landed tables and the flattening of nested API payloads."""

from reelflow.sources.tables import read_table, distinct_rows
from reelflow.sources.feed import parse_feed, feed_records
from reelflow.sources.snapshots import read_snapshots, archived_snapshots
from reelflow.sources.responses import flatten_items_full, flatten_items_compact, flatten_items_minimal

__all__ = [
    "read_table", "distinct_rows", "parse_feed", "feed_records", "read_snapshots",
    "archived_snapshots", "flatten_items_full", "flatten_items_compact", "flatten_items_minimal",
]
