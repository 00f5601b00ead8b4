"""Readers and writers at the edges: the lake, broker records, the live write log."""

from fleetlens.sources.lake import (
    TABLE_FILES,
    read_lake,
    read_live_writes,
    read_records,
    table_path,
)
from fleetlens.sources.records import (
    decode_events,
    encode_and_route,
    publish_to_broker,
)
from fleetlens.sources.writers import replace_table, write_parquet_atomically

__all__ = [
    "TABLE_FILES",
    "decode_events",
    "encode_and_route",
    "publish_to_broker",
    "read_lake",
    "read_live_writes",
    "read_records",
    "replace_table",
    "table_path",
    "write_parquet_atomically",
]
