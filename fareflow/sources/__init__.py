"""Readers and writers: raw trip exports, the processed-trip text folder, tables."""

from fareflow.sources.tables import read_table, table_path
from fareflow.sources.trips import (
    RAW_TRIP_SCHEMA,
    ingest_raw_trips,
    read_raw_trips,
)

__all__ = ["RAW_TRIP_SCHEMA", "ingest_raw_trips", "read_raw_trips", "read_table", "table_path"]
