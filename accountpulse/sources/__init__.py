"""Readers and writers: raw exports, layered tables and the shared storage root."""

from accountpulse.sources.raw import RAW_TABLES, RawTables, load_raw, read_raw
from accountpulse.sources.schemas import RAW_SCHEMAS

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "load_raw", "read_raw"]
