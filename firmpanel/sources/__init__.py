"""Readers: Parquet tables, register XML members and ZIP archives of members."""
from firmpanel.sources.members import PARSED_MEMBER_SCHEMA, parse_members
from firmpanel.sources.tables import read_table

__all__ = ["PARSED_MEMBER_SCHEMA", "parse_members", "read_table"]
