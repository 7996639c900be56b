"""Readers and writers: tables, raw lines, Kafka topics and result tables."""

from larkspur.sources.tables import read_table, read_table_stream

__all__ = ["read_table", "read_table_stream"]
