"""Readers: raw tables, delimited text and message streams, always with a declared schema."""

from dunlin.sources.tables import TABLE_SCHEMAS, read_table, read_table_stream
from dunlin.sources.text import (
    read_articles,
    read_csv_with_header,
    read_edges,
    read_ip_regions,
    read_lines,
    read_users,
)
from dunlin.sources.kafka import read_kafka

__all__ = [
    "TABLE_SCHEMAS",
    "read_table",
    "read_table_stream",
    "read_articles",
    "read_csv_with_header",
    "read_edges",
    "read_ip_regions",
    "read_lines",
    "read_users",
    "read_kafka",
]
