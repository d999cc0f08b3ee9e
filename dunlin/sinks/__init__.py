"""Writers: partitioned tables, delimited text, compacted line sets and keyed (upsert) tables."""

from dunlin.sinks.writers import (
    compact_datasets,
    register_table,
    write_delimited,
    write_partitioned,
)
from dunlin.sinks.keyed import read_keyed_table, upsert_table
from dunlin.sinks.partitions import read_partitioned

__all__ = [
    "compact_datasets",
    "register_table",
    "write_delimited",
    "write_partitioned",
    "read_keyed_table",
    "read_partitioned",
    "upsert_table",
]
