"""Keyed tables on plain Parquet: upsert by key, written as whole new versions.

A keyed table is a folder of versions ``v=00000001``, ``v=00000002``, ... . An upsert reads the
newest complete version, replaces the rows whose key appears in the new load, and writes the
result as the next version. A version is complete once Spark's job commit has written its
``_SUCCESS`` marker, so readers see the old or the new version, never a mix. One writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from dunlin.sinks import fs
from dunlin.sinks.partitions import mark_empty, partition_columns, read_partitioned

_VERSION_PREFIX = "v="


def read_keyed_table(spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()) -> DataFrame | None:
    """The newest complete version at ``path``, or ``None`` if there is none yet."""
    newest = fs.newest_committed(spark, path, _VERSION_PREFIX)
    return None if newest is None else read_partitioned(spark, newest, schema, partition_by)


def upsert_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    key: Sequence[str],
    schema: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str | Column] = (),
    replace: bool = False,
) -> DataFrame:
    """Merge ``df`` into the keyed table at ``path`` and return the new version as read back.

    Within the load, rows with equal keys replace each other (one is kept). A loaded row replaces
    the stored row with the same key; other stored rows stay. ``replace=True`` writes the load
    alone (a full refresh). Rows are range-partitioned on the partition and sort columns, so a
    large partition value is spread over several files, each sorted for row-group skipping.
    """
    key = list(key)
    load = df.dropDuplicates(key)
    current = None if replace else read_keyed_table(spark, path, schema, partition_by)
    merged = load if current is None else current.join(load.select(*key), key, "left_anti").unionByName(load)

    versions = fs.numbered_children(spark, path, _VERSION_PREFIX)
    target = f"{path}/{_VERSION_PREFIX}{versions[0][0] + 1 if versions else 1:08d}"
    order = [*partition_by, *sort_by] or key
    writer = mark_empty(merged, partition_by).repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_columns(partition_by))
    writer.parquet(target)
    return read_partitioned(spark, target, schema, partition_by)
