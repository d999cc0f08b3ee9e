"""Named tables over stored files: the name can be dropped and defined again, the files stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def full_name(spark: SparkSession, name: str) -> str:
    """``name`` in the current database, so that a temporary view of that name does not hide the table."""
    return f"{_quoted(spark.catalog.currentDatabase())}.{_quoted(name)}"


def define_table(spark: SparkSession, name: str, schema: str, path: str, partition_by: Sequence[str] = ()) -> None:
    """Define ``name`` over the Parquet files at ``path``, in place of an earlier definition."""
    table = full_name(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    by = f"PARTITIONED BY ({', '.join(map(_quoted, partition_by))})" if partition_by else ""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet {by} LOCATION '{location}'")
    if partition_by:
        find_new_partitions(spark, name)


def find_new_partitions(spark: SparkSession, name: str) -> None:
    """Take in the partition folders that were added to the files of a table since it was defined."""
    spark.sql(f"MSCK REPAIR TABLE {full_name(spark, name)}")
    spark.catalog.refreshTable(full_name(spark, name))


def named_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(full_name(spark, name))
