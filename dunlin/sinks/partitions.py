"""String partition columns that keep empty values.

No folder can be named by an empty string, so '' and NULL would share one partition and both come
back as NULL. A second partition column marks the empty values, and readers restore them. Filters
on the restored column still prune folders, since it depends on partition columns only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType


def _flag(column: str) -> str:
    return f"{column}_is_empty"


def mark_empty(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the marks of the partition columns ``by``."""
    return df.withColumns({_flag(c): F.coalesce(F.col(c) == "", F.lit(False)) for c in by}) if by else df


def partition_columns(by: Sequence[str]) -> list[str]:
    """The folder levels of a table partitioned by ``by``: each column, then its mark."""
    return [name for c in by for name in (c, _flag(c))]


def read_partitioned(spark: SparkSession, path: str, schema: str, by: Sequence[str]) -> DataFrame:
    """Read a table written with marks; columns come in the order of ``schema``."""
    names = StructType.fromDDL(schema).names
    stored = StructType([*StructType.fromDDL(schema).fields, *(StructField(_flag(c), BooleanType()) for c in by)])
    restored = {c: F.when(F.col(_flag(c)), F.lit("")).otherwise(F.col(c)).alias(c) for c in by}
    return spark.read.schema(stored).parquet(path).select(*[restored.get(n, F.col(n)) for n in names])
