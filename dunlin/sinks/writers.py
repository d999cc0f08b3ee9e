"""Table and text writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.sinks.partitions import mark_empty, partition_columns


def register_table(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name``, replacing an earlier definition."""
    df.createOrReplaceTempView(name)
    return df


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], spread: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet partitioned by ``by``, replacing only the partitions present in ``df``.

    The ``rebalance`` hint shuffles rows by ``by`` and lets adaptive execution split a large
    partition value over several tasks and merge small ones, so files come out near the advisory
    partition size with no extra sampling pass over the input. Rows are sorted by ``by`` and
    ``spread`` within each file. Other partitions already at ``path`` are left untouched. The columns
    ``by`` are strings; ``read_partitioned`` reads the table back with its empty values.
    """
    keys = [*by, *spread]
    (
        mark_empty(df, by).hint("rebalance", *by)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns(by))
        .parquet(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write every row as one line of its columns joined by ``sep``, NULL as an empty one, replacing earlier output."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def compact_datasets(spark: SparkSession, dfs: Sequence[DataFrame], path: str, num_files: int) -> DataFrame:
    """Merge line datasets into exactly ``num_files`` files at ``path``, keeping every row.

    Rows are spread round-robin, so the files come out of even size whatever the inputs' layout;
    repeats and all rows are kept, order is not. The files are Parquet, so a line may hold any
    character, line breaks too. Earlier output at ``path`` is replaced. Returns
    the merged data as read back.
    """
    merged = dfs[0]
    for df in dfs[1:]:
        merged = merged.unionByName(df)
    return materialize(spark, merged.repartition(num_files), path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back: computed once, lineage cut."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
