"""Exact medians of many groups, however large one of them is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bits of a value that are settled in one turn after the first, so a group has 65,536 ranges at most.
_BITS = 16


def exact_medians(counts: DataFrame, key: str, value: str, n: str, folder: str) -> DataFrame:
    """``key, median`` from rows of ``key``, a whole number ``value`` and how often (``n``) it occurs.

    The median of an even number of values is the mean of the middle two. Each turn counts the values
    of a group by range and goes on in the range that holds its middle, so no task ever holds or sorts the
    values of a group. The ranges found are written under ``folder``: they are small, and
    Spark can then split a large group when it joins them. Values must not be NULL and lie within 2**47 of 0.
    """
    spark = counts.sparkSession
    counts = counts.select(F.col(key).alias("key"), F.col(value).alias("value"), F.col(n).alias("n"))
    totals = counts.groupBy("key").agg(F.sum("n").alias("total"))
    middles = F.explode(F.array(F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)))
    # The rank looked for, counted from the start of the range it lies in.
    totals.select("key", middles.alias("rank"), F.lit(0).cast("long").alias("range")).distinct().withColumn("middle", F.col("rank")).write.parquet(f"{folder}/all")
    ranges, upper = spark.read.parquet(f"{folder}/all"), None
    for bits in (2 * _BITS, _BITS, 0):
        inside = counts.withColumn("range", F.lit(0).cast("long") if upper is None else F.shiftright("value", upper))
        cells = (
            inside.join(ranges, ["key", "range"])
            .groupBy("key", "middle", "rank", F.shiftright("value", bits).alias("cell"))
            .agg(F.sum("n").alias("n"))
            .withColumn("end", F.sum("n").over(Window.partitionBy("key", "middle").orderBy("cell")))
        )
        found = cells.where("rank < end and rank >= end - n")
        found.select("key", (F.col("rank") - F.col("end") + F.col("n")).alias("rank"), F.col("cell").alias("range"), "middle").write.parquet(f"{folder}/{bits}")
        ranges, upper = spark.read.parquet(f"{folder}/{bits}"), bits
    return ranges.groupBy(F.col("key").alias(key)).agg(F.avg("range").alias("median"))
