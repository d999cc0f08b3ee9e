"""Record-ID cleaning and seeded random batching."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.random import seeded_hash, uniform_int

# IDs per bucket: one bucket is ordered by one task, so this bounds a task's sort.
IDS_PER_BUCKET = 1_000_000
# Copies of one ID generated by one task; a heavily repeated ID is expanded in slices of this size.
COPIES_PER_SLICE = 100_000


def clean_ids(raw: DataFrame, id_col: str = "id") -> DataFrame:
    """IDs with all whitespace removed; rows left empty are dropped."""
    cleaned = F.regexp_replace(F.col(id_col), r"\s+", "")
    return raw.select(cleaned.alias("id")).where(F.length("id") > 0)


def repeated_ids(ids: DataFrame) -> DataFrame:
    return ids.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def shuffle_into_batches(ids: DataFrame, seed: int, min_size: int = 1, max_size: int = 5, buckets: int | None = None) -> DataFrame:
    """Pack every ID (copies included) into batches of ``min_size`` to ``max_size``, repeatably.

    1. Copies are counted per ID, then expanded again with an occurrence number, in slices, so a
       heavily repeated ID is spread over many tasks and its copies over many buckets.
    2. Each copy gets a seeded hash of (ID, occurrence); the hash picks its bucket and its place in
       the bucket's order, so membership ignores input order and partitioning.
    3. Per bucket, batch ``k`` gets a size drawn from a seeded hash of (bucket, k); a running sum
       turns sizes into position ranges, which are joined back to the ordered copies.

    ``buckets`` defaults to one per ``IDS_PER_BUCKET`` IDs. A bucket's last batch may be short.
    Returns ``batch_id, ids, size``.
    """
    if not 1 <= min_size <= max_size:
        raise ValueError("need 1 <= min_size <= max_size")
    if buckets is None:
        # A scan-only count: no shuffle, unlike summing the per-ID counts below.
        buckets = max(1, math.ceil(ids.count() / IDS_PER_BUCKET))
    counts = ids.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))

    slices = counts.select(
        "id", "copies", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / COPIES_PER_SLICE))).alias("slice")
    ).repartition("id", "slice")
    first = F.col("slice") * COPIES_PER_SLICE
    last = F.least(first + COPIES_PER_SLICE, F.col("copies")) - 1
    copies = slices.select("id", F.explode(F.sequence(first, last)).alias("occurrence"))

    h = seeded_hash(seed, "id", "occurrence")
    keyed = copies.select("id", "occurrence", h.alias("h"), F.pmod(h, F.lit(buckets)).alias("bucket"))
    in_bucket = Window.partitionBy("bucket").orderBy("h", "id", "occurrence")
    placed = keyed.withColumn("pos", F.row_number().over(in_bucket) - 1)

    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("bucket_size"))
    draws = sizes.select(
        "bucket", "bucket_size", F.explode(F.sequence(F.lit(0), F.col("bucket_size") - 1)).alias("k")
    ).withColumn("size", uniform_int(min_size, max_size, seed, "bucket", "k", F.lit("size")))
    running = Window.partitionBy("bucket").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = (
        draws.withColumn("end", F.sum("size").over(running))
        .withColumn("start", F.col("end") - F.col("size"))
        .where(F.col("start") < F.col("bucket_size"))
        .select("bucket", "k", F.explode(F.sequence("start", F.least("end", "bucket_size") - 1)).alias("pos"))
    )
    members = placed.join(ranges, ["bucket", "pos"])
    return members.groupBy("bucket", "k").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "id"))), lambda s: s["id"]).alias("ids")
    ).select(
        (F.col("bucket") * F.lit(1 << 32) + F.col("k")).alias("batch_id"),
        "ids",
        F.size("ids").alias("size"),
    )
