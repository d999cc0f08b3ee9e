"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected copies are its source's target
over the source's size; they are summed in a fixed order within the source, one random offset is
added, and the document is emitted once for each whole number that its part of the sum crosses.
Documents of similar length stand next to each other in that order, so the words taken stay close
to the target. The order is made of slices, so that no source has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Parts into which documents of one source and similar length are dealt.
SLICES = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target``: words to take from each source.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Weights repeat over the
    sources in code point order, null last. Together the targets are ``share`` of all words; none
    is above ``most`` times its source's size, and what is cut off there goes to the others by
    weight. Sources reach their limit in the order of limit over weight. ``level`` is the share of a
    weight of 1 if all sources before are full, so the first source that is not full has the true
    level, and later ones have less.
    """
    everything = Window.partitionBy()
    order = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    filling = everything.orderBy("fill", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left = F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("total", F.lit(float(share)) * F.sum("source_size").over(everything))
        .withColumn("weights", F.sum("weight").over(everything))
        .withColumn("level", rest / left)
        .withColumn("full", F.col("fill") <= F.col("level"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    slices: int = SLICES,
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies`` to every document.

    The result depends on the rows and ``seed`` alone, not on how they are partitioned. Null or
    empty text has size 0; a null source is a source of its own, and a source without words is not
    sampled. Repeated rows are separate documents. Input columns stay, unless a new column has
    their name.
    """
    new = ("size", "source_size", "target", "copies")
    plain = docs.drop(*[c for c in docs.columns if c.lower() in new])
    length = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    noise = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    sized = plain.select(
        "*",
        length.alias("size"),
    ).select(
        "*",
        F.struct(
            F.floor(4 * F.log2(F.col("size") + 1)).cast("int").alias("length"),
            F.pmod(noise, F.lit(slices)).cast("int").alias("slice"),
        ).alias("_part"),
        noise.alias("_noise"),
    )
    parts = sized.groupBy(F.col(source).alias("source"), "_part").agg(F.count("*").alias("_docs"), F.sum("size").alias("_words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.withColumn("_before", F.coalesce(F.sum("_docs").over(earlier), F.lit(0)))
        .alias("p")
        .join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
        .select(F.col("p.source").alias("_source"), F.col("_part").alias("_of"), "_before", "source_size", "target")
    )
    within = Window.partitionBy(F.col(source), "_part").orderBy("size", "_noise", F.col(key))
    ranked = sized.withColumn("_rank", F.row_number().over(within))
    joined = ranked.join(starts, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of")))
    return joined.select(*plain.columns, "size", "source_size", "target", _copies(seed).alias("copies"))


def _copies(seed: int) -> Column:
    """Whole numbers in the document's part of the running sum of expected copies."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("_source")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("_before") + F.col("_rank")
    return (F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1))).cast("int")
