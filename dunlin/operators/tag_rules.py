"""Rules between tags: which further tag usually goes with a set of tags."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.posts import classify_post_lines, tag_list
from dunlin.sinks.writers import materialize


def tag_sets(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """The ``tags`` of every different post line that has some, each tag once.

    Repeated lines are told by two hashes, so that the long lines themselves need no shuffle.
    """
    lines = raw.select(line_col, F.xxhash64(line_col).alias("h1"), F.xxhash64(F.lit(1), line_col).alias("h2"))
    posts = classify_post_lines(lines, line_col, keep=("h1", "h2")).where("reason is null")
    return posts.dropDuplicates(["h1", "h2"]).select(F.array_distinct(tag_list()).alias("tags")).where(F.size("tags") > 0)


def tag_rules(sets: DataFrame, folder: str, min_count: int = 2, min_confidence: float = 0.5) -> DataFrame:
    """``tags, suggested, cnt, confidence``: sets of tags of any size that usually come with one more tag.

    A rule counts if at least ``min_count`` posts carry the set and the further tag, and these are at least
    ``min_confidence`` of the posts that carry the set. Frequent sets are grown from prefix trees, which Spark
    deals over tasks by tag. Each set then offers each of its tags as the further one, and is joined with
    the stored count of the others. Works under ``folder``.
    """
    spark = sets.sparkSession
    sets = materialize(spark, sets.select("tags"), f"{folder}/sets")
    posts = sets.count()
    # The model takes a share of all posts; half a post less keeps rounding from asking for one more.
    support = min((min_count - 0.5) / max(posts, 1), 1.0)
    frequent = FPGrowth(itemsCol="tags", minSupport=support).fit(sets).freqItemsets
    frequent = materialize(spark, frequent.select(F.array_sort("items").alias("items"), F.col("freq").alias("cnt")).where(F.col("cnt") >= min_count), f"{folder}/frequent")
    further = frequent.where(F.size("items") > 1).select("items", "cnt", F.explode("items").alias("suggested"))
    offered = further.select(F.array_remove("items", F.col("suggested")).alias("items"), "suggested", "cnt")
    rules = offered.join(frequent.withColumnRenamed("cnt", "carried"), "items").withColumn("confidence", F.col("cnt") / F.col("carried"))
    written = F.concat(F.lit("<"), F.array_join("items", "><"), F.lit(">"))
    return rules.where(F.col("confidence") >= min_confidence).select(written.alias("tags"), "suggested", "cnt", "confidence")
