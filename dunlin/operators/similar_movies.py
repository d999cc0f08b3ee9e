"""Movies that are liked by the same people."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.ranking import top_k, top_k_per_group
from dunlin.sinks.writers import materialize

# Pairs of movies, in either order, that one task makes or counts, and the most it makes through one user at once.
PAIRS_PER_PART = 2_000_000
# Users whose movies are compared by bits of one long; doubled, the highest bit must still fit.
BUSIEST = 62


def movie_fans(ratings: DataFrame, liked: float = 4.0) -> DataFrame:
    """``userId, movieId`` where the user's latest rating of the movie (the highest, if several are) is at least ``liked``."""
    number = "decimal(38,18)"
    read = ratings.select("userId", "movieId", F.struct(F.col("timestamp").try_cast(number).alias("at"), F.col("rating").try_cast(number).alias("rating")).alias("last"))
    latest = read.where("last.at is not null and last.rating is not null").groupBy("userId", "movieId").agg(F.max("last").alias("last"))
    return latest.where(F.col("last.rating") >= liked).select("userId", "movieId")


def similar_movies(fans: DataFrame, folder: str, min_common: int = 3, k: int = 10, pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """``movieId, rank, similar, similarity, common``: the ``k`` movies whose fans overlap most with a movie's own.

    Similarity is the share of users who like both among those who like either. Movies with fewer than
    ``min_common`` fans can't be in the result and go first. A user who likes n movies makes about n * n / 2
    pairs, so each movie has a bit for each of the ``BUSIEST`` users with the most movies, and two movies
    share as many of these as their common bits. A pair that only such users like is taken from the least busy
    of them: the ``min_common - 1`` busiest fans of a movie make no pairs with it. Movies of one user are dealt into
    parts of at most ``pairs_per_part`` pairs, each joined with all their movies. Pairs take far more room than the
    fans they are made from, so the number of tasks follows from the pairs. A pair brings along how many fans its
    movies have. Tables between the steps are stored under ``folder``.
    """
    spark = fans.sparkSession
    fans = materialize(spark, fans, f"{folder}/fans")
    one = F.count(F.lit(1))
    known = fans.join(fans.groupBy("movieId").agg(one.alias("fans")).where(F.col("fans") >= min_common), "movieId")
    known = materialize(spark, known.select("userId", "movieId"), f"{folder}/known")
    busiest = top_k(known.groupBy("userId").agg(one.alias("liked")), [F.desc("liked"), F.asc("userId")], BUSIEST).collect()
    bits = spark.createDataFrame([(r["userId"], 1 << i) for i, r in enumerate(busiest)], "userId string, bit long")
    known = known.join(F.broadcast(bits), "userId", "left").fillna(0, "bit")
    sizes = materialize(spark, known.groupBy("movieId").agg(one.alias("fans"), F.bit_or("bit").alias("bits")), f"{folder}/sizes")

    busier = F.bit_count(F.col("bits").bitwiseAND(F.col("bit") - 1))
    own = known.join(sizes, "movieId").where((F.col("bit") == 0) | (busier >= min_common - 1))
    own = materialize(spark, own, f"{folder}/own")
    users = own.groupBy("userId").agg(F.least(one, F.ceil(one * one / pairs_per_part)).cast("int").alias("parts"), one.alias("liked"))
    users = materialize(spark, users.where("liked > 1"), f"{folder}/users")
    made = users.agg(F.sum(F.col("liked") * F.col("liked"))).first()[0] or 0
    tasks = made // pairs_per_part + 1
    side = math.isqrt(tasks - 1) + 1

    own = own.join(users.drop("liked"), "userId")
    first = own.select("userId", "bit", F.col("movieId").alias("a"), F.col("bits").alias("bits_a"), F.col("fans").alias("fans_a"), F.pmod(F.xxhash64("movieId"), "parts").cast("int").alias("part"))
    second = own.select("userId", F.col("movieId").alias("b"), F.col("bits").alias("bits_b"), F.col("fans").alias("fans_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    both = F.col("bits_a").bitwiseAND(F.col("bits_b"))
    least_busy = (both < F.col("bit") * 2) & (F.bit_count(both) >= min_common)
    pairs = first.repartition(tasks, "userId", "part").join(second.repartition(tasks, "userId", "part"), ["userId", "part"])
    pairs = pairs.where("a < b").where((F.col("bit") == 0) | least_busy)
    pairs = pairs.select("a", "b", (F.col("bit") == 0).cast("int").alias("other"), F.bit_count(both).alias("busy"), (F.col("fans_a") + F.col("fans_b")).alias("fans"))
    # Few pairs repeat before all rows of a pair have come together. A movie's pairs are in 2 * side of the side * side
    # blocks, so that few of them are left once each block has kept the best.
    block = F.pmod(F.xxhash64("a"), F.lit(side)) * side + F.pmod(F.xxhash64("b"), F.lit(side))
    pairs = pairs.withColumn("block", block.cast("int"))
    pairs = pairs.repartitionById(side * side, "block").groupBy("block", "a", "b").agg((F.sum("other") + F.max("busy")).alias("common"), F.max("fans").alias("fans"))

    share = F.col("common") / (F.col("fans") - F.col("common"))
    both = [F.struct(F.col(x).alias("movieId"), F.col(y).alias("similar"), share.alias("similarity"), F.col("common").alias("common")) for x, y in ("ab", "ba")]
    best = top_k_per_group(pairs.where(F.col("common") >= min_common).select(F.inline(F.array(*both))), ["movieId"], [F.desc("similarity"), F.desc("common"), F.asc("similar")], k)
    return best.select("movieId", "rank", "similar", "similarity", "common")
