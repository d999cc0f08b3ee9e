"""Learn tastes from ratings as latent factors, and rank the movies that a user has not rated."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.best_scores import best_unrated
from dunlin.sinks.writers import materialize


def number_ids(ids: DataFrame, folder: str) -> DataFrame:
    """``id, number`` for the different values of the one column of ``ids``, numbered from 0 without gaps.

    The numbers are row places within each stored part, moved by the sizes of the parts before it.
    """
    spark = ids.sparkSession
    place = F.monotonically_increasing_id()
    stored = materialize(spark, ids.toDF("id").distinct().withColumn("place", place), folder)
    part = F.shiftright("place", 33)
    sizes = stored.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    starts, total = [], 0
    for row in sizes:
        starts.append((row["part"], total))
        total += row["n"]
    starts = spark.createDataFrame(starts, "part long, start long")
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = stored.withColumn("part", part).join(F.broadcast(starts), "part")
    return numbered.select("id", (F.col("start") + within).cast("int").alias("number"))


def recommend_movies(ratings: DataFrame, folder: str, k: int = 10, rank: int = 8, turns: int = 10, seed: int = 7) -> DataFrame:
    """``userId, rank, movieId, predicted``: the ``k`` unrated movies with the highest predicted rating.

    ``ratings`` has ``userId, movieId`` and a number ``rating``, once per user and movie. Candidates are all
    movies that someone rated. Only movies whose factors can bring them among a user's best are scored, and the
    result is the same as from a score for every user and movie. Works under ``folder``.
    """
    spark = ratings.sparkSession
    rated = ratings.where("userId is not null and movieId is not null and rating is not null")
    users, movies = (materialize(spark, number_ids(rated.select(c), f"{folder}/{c}"), f"{folder}/{c}-numbers") for c in ("userId", "movieId"))
    numbered = rated.join(users.toDF("userId", "user"), "userId").join(movies.toDF("movieId", "movie"), "movieId")
    numbered = materialize(spark, numbered.select("user", "movie", F.col("rating").cast("float").alias("rating")), f"{folder}/ratings")
    found = "userId string, rank int, movieId string, predicted float"
    if numbered.isEmpty():
        return spark.createDataFrame([], found)

    als = ALS(userCol="user", itemCol="movie", ratingCol="rating", rank=rank, maxIter=turns, regParam=0.05, seed=seed)
    model = als.fit(numbered)
    best = best_unrated(model.userFactors, model.itemFactors, numbered, f"{folder}/search", k)
    named = best.join(users.toDF("userId", "user"), "user").join(movies.toDF("movieId", "movie"), "movie")
    return named.select("userId", "rank", "movieId", "predicted")
