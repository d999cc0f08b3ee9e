"""Movie catalogue cleaning, the genre-denormalised views of it, and rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.ranking import top_k_per_group
from dunlin.session import workspace
from dunlin.sinks.writers import materialize

# The release year: a bracketed number at the end of the untrimmed title, optionally followed by
# one quote or closing bracket, or by a bracketed note, and at most one whitespace character.
# ``A-z`` is kept as written: it also admits [ \ ] ^ _ and the backquote.
TITLE_YEAR_PATTERN = r"""[\s]?\(([\d]{1,})\)(['"\)]|\s?\([\sA-z]{0,}\))?[\s]?$"""
NO_GENRES = "(no genres listed)"

MOVIES_SCHEMA = "movieid string, title string, year int, genres array<string>"
BY_GENRE_SCHEMA = "movieid string, year int, genre string, title string"
BY_GENRE_RATING_SCHEMA = "movieid string, year int, genre string, title string, rating float"


def _year():
    found = F.regexp_extract(F.col("title"), TITLE_YEAR_PATTERN, 1)
    return F.when(F.length(found) == 4, found.cast("int"))


def _has_genres():
    return F.col("genres").isNotNull() & (F.col("genres") != NO_GENRES)


def clean_movies(catalog: DataFrame) -> DataFrame:
    """``movieid, title, year, genres``: rows with a genre list and a four-digit year.

    The title is trimmed of spaces, the genres become a sorted set; rows repeating a
    (title, year, movieid) key collapse into the one with the least genre set.
    """
    return (
        catalog.where(_has_genres())
        .select(
            F.col("movieId").alias("movieid"),
            F.trim(F.col("title")).alias("title"),
            _year().alias("year"),
            F.array_sort(F.array_distinct(F.split(F.col("genres"), r"\|", -1))).alias("genres"),
        )
        .where(F.col("year").isNotNull())
        .groupBy("movieid", "title", "year")
        .agg(F.min("genres").alias("genres"))
    )


def rejected_movies(catalog: DataFrame) -> DataFrame:
    """Catalogue rows the cleaning drops, unchanged, with ``reason`` no_genres or no_year."""
    reason = F.when(~F.coalesce(_has_genres(), F.lit(False)), "no_genres").when(_year().isNull(), "no_year")
    return catalog.select("movieId", "title", "genres", reason.alias("reason")).where(F.col("reason").isNotNull())


def movies_by_genre(movies: DataFrame) -> DataFrame:
    """One row per (genre, year, movieid); of several titles the least stays."""
    genres = movies.select("movieid", "year", F.explode("genres").alias("genre"), "title")
    return genres.groupBy("movieid", "year", "genre").agg(F.min("title").alias("title"))


def finite_number(text, as_type: str = "double"):
    """``text`` read as a finite number, else NULL (a cast alone accepts ``NaN`` and ``Infinity``)."""
    value = text.try_cast(as_type)
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def ratings_as_numbers(ratings: DataFrame, as_type: str = "double") -> DataFrame:
    """``userId, movieId, rating`` with the rating string read as a finite number, else NULL."""
    return ratings.select("userId", "movieId", finite_number(F.col("rating"), as_type).alias("rating"))


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """``movieid, rating``: mean of each movie's non-NULL ratings, read and returned as 32-bit floats."""
    numeric = ratings_as_numbers(ratings, "float").where(F.col("rating").isNotNull())
    return numeric.groupBy(F.col("movieId").alias("movieid")).agg(F.avg("rating").cast("float").alias("rating"))


def movies_by_genre_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rated movie and genre with the movie's mean rating; of several titles the earliest stays.

    Ratings are reduced to one mean per movie before the join, so the join moves one row per movie.
    """
    rated = movies.join(mean_ratings(ratings), "movieid")
    genres = rated.select("movieid", F.explode("genres").alias("genre"), F.struct("year", "title", "rating").alias("row"))
    return genres.groupBy("movieid", "genre").agg(F.min("row").alias("row")).select("movieid", "row.year", "genre", "row.title", "row.rating")


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("cnt"))


def count_by_genre(by_genre: DataFrame, genre: str, year_from: int, year_to: int) -> DataFrame:
    """Rows of one genre in a year range, from the per-genre table (prunes the genre folder)."""
    return count_rows(by_genre.where((F.col("genre") == genre) & F.col("year").between(year_from, year_to)))


def count_containing_genre(movies: DataFrame, genre: str, year_from: int, year_to: int) -> DataFrame:
    """The same count from the genre sets of the movies table."""
    return count_rows(movies.where(F.array_contains("genres", genre) & F.col("year").between(year_from, year_to)))


def genre_rating_stats(by_genre_rating: DataFrame, genre: str, year_from: int) -> DataFrame:
    """Lowest, mean and highest per-movie mean rating; every movie weighs the same."""
    rows = by_genre_rating.where((F.col("genre") == genre) & (F.col("year") >= year_from))
    rating = F.col("rating").cast("double")
    return rows.agg(
        F.min(rating).alias("min_rating"), F.avg(rating).alias("avg_rating"), F.max(rating).alias("max_rating")
    )


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie id with a numeric rating: count, distinct users, mean, min and max."""
    numeric = ratings_as_numbers(ratings).where(F.col("rating").isNotNull())
    return numeric.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("userId").alias("users"),
        F.avg("rating").alias("mean"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def orphan_ratings(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows per movie id absent from the catalogue; counted per id before the anti-join."""
    per_movie = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))
    return per_movie.join(catalog.select("movieId"), "movieId", "left_anti")


def top_rated_per_genre(by_genre: DataFrame, stats: DataFrame, min_ratings: int = 50, k: int = 10) -> DataFrame:
    rated = by_genre.join(
        stats.where(F.col("ratings") >= min_ratings).select(F.col("movieId").alias("movieid"), "mean", "ratings"),
        "movieid",
    )
    ranked = top_k_per_group(rated, ["genre"], [F.desc("mean"), F.asc("movieid")], k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movieid", "title", "year", "mean", "ratings")


def movies_per_year_genre(by_genre: DataFrame) -> DataFrame:
    return by_genre.groupBy("year", "genre").agg(F.count(F.lit(1)).alias("movies"))


def genre_rating_trend(by_genre: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and calendar year (UTC) of the rating: number of numeric ratings and their mean.

    Ratings are first summed per (movie, year), so the join with the genres carries one row per
    movie and year, however often a movie is rated.
    """
    numeric = ratings.select(
        F.col("movieId").alias("movieid"),
        finite_number(F.col("rating")).alias("rating"),
        F.year(F.date_from_unix_date(F.floor(F.col("timestamp").try_cast("decimal(20,0)") / 86_400).try_cast("int"))).alias("year"),
    ).where(F.col("rating").isNotNull() & F.col("year").isNotNull())
    per_movie = numeric.groupBy("movieid", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    genres = by_genre.select("movieid", "genre").distinct()
    return (
        per_movie.join(genres, "movieid")
        .groupBy("genre", "year")
        .agg(F.sum("n").cast("long").alias("ratings"), (F.sum("total") / F.sum("n")).alias("mean"))
    )


def user_rating_bias(ratings: DataFrame) -> DataFrame:
    """Per user: numeric ratings given, their mean, the mean of the rated movies' own means, and
    the difference (positive for generous raters, negative for harsh ones).

    Each movie's mean is computed once (partial aggregation keeps a much-rated movie spread out),
    stored, and joined back to the ratings. Adaptive execution can split a much-rated movie there, as
    neither side of the join is the result of a grouping.
    """
    numeric = ratings_as_numbers(ratings).where(F.col("rating").isNotNull())
    spark = ratings.sparkSession
    movie_means = numeric.groupBy("movieId").agg(F.avg("rating").alias("movie_mean"))
    movie_means = materialize(spark, movie_means, workspace(spark, "movie_means"))
    return (
        numeric.join(movie_means, "movieId")
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.avg("rating").alias("mean"),
            F.avg("movie_mean").alias("movies_mean"),
        )
        .withColumn("bias", F.col("mean") - F.col("movies_mean"))
    )
