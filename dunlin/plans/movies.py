"""Movie jobs: clean the catalogue, load four keyed tables, and query them.

The keyed tables are Parquet versions written by ``dunlin.sinks.keyed.upsert_table``:

* ``movies`` and ``movies_with_genre_index`` keyed on (title, year, movieid), sorted by year, title;
* ``movies_by_genre`` keyed on (genre, year, movieid), partitioned by genre, year descending;
* ``movies_by_genre_rating`` keyed on (genre, movieid), partitioned by genre, refreshed whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import movies as ops
from dunlin.operators.similar_movies import movie_fans
from dunlin.operators.similar_movies import similar_movies as rank_similar_movies
from dunlin.session import workspace
from dunlin.sinks.keyed import upsert_table
from dunlin.sources.tables import read_table

MOVIE_KEY = ["title", "year", "movieid"]


def _catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "movie_catalog")


def _ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "movie_ratings")


def load_movies_table(spark: SparkSession, movies: DataFrame, path: str) -> DataFrame:
    return upsert_table(spark, movies, path, MOVIE_KEY, ops.MOVIES_SCHEMA, sort_by=["year", "title"])


def load_by_genre_table(spark: SparkSession, movies: DataFrame, path: str) -> DataFrame:
    return upsert_table(
        spark,
        ops.movies_by_genre(movies),
        path,
        ["genre", "year", "movieid"],
        ops.BY_GENRE_SCHEMA,
        partition_by=["genre"],
        sort_by=[F.desc("year"), "movieid"],
    )


def load_by_genre_rating_table(spark: SparkSession, movies: DataFrame, ratings: DataFrame, path: str) -> DataFrame:
    return upsert_table(
        spark,
        ops.movies_by_genre_rating(movies, ratings),
        path,
        ["genre", "movieid"],
        ops.BY_GENRE_RATING_SCHEMA,
        partition_by=["genre"],
        sort_by=[F.desc("year"), F.desc("rating"), "movieid"],
        replace=True,
    )


def load_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    movies = ops.clean_movies(_catalog(spark, table_dir))
    return load_movies_table(spark, movies, workspace(spark, "movies"))


def load_movies_with_genre_index(spark: SparkSession, table_dir: str) -> DataFrame:
    movies = ops.clean_movies(_catalog(spark, table_dir))
    return load_movies_table(spark, movies, workspace(spark, "movies_with_genre_index"))


def load_movies_by_genre(spark: SparkSession, table_dir: str) -> DataFrame:
    movies = ops.clean_movies(_catalog(spark, table_dir))
    return load_by_genre_table(spark, movies, workspace(spark, "movies_by_genre"))


def load_movies_by_genre_rating(spark: SparkSession, table_dir: str) -> DataFrame:
    movies = ops.clean_movies(_catalog(spark, table_dir))
    return load_by_genre_rating_table(spark, movies, _ratings(spark, table_dir), workspace(spark, "movies_by_genre_rating"))


def rejected_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantine the catalogue rows the cleaning drops; returns the quarantine table."""
    path = workspace(spark, "rejected_movies")
    ops.rejected_movies(_catalog(spark, table_dir)).write.parquet(path)
    return spark.read.schema("movieId string, title string, genres string, reason string").parquet(path)


def orphan_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.orphan_ratings(_catalog(spark, table_dir), _ratings(spark, table_dir))


def count_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.count_rows(ops.clean_movies(_catalog(spark, table_dir)))


def genre_year_count(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.count_by_genre(ops.movies_by_genre(ops.clean_movies(_catalog(spark, table_dir))), "Horror", 1980, 1990)


def genre_set_year_count(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.count_containing_genre(ops.clean_movies(_catalog(spark, table_dir)), "Horror", 1980, 1990)


def genre_rating_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    rated = ops.movies_by_genre_rating(ops.clean_movies(_catalog(spark, table_dir)), _ratings(spark, table_dir))
    return ops.genre_rating_stats(rated, "Sci-Fi", 2000)


def movie_rating_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.rating_stats(_ratings(spark, table_dir))


def top_rated_movies_per_genre(spark: SparkSession, table_dir: str) -> DataFrame:
    by_genre = ops.movies_by_genre(ops.clean_movies(_catalog(spark, table_dir)))
    return ops.top_rated_per_genre(by_genre, ops.rating_stats(_ratings(spark, table_dir)), min_ratings=50, k=10)


def movies_per_year_genre(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.movies_per_year_genre(ops.movies_by_genre(ops.clean_movies(_catalog(spark, table_dir))))


def genre_rating_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    by_genre = ops.movies_by_genre(ops.clean_movies(_catalog(spark, table_dir)))
    return ops.genre_rating_trend(by_genre, _ratings(spark, table_dir))


def user_rating_bias(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.user_rating_bias(_ratings(spark, table_dir))


# Reference SQL (DuckDB dialect) over the raw tables registered under their own names.
_YEAR = r"""[\s]?\(([\d]{1,})\)([''"\)]|\s?\([\sA-z]{0,}\))?[\s]?$"""

MOVIES_SQL = f"""
SELECT DISTINCT movieId AS movieid, trim(title) AS title, CAST(y AS INTEGER) AS year,
       list_sort(list_distinct(string_split(genres, '|'))) AS genres
FROM (SELECT *, regexp_extract(title, '{_YEAR}', 1) AS y FROM movie_catalog)
WHERE genres IS NOT NULL AND genres <> '(no genres listed)' AND length(y) = 4
"""

BY_GENRE_SQL = f"SELECT DISTINCT movieid, year, unnest(genres) AS genre, title FROM ({MOVIES_SQL})"

_MEANS = """
SELECT movieId AS movieid, CAST(avg(r) AS FLOAT) AS rating
FROM (SELECT movieId, TRY_CAST(rating AS FLOAT) AS r FROM movie_ratings) WHERE r IS NOT NULL GROUP BY movieId
"""

BY_GENRE_RATING_SQL = f"""
SELECT m.movieid, m.year, unnest(m.genres) AS genre, m.title, r.rating
FROM ({MOVIES_SQL}) m JOIN ({_MEANS}) r ON m.movieid = r.movieid
"""

REJECTED_MOVIES_SQL = f"""
SELECT movieId, title, genres,
       CASE WHEN genres IS NULL OR genres = '(no genres listed)' THEN 'no_genres' ELSE 'no_year' END AS reason
FROM movie_catalog
WHERE genres IS NULL OR genres = '(no genres listed)' OR length(coalesce(regexp_extract(title, '{_YEAR}', 1), '')) <> 4
"""

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS n FROM movie_ratings r
WHERE NOT EXISTS (SELECT 1 FROM movie_catalog c WHERE c.movieId = r.movieId) GROUP BY movieId
"""

COUNT_MOVIES_SQL = f"SELECT count(*) AS cnt FROM ({MOVIES_SQL})"

GENRE_YEAR_COUNT_SQL = f"SELECT count(*) AS cnt FROM ({BY_GENRE_SQL}) WHERE genre = 'Horror' AND year BETWEEN 1980 AND 1990"

GENRE_SET_YEAR_COUNT_SQL = (
    f"SELECT count(*) AS cnt FROM ({MOVIES_SQL}) WHERE list_contains(genres, 'Horror') AND year BETWEEN 1980 AND 1990"
)

GENRE_RATING_SUMMARY_SQL = f"""
SELECT CAST(min(rating) AS DOUBLE) AS min_rating, avg(CAST(rating AS DOUBLE)) AS avg_rating,
       CAST(max(rating) AS DOUBLE) AS max_rating
FROM ({BY_GENRE_RATING_SQL}) WHERE genre = 'Sci-Fi' AND year >= 2000
"""

MOVIE_RATING_STATS_SQL = """
SELECT movieId, count(*) AS ratings, count(DISTINCT userId) AS users, avg(r) AS mean,
       min(r) AS min_rating, max(r) AS max_rating
FROM (SELECT movieId, userId, TRY_CAST(rating AS DOUBLE) AS r FROM movie_ratings) WHERE r IS NOT NULL GROUP BY movieId
"""

TOP_RATED_MOVIES_PER_GENRE_SQL = f"""
SELECT genre, rank, movieid, title, year, mean, ratings FROM (
  SELECT g.genre, g.movieid, g.title, g.year, s.mean, s.ratings,
         CAST(row_number() OVER (PARTITION BY g.genre ORDER BY s.mean DESC, g.movieid) AS INTEGER) AS rank
  FROM ({BY_GENRE_SQL}) g JOIN ({MOVIE_RATING_STATS_SQL}) s ON g.movieid = s.movieId
  WHERE s.ratings >= 50)
WHERE rank <= 10
"""

MOVIES_PER_YEAR_GENRE_SQL = f"SELECT year, genre, count(*) AS movies FROM ({BY_GENRE_SQL}) GROUP BY year, genre"


def upsert_movies_by_id(spark: SparkSession, load: DataFrame, path: str) -> DataFrame:
    """Merge a cleaned catalogue ``load`` into the movies table at ``path`` keyed by movie id alone.

    A loaded movie replaces the stored row with its id; stored movies missing from the load stay.
    The merge is written as a new complete version, so repeating it changes nothing.
    """
    return upsert_table(spark, load, path, ["movieid"], ops.MOVIES_SCHEMA, sort_by=["movieid"])

GENRE_RATING_TREND_SQL = f"""
SELECT g.genre, CAST(year(to_timestamp(TRY_CAST(r."timestamp" AS BIGINT))) AS INTEGER) AS year,
       count(*) AS ratings, avg(TRY_CAST(r.rating AS DOUBLE)) AS mean
FROM movie_ratings r JOIN (SELECT DISTINCT movieid, genre FROM ({BY_GENRE_SQL})) g ON g.movieid = r.movieId
WHERE TRY_CAST(r.rating AS DOUBLE) IS NOT NULL AND TRY_CAST(r."timestamp" AS BIGINT) IS NOT NULL
GROUP BY 1, 2
"""

USER_RATING_BIAS_SQL = """
WITH r AS (SELECT userId, movieId, TRY_CAST(rating AS DOUBLE) AS rating FROM movie_ratings
           WHERE TRY_CAST(rating AS DOUBLE) IS NOT NULL),
     m AS (SELECT movieId, avg(rating) AS movie_mean FROM r GROUP BY movieId)
SELECT userId, count(*) AS ratings, avg(rating) AS mean, avg(movie_mean) AS movies_mean,
       avg(rating) - avg(movie_mean) AS bias
FROM r JOIN m USING (movieId) GROUP BY userId
"""


def similar_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Viewers who liked this movie also liked: the ten movies most similar to each one by their fans."""
    fans = movie_fans(read_table(spark, table_dir, "movie_ratings"))
    return rank_similar_movies(fans, workspace(spark, "similar_movies"), min_common=3, k=10)


SIMILAR_MOVIES_SQL = """
WITH r AS (SELECT userId, movieId, TRY_CAST("timestamp" AS DECIMAL(38, 18)) AS rated, TRY_CAST(rating AS DECIMAL(38, 18)) AS rating FROM movie_ratings),
     f AS (SELECT userId, movieId FROM r WHERE rated IS NOT NULL AND rating IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY rated DESC, rating DESC) = 1 AND rating >= 4),
     n AS (SELECT movieId, count(*) AS fans FROM f GROUP BY movieId),
     p AS (SELECT x.movieId, y.movieId AS "similar", count(*) AS common
           FROM f x JOIN f y ON x.userId = y.userId AND x.movieId <> y.movieId GROUP BY ALL HAVING count(*) >= 3),
     s AS (SELECT p.*, common / (a.fans + b.fans - common) AS similarity
           FROM p JOIN n a ON a.movieId = p.movieId JOIN n b ON b.movieId = p."similar")
SELECT movieId, CAST(row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, common DESC, "similar") AS INT) AS rank,
       "similar", similarity, common
FROM s QUALIFY rank <= 10
"""
