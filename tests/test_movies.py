import re

import pytest

from dunlin.operators import movies as ops
from dunlin.plans import movies as jobs
from tests.oracle import assert_same_rows, duck

# Made-up catalogue rows for the hand-worked cases.
CATALOG = [
    ("1", "Alpha (1985)", "Horror|Sci-Fi"),
    ("2", "Beta (1990) ", "Horror|Horror"),
    ("3", "Gamma (2001) (Director Cut)", "Sci-Fi"),
    ("4", "Delta (1999))", "(no genres listed)"),
    ("5", "Eps (2007-2010)", "Drama"),
    ("6", "Zeta", "Drama"),
    ("7", "Eta (85)", "Horror"),
    ("8", "Theta (1984) (2010)", "Sci-Fi"),
    ("9", "Iota (1985)  ", "Horror"),
    ("10", "Kappa (1986)", None),
]
RATINGS = [("u1", "1", "5.0", "0"), ("u1", "3", "3.0", "0"), ("u2", "3", "4.0", "0"), ("u3", "3", "5.0", "0"),
           ("u1", "8", "2.0", "0"), ("u1", "8", None, "0"), ("u9", "99", "x", "0")]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(CATALOG, "movieId string, title string, genres string")


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(RATINGS, "userId string, movieId string, rating string, timestamp string")


def test_cleaning_hand_case(catalog):
    movies = {r.movieid: (r.title, r.year, r.genres) for r in ops.clean_movies(catalog).collect()}
    assert movies == {
        "1": ("Alpha (1985)", 1985, ["Horror", "Sci-Fi"]),
        "2": ("Beta (1990)", 1990, ["Horror"]),
        "3": ("Gamma (2001) (Director Cut)", 2001, ["Sci-Fi"]),
        "8": ("Theta (1984) (2010)", 2010, ["Sci-Fi"]),
    }
    reasons = {r.movieId: r.reason for r in ops.rejected_movies(catalog).collect()}
    assert reasons == {"4": "no_genres", "10": "no_genres", "5": "no_year", "6": "no_year", "7": "no_year", "9": "no_year"}


def test_tables_and_queries_hand_case(spark, catalog, ratings, tmp_path):
    movies = ops.clean_movies(catalog)
    by_genre = jobs.load_by_genre_table(spark, movies, str(tmp_path / "by_genre"))
    assert by_genre.count() == 5
    table = jobs.load_movies_table(spark, movies, str(tmp_path / "movies"))
    assert ops.count_rows(table).first().cnt == 4
    assert ops.count_by_genre(by_genre, "Horror", 1980, 1990).first().cnt == 2
    assert ops.count_containing_genre(table, "Horror", 1980, 1990).first().cnt == 2
    rated = jobs.load_by_genre_rating_table(spark, movies, ratings, str(tmp_path / "by_genre_rating"))
    assert rated.count() == 4
    stats = ops.genre_rating_stats(rated, "Sci-Fi", 2000).first()
    assert tuple(stats) == (2.0, 3.0, 4.0)
    plan = by_genre.where("genre = 'Horror'")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(genre#\d+ = Horror\)", plan)


def test_reload_changes_nothing(spark, catalog, tmp_path):
    movies = ops.clean_movies(catalog)
    path = str(tmp_path / "movies")
    first = sorted(map(tuple, jobs.load_movies_table(spark, movies, path).collect()))
    assert sorted(map(tuple, jobs.load_movies_table(spark, movies, path).collect())) == first


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.load_movies, jobs.MOVIES_SQL),
        (jobs.load_movies_with_genre_index, jobs.MOVIES_SQL),
        (jobs.load_movies_by_genre, jobs.BY_GENRE_SQL),
        (jobs.load_movies_by_genre_rating, jobs.BY_GENRE_RATING_SQL),
        (jobs.rejected_movies, jobs.REJECTED_MOVIES_SQL),
        (jobs.orphan_ratings, jobs.ORPHAN_RATINGS_SQL),
        (jobs.count_movies, jobs.COUNT_MOVIES_SQL),
        (jobs.genre_year_count, jobs.GENRE_YEAR_COUNT_SQL),
        (jobs.genre_set_year_count, jobs.GENRE_SET_YEAR_COUNT_SQL),
        (jobs.genre_rating_summary, jobs.GENRE_RATING_SUMMARY_SQL),
        (jobs.movie_rating_stats, jobs.MOVIE_RATING_STATS_SQL),
        (jobs.top_rated_movies_per_genre, jobs.TOP_RATED_MOVIES_PER_GENRE_SQL),
        (jobs.movies_per_year_genre, jobs.MOVIES_PER_YEAR_GENRE_SQL),
        (jobs.genre_rating_trend, jobs.GENRE_RATING_TREND_SQL),
        (jobs.user_rating_bias, jobs.USER_RATING_BIAS_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_movie_jobs_match_reference_sql(spark, data_root, job, sql, which):
    table_dir = f"{data_root}/{which}"
    assert_same_rows(job(spark, table_dir), duck(table_dir), sql, places=5)


def test_genre_counts_agree(spark, sf_small):
    assert jobs.genre_year_count(spark, sf_small).first().cnt == jobs.genre_set_year_count(spark, sf_small).first().cnt


def test_non_finite_ratings_are_not_numbers(spark):
    # made-up ratings, including strings a plain cast would accept as numbers
    ratings = spark.createDataFrame(
        [("u", "1", "4.0", "0"), ("u", "1", "NaN", "0"), ("v", "1", "Infinity", "0"), ("w", "1", "-Infinity", "0")],
        "userId string, movieId string, rating string, timestamp string",
    )
    stats = ops.rating_stats(ratings).first()
    assert (stats.ratings, stats.mean) == (1, 4.0)
    assert ops.mean_ratings(ratings).first().rating == 4.0
