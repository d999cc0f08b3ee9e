"""Inputs that real sources hold now and then; all values are made up for the tests."""

from pyspark.sql import functions as F

from dunlin.operators import movies, text
from dunlin.operators.graph import HopSearch
from dunlin.sinks.writers import compact_datasets, write_delimited


def test_long_stop_lists_keep_tokens_with_their_article(spark, monkeypatch):
    rows = [(f"a{i}", f"the word{i} of text{i}") for i in range(500)]
    articles = spark.createDataFrame(rows, "article_id string, text string").repartition(7)
    stop = spark.createDataFrame([("the",), ("of",)], "word string")
    monkeypatch.setattr(text, "STOP_ARRAY_LIMIT", 0)
    found = {r.article_id: r.tokens for r in text.article_tokens(articles, stop).collect()}
    assert len(found) == 500
    monkeypatch.setattr(text, "STOP_ARRAY_LIMIT", 1000)
    assert found == {r.article_id: r.tokens for r in text.article_tokens(articles, stop).collect()}


def test_equal_movie_keys_have_one_fixed_winner(spark):
    rows = [("1", "B (1999)", "Drama"), ("1", "A (1999)", "Drama"), ("2", "C (1999)", "War|Drama"), ("2", "C (1999)", "Comedy")]
    catalog = spark.createDataFrame(rows, "movieId string, title string, genres string")
    for order in (catalog, catalog.orderBy(F.desc("title"), "genres").coalesce(1)):
        cleaned = movies.clean_movies(order)
        assert {(r.movieid, r.title, tuple(r.genres)) for r in cleaned.collect()} >= {("2", "C (1999)", ("Comedy",))}
        assert {(r.movieid, r.genre, r.title) for r in movies.movies_by_genre(cleaned).collect()} == {("1", "Drama", "A (1999)"), ("2", "Comedy", "C (1999)")}


def test_line_writers_keep_breaks_and_nulls(spark, tmp_path):
    lines = spark.createDataFrame([("p\rq",), ("x\r",), ("a\nb",), (None,)], "line string")
    merged = compact_datasets(spark, [lines, lines], str(tmp_path / "lines"), 2)
    assert sorted(map(str, (r.line for r in merged.collect()))) == sorted(2 * ["p\rq", "x\r", "a\nb", "None"])
    write_delimited(spark.createDataFrame([("a", None, 1)], "x string, y string, z int"), str(tmp_path / "text"))
    assert spark.read.text(str(tmp_path / "text")).first().value == "a\t\t1"


def test_totals_of_no_words_are_zero(spark):
    tokens = spark.createDataFrame([("a", [])], "article_id string, tokens array<string>")
    assert tuple(text.corpus_totals(tokens, text.term_counts(tokens)).first()) == (1, 0, 0, 0, 0)


def test_searches_repeat_and_count_all_hops(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5)], "src long, dst long")
    search = HopSearch(spark, edges, str(tmp_path / "search"))
    try:
        assert search.distance(9, 1, min_hops=2) is None
        assert search.distance(9, 1, min_hops=2) is None
        assert search.distance(1, 5, max_hops=3) is None
        assert search.distance(1, 5, min_hops=2, max_hops=3) is None
        assert search.distance(1, 5, min_hops=2, max_hops=4) == 4
    finally:
        search.close()
