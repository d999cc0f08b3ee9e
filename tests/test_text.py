import collections
import math

import pytest

from dunlin.operators import text as ops
from dunlin.operators.search import search_articles, write_word_index
from dunlin.plans import text as jobs
from tests.oracle import assert_same_rows, duck


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame([("is",), ("the",)], "word string")


def test_anchored_bigrams_hand_case(spark):
    texts = ["Red  fox red fox", "bored cat", "red, dog", "red red hen", None]
    articles = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "article_id string, text string")
    got = [tuple(r) for r in ops.anchored_bigrams(articles, "red").collect()]
    assert got == [("red_cat", 1), ("red_fox", 2), ("red_red", 1)]
    whole = [tuple(r) for r in ops.anchored_bigrams(articles, "red", whole_word=True).collect()]
    assert whole == [("red_fox", 2), ("red_red", 1)]


def test_collocations_hand_case(spark, stop):
    texts = ["New York is the new York", "the york", "old new car", "the", None]
    articles = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "article_id string, text string")
    tokens = ops.article_tokens(articles, stop)
    terms = ops.term_counts(tokens)
    words = {r.word: r.cnt for r in ops.word_counts(terms).collect()}
    assert words == {"new": 3, "york": 3, "old": 1, "car": 1}
    by_words = {r.bigram: r.npmi for r in ops.collocations(terms, min_count=1, k=10).collect()}
    assert by_words == {"new_car": 0.472, "old_new": 0.472, "new_york": 0.415, "york_new": -0.057}
    by_pairs = {r.bigram: r.npmi for r in ops.collocations(terms, min_count=1, k=10, pair_total="pairs").collect()}
    assert by_pairs == {"new_car": 0.901, "old_new": 0.901, "new_york": 1.141, "york_new": 0.219}
    totals = ops.corpus_totals(tokens, terms).first()
    assert tuple(totals) == (5, 8, 5, 4, 4)
    assert [r.tokens for r in tokens.orderBy("article_id").collect()][-1] == []


def test_large_stop_list_takes_join_path(spark, monkeypatch, stop):
    texts = ["New York is the new York", "the york", None, "the"]
    articles = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "article_id string, text string")
    expected = sorted((r.article_id, r.tokens) for r in ops.article_tokens(articles, stop).collect())
    monkeypatch.setattr(ops, "STOP_ARRAY_LIMIT", 0)
    assert sorted((r.article_id, r.tokens) for r in ops.article_tokens(articles, stop).collect()) == expected


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.anchored_bigram_counts, jobs.ANCHORED_BIGRAM_COUNTS_SQL),
        (jobs.anchored_bigram_whole_word, jobs.ANCHORED_BIGRAM_WHOLE_WORD_SQL),
        (jobs.article_tokens, jobs.ARTICLE_TOKENS_SQL),
        (jobs.word_counts, jobs.WORD_COUNTS_SQL),
        (jobs.bigram_counts, jobs.BIGRAM_COUNTS_SQL),
        (jobs.corpus_totals, jobs.CORPUS_TOTALS_SQL),
        (jobs.npmi_collocations, jobs.NPMI_COLLOCATIONS_SQL),
        (jobs.npmi_collocations_pair_total, jobs.NPMI_COLLOCATIONS_PAIR_TOTAL_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_text_jobs_match_reference_sql(spark, data_root, job, sql, which):
    table_dir = f"{data_root}/{which}"
    assert_same_rows(job(spark, table_dir), duck(table_dir), sql)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_keywords_against_python(spark, data_root, which):
    table_dir = f"{data_root}/{which}"
    rows = spark.read.parquet(f"{table_dir}/articles.parquet").select("article_id", "text").distinct()
    counts = collections.defaultdict(collections.Counter)
    for r in ops.article_tokens(rows, spark.read.parquet(f"{table_dir}/stop_words.parquet")).collect():
        counts[r.article_id].update(r.tokens)
    counts = {a: c for a, c in counts.items() if c}
    df = collections.Counter(w for c in counts.values() for w in c)
    want = {}
    for a, c in counts.items():
        best = sorted((-round(n * math.log(len(counts) / df[w]), 6), w, n) for w, n in c.items())[:10]
        want |= {(a, i): (w, n, pytest.approx(-s, abs=2e-6)) for i, (s, w, n) in enumerate(best, 1)}
    got = {(r.article_id, r["rank"]): (r.word, r.cnt, r.score) for r in jobs.article_keywords(spark, table_dir).collect()}
    assert got == want


@pytest.mark.parametrize("words_per_task, common", [(250_000, 100), (40, 2)])
def test_keywords_of_an_article_with_many_texts(spark, monkeypatch, words_per_task, common):
    monkeypatch.setattr(ops, "WORDS_PER_TASK", words_per_task)
    monkeypatch.setattr(ops, "COMMON", common)
    texts = [("long", ["all", "long", f"l{i % 7}"]) for i in range(30)] + [(f"a{i}", ["all", "all", f"w{i}", f"h{i % 2}"]) for i in range(8)] + [("none", []), (None, ["all"])]
    found = ops.article_word_counts(spark.createDataFrame(texts, "article_id string, tokens array<string>"))
    counts = collections.Counter((a, w) for a, tokens in texts for w in tokens)
    assert sorted(map(str, found.collect())) == sorted(f"Row(article_id={a!r}, word={w!r}, cnt={n})" for (a, w), n in counts.items())

    held, want = collections.Counter(w for _, w in counts), {}
    # The texts without an id hold words, but are no article of their own.
    for a in {a for a, _ in counts}:
        best = sorted((-round(n * math.log(9 / held[w]), 6), w, n) for (b, w), n in counts.items() if a == b)[:10]
        want |= {(a, i): (w, n, pytest.approx(-score, abs=2e-6)) for i, (score, w, n) in enumerate(best, 1)}
    assert {(r.article_id, r["rank"]): (r.word, r.cnt, r.score) for r in ops.article_keywords(found).collect()} == want


def test_keywords_shuffle_only_rows_with_rare_words(spark):
    words = [(f"a{i}", w, 1) for i in range(300) for w in ("all", f"w{i % 3}", f"rare{i}")]
    counts = spark.createDataFrame(words, "article_id string, word string, cnt long")
    found = ops.article_keywords(counts)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Rows with a common word meet its weight in a broadcast join, and the others leave those rows out first.
    assert plan.count("Join Inner, (word#") == 2 and "Join LeftAnti, (word#" in plan and plan.count("rightHint=(strategy=broadcast)") >= 2
    assert found.where("rank = 1 and word like 'rare%'").count() == 300


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_searches_against_python(spark, data_root, which):
    table_dir = f"{data_root}/{which}"
    stop_words = spark.read.parquet(f"{table_dir}/stop_words.parquet")
    rows = spark.read.parquet(f"{table_dir}/articles.parquet").select("article_id", "text").distinct()
    counts = collections.defaultdict(collections.Counter)
    for r in ops.article_tokens(rows, stop_words).collect():
        counts[r.article_id].update(r.tokens)
    counts = {a: c for a, c in counts.items() if c}
    df = collections.Counter(w for c in counts.values() for w in c)
    usual = sum(c.total() for c in counts.values()) / len(counts)
    stop = {r.word for r in stop_words.collect()}
    want = {}
    for search in jobs.SEARCHES:
        scores = {}
        for a, c in counts.items():
            for w in set(search.lower().split()) - stop:
                if c[w]:
                    rarity = math.log(1 + (len(counts) - df[w] + 0.5) / (df[w] + 0.5))
                    scores[a] = scores.get(a, 0) + rarity * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / usual))
        best = sorted((-round(s, 6), a) for a, s in scores.items())[:10]
        want |= {(search, i): (a, pytest.approx(-s, abs=2e-6)) for i, (s, a) in enumerate(best, 1)}
    found = jobs.article_search(spark, table_dir)
    assert {(r.search, r["rank"]): (r.article_id, r.score) for r in found.collect()} == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan and "In(word" in plan


def test_searches_without_known_words_find_nothing(spark, tmp_path):
    stop_words = spark.createDataFrame([("the",)], "word string")
    write_word_index(spark.createDataFrame([("a", "road", 2), ("b", "road", 1)], "article_id string, word string, cnt long"), str(tmp_path))
    found = search_articles(spark, str(tmp_path), ["the", "", "sea", "Road the road", "Road the road"], stop_words, k=1).collect()
    assert [(r.search, r["rank"], r.article_id) for r in found] == [("Road the road", 1, "a")]
    assert search_articles(spark, str(tmp_path), [], stop_words).count() == 0
