"""Article text jobs: anchored bigrams, word and pair frequencies, and NPMI collocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import text as ops
from dunlin.operators.search import search_articles, write_word_index
from dunlin.session import workspace
from dunlin.sinks.writers import materialize, write_delimited
from dunlin.sources.tables import read_table

ANCHOR = "narodnaya"


def _tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.article_tokens(read_table(spark, table_dir, "articles"), read_table(spark, table_dir, "stop_words"))


def _terms(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.term_counts(_tokens(spark, table_dir))


def anchored_bigram_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.anchored_bigrams(read_table(spark, table_dir, "articles"), ANCHOR, limit=1000)


def anchored_bigram_whole_word(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.anchored_bigrams(read_table(spark, table_dir, "articles"), ANCHOR, limit=1000, whole_word=True)


def article_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokenised articles kept as a reusable Parquet table, returned as read back."""
    return materialize(spark, _tokens(spark, table_dir), workspace(spark, "article_tokens"))


def word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.word_counts(_terms(spark, table_dir))


def bigram_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.bigram_counts(_terms(spark, table_dir))


def corpus_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    tokens = _tokens(spark, table_dir)
    return ops.corpus_totals(tokens, ops.term_counts(tokens))


def _collocations(spark: SparkSession, table_dir: str, pair_total: str, name: str) -> DataFrame:
    """Top collocations, also exported as ``bigram<TAB>score`` lines in rank order.

    The word and pair counts are written once and read by each of the scoring steps (word counts
    for both words of a pair, totals, frequent pairs), so the corpus is tokenised once.
    """
    folder = workspace(spark, name)
    terms = materialize(spark, _terms(spark, table_dir), f"{folder}/terms")
    top = materialize(spark, ops.collocations(terms, min_count=500, k=39, pair_total=pair_total), f"{folder}/table")
    write_delimited(top.orderBy(F.desc_nulls_last("npmi"), "bigram").select("bigram", "npmi"), f"{folder}/text")
    return top


def npmi_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    return _collocations(spark, table_dir, "words", "npmi_collocations")


def npmi_collocations_pair_total(spark: SparkSession, table_dir: str) -> DataFrame:
    return _collocations(spark, table_dir, "pairs", "npmi_collocations_pair_total")


# Reference SQL (DuckDB dialect). RE2's \s is ASCII only, so Unicode whitespace is spelled out.
_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_WORD = r"[\p{L}\p{N}_]+"

ARTICLE_TOKENS_SQL = f"""
SELECT article_id,
       list_filter(coalesce(regexp_extract_all(lower(text), '{_WORD}'), []),
                   lambda t: NOT list_contains(s.stop, t)) AS tokens
FROM articles CROSS JOIN (SELECT coalesce(list(word), []) AS stop FROM stop_words) s
"""

WORD_COUNTS_SQL = f"SELECT t AS word, count(*) AS cnt FROM (SELECT unnest(tokens) AS t FROM ({ARTICLE_TOKENS_SQL})) GROUP BY t"

_PAIRS = f"""
SELECT tokens[i] AS w1, tokens[i + 1] AS w2
FROM (SELECT tokens, unnest(range(1, len(tokens))) AS i FROM ({ARTICLE_TOKENS_SQL}))
"""

BIGRAM_COUNTS_SQL = f"SELECT w1, w2, count(*) AS cnt FROM ({_PAIRS}) GROUP BY w1, w2"

CORPUS_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM articles) AS documents,
       (SELECT CAST(sum(cnt) AS BIGINT) FROM ({WORD_COUNTS_SQL})) AS words,
       (SELECT count(*) FROM ({_PAIRS})) AS pairs,
       (SELECT count(*) FROM ({WORD_COUNTS_SQL})) AS distinct_words,
       (SELECT count(*) FROM ({BIGRAM_COUNTS_SQL})) AS distinct_pairs
"""


def _npmi_sql(pair_total: str) -> str:
    if pair_total == "words":
        score = "ln(p.cnt * t1.n / (a.cnt * b.cnt)) / nullif(-ln(p.cnt / t1.n), 0)"
    else:
        score = "ln((p.cnt / t2.np) / ((a.cnt / t1.n) * (b.cnt / t1.n))) / nullif(-ln(p.cnt / t2.np), 0)"
    return f"""
SELECT w1, w2, bigram, npmi FROM (
  SELECT p.w1, p.w2, p.w1 || '_' || p.w2 AS bigram, round({score}, 3) AS npmi
  FROM ({BIGRAM_COUNTS_SQL}) p
  JOIN ({WORD_COUNTS_SQL}) a ON a.word = p.w1
  JOIN ({WORD_COUNTS_SQL}) b ON b.word = p.w2
  CROSS JOIN (SELECT CAST(sum(cnt) AS DOUBLE) AS n FROM ({WORD_COUNTS_SQL})) t1
  CROSS JOIN (SELECT CAST(count(*) AS DOUBLE) AS np FROM ({_PAIRS})) t2
  WHERE p.cnt >= 500)
ORDER BY npmi DESC NULLS LAST, bigram LIMIT 39
"""


NPMI_COLLOCATIONS_SQL = _npmi_sql("words")
NPMI_COLLOCATIONS_PAIR_TOTAL_SQL = _npmi_sql("pairs")


def _anchored_sql(whole_word: bool) -> str:
    left = r"(?:^|[^\p{L}\p{N}_])" if whole_word else ""
    return f"""
SELECT '{ANCHOR}_' || w AS bigram, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(lower(text), '{left}{ANCHOR}{_SPACE}+({_WORD})', 1)) AS w
      FROM articles WHERE text IS NOT NULL)
GROUP BY 1 ORDER BY bigram LIMIT 1000
"""


ANCHORED_BIGRAM_COUNTS_SQL = _anchored_sql(False)
ANCHORED_BIGRAM_WHOLE_WORD_SQL = _anchored_sql(True)


def _word_counts_by_article(spark: SparkSession, table_dir: str, path: str) -> DataFrame:
    """``article_id, word, cnt``, stored at ``path``; rows with one id are one article, repeated rows count once."""
    articles = read_table(spark, table_dir, "articles").select("article_id", "text").distinct()
    tokens = ops.article_tokens(articles, read_table(spark, table_dir, "stop_words"))
    return materialize(spark, ops.article_word_counts(tokens), path)


def article_keywords(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most characteristic words of every article."""
    return ops.article_keywords(_word_counts_by_article(spark, table_dir, workspace(spark, "article_keywords")), k=10)


SEARCHES = ("narodnaya", "дорога ночь", "the Große café")


def article_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Index all articles, and find the ten that match each of a few searches best."""
    folder = workspace(spark, "article_search")
    write_word_index(_word_counts_by_article(spark, table_dir, f"{folder}/counts"), f"{folder}/index")
    return search_articles(spark, f"{folder}/index", SEARCHES, read_table(spark, table_dir, "stop_words"), k=10)
