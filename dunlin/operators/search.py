"""A stored word index of articles, and searches that read only the parts of it they need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.ranking import top_k_per_group
from dunlin.operators.text import article_tokens

# Folders that the words of an index are dealt to.
BUCKETS = 64
_POSTINGS = "word string, article_id string, cnt long, length long, bucket int"


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int").alias("bucket")


def write_word_index(counts: DataFrame, path: str) -> None:
    """Store an index of ``counts`` (``article_id, word, cnt``, one row per pair) under ``path``.

    Each row also gets the length of its article. Rows are in folders by a hash of the word and sorted by word, so a
    search skips other folders and most of its own. A word that very many articles hold is spread
    over several files.
    """
    lengths = counts.groupBy("article_id").agg(F.sum("cnt").alias("length"))
    lengths.write.mode("overwrite").parquet(f"{path}/lengths")
    lengths = counts.sparkSession.read.schema("article_id string, length long").parquet(f"{path}/lengths")
    postings = counts.join(lengths, "article_id").select("word", "article_id", "cnt", "length", _bucket())
    order = ["bucket", "word", "article_id"]
    postings.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/words")


def search_articles(spark: SparkSession, path: str, searches: Sequence[str], stop_words: DataFrame, k: int = 10) -> DataFrame:
    """``search, rank, article_id, score``: the ``k`` articles that match each search best.

    An article scores for every different word of the search that it holds: more for rare words and for
    frequent use, less in a long article (Okapi BM25 with k1 = 1.2 and b = 0.75). Stop words do not count, and a search
    without other words finds nothing. The searches must fit the driver; their words choose what is read.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "article_id string").withColumn("text", F.col("article_id"))
    tokens = article_tokens(asked, stop_words).select(F.col("article_id").alias("search"), F.explode(F.array_distinct("tokens")).alias("word"))
    wanted = [(r["search"], r["word"], r["bucket"]) for r in tokens.select("search", "word", _bucket()).collect()]
    queries = spark.createDataFrame([w[:2] for w in wanted], "search string, word string")

    words, buckets = ({w[i] for w in wanted} for i in (1, 2))
    postings = spark.read.schema(_POSTINGS).parquet(f"{path}/words").where(F.col("bucket").isin(buckets) & F.col("word").isin(words))
    lengths = spark.read.schema("article_id string, length long").parquet(f"{path}/lengths")
    totals = lengths.agg(F.count(F.lit(1)).alias("articles"), F.avg("length").alias("usual"))
    rarity = F.log(1 + (F.col("articles") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    # ``totals`` is one row: the cross join attaches two scalars to the words of the searches.
    weights = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df")).crossJoin(F.broadcast(totals)).select("word", rarity.alias("rarity"), "usual")
    use = F.col("cnt") * 2.2 / (F.col("cnt") + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("usual")))
    scored = postings.join(weights, "word").join(queries, "word").groupBy("search", "article_id").agg(F.round(F.sum(F.col("rarity") * use), 6).alias("score"))
    return top_k_per_group(scored, ["search"], [F.desc("score"), F.asc("article_id")], k).select("search", "rank", "article_id", "score")
