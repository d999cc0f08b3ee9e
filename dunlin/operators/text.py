"""Word, word-pair and collocation statistics over a collection of articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.fence import select_once
from dunlin.functions.text import adjacent_pairs, anchored_followers, words
from dunlin.operators.ranking import top_k, top_k_per_group
from dunlin.session import workspace
from dunlin.sinks.writers import materialize

# Stop-word lists up to this size are attached to every article as one array; larger lists are
# removed with a join instead.
STOP_ARRAY_LIMIT = 1000
# Words that one task counts on average, and the most it counts for one article.
WORDS_PER_TASK = 250_000
# A word is common if one in so many articles holds it. There are at most so many times the words of a usual article.
COMMON = 100


def anchored_bigrams(articles: DataFrame, anchor: str, limit: int = 1000, whole_word: bool = False) -> DataFrame:
    """``anchor_word`` bigrams and their counts, the first ``limit`` in code-point order."""
    follower = F.explode(anchored_followers(F.col("text"), anchor, whole_word))
    counts = (
        articles.where(F.col("text").isNotNull())
        .select(follower.alias("w"))
        .groupBy(F.concat(F.lit(anchor + "_"), F.col("w")).alias("bigram"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return top_k(counts, [F.asc("bigram")], limit)


def article_tokens(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``article_id, tokens``: every article's words in order, stop words (exact match) removed.

    A stop-word list of at most ``STOP_ARRAY_LIMIT`` entries (checked with a count) is joined to the
    articles as a single broadcast array and filtered in place, with no shuffle. A longer list is
    applied with a join on the exploded words, and the words are put back in order per article; the
    articles are written with an id of their own first, so that both sides of the join agree on it.
    """
    # Counting at most one row past the limit is enough to choose the path.
    stop_count = stop_words.limit(STOP_ARRAY_LIMIT + 1).count()
    tokens = words(F.col("text"))
    if stop_count <= STOP_ARRAY_LIMIT:
        stop = stop_words.agg(F.collect_set("word").alias("stop"))
        # Most articles hold few of the stop words, so each word is compared with those only.
        staged = select_once(
            articles.crossJoin(F.broadcast(stop)),
            F.col("article_id").alias("article_id"),
            tokens.alias("all"),
            F.array_intersect("stop", tokens).alias("found"),
        )
        kept = F.filter("all", lambda t: ~F.array_contains(F.col("found"), t))
        return staged.select("article_id", kept.alias("tokens"))
    numbered = articles.select("article_id", tokens.alias("all"), F.monotonically_increasing_id().alias("doc"))
    docs = materialize(articles.sparkSession, numbered, workspace(articles.sparkSession, "article-tokens"))
    kept = (
        docs.select("doc", F.posexplode("all").alias("pos", "word"))
        .join(stop_words.select("word").distinct(), "word", "left_anti")
        .groupBy("doc")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("kept"))
    )
    return docs.join(kept, "doc", "left").select(
        "article_id",
        F.coalesce(F.transform("kept", lambda s: s["word"]), F.array().cast("array<string>")).alias("tokens"),
    )


def term_counts(tokens: DataFrame) -> DataFrame:
    """Word and adjacent-pair counts from one pass: ``w1, w2, cnt`` with ``w2`` NULL for a word.

    Words and pairs share one explode and one shuffle; callers split them with ``w2 IS NULL``, and
    Spark reuses the shuffle for both halves.
    """
    singles = F.transform("tokens", lambda t: F.struct(t.alias("w1"), F.lit(None).cast("string").alias("w2")))
    terms = F.concat(singles, adjacent_pairs(F.col("tokens")))
    return tokens.select(F.inline(terms)).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("cnt"))


def word_counts(terms: DataFrame) -> DataFrame:
    return terms.where(F.col("w2").isNull()).select(F.col("w1").alias("word"), "cnt")


def bigram_counts(terms: DataFrame) -> DataFrame:
    return terms.where(F.col("w2").isNotNull())


def corpus_totals(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    is_word = F.col("w2").isNull()
    sizes = terms.agg(
        F.coalesce(F.sum(F.when(is_word, F.col("cnt"))), F.lit(0)).cast("long").alias("words"),
        F.coalesce(F.sum(F.when(~is_word, F.col("cnt"))), F.lit(0)).cast("long").alias("pairs"),
        F.count_if(is_word).alias("distinct_words"),
        F.count_if(~is_word).alias("distinct_pairs"),
    )
    documents = tokens.agg(F.count(F.lit(1)).alias("documents"))
    # Both sides are single rows.
    return documents.crossJoin(sizes).select("documents", "words", "pairs", "distinct_words", "distinct_pairs")


def collocations(terms: DataFrame, min_count: int = 500, k: int = 39, pair_total: str = "words") -> DataFrame:
    """Top ``k`` pairs by normalised PMI among pairs seen at least ``min_count`` times.

    ``npmi = ln(p_ab / (p_a p_b)) / -ln(p_ab)``, with word probabilities over the number of words
    N. ``pair_total="words"`` also takes ``p_ab`` over N; ``"pairs"`` takes it over the number of
    adjacent pairs. Scores are rounded half-up to three places before ranking; ties go by bigram.
    """
    if pair_total not in ("words", "pairs"):
        raise ValueError("pair_total must be 'words' or 'pairs'")
    words_ = word_counts(terms)
    is_word = F.col("w2").isNull()
    totals = terms.agg(
        F.sum(F.when(is_word, F.col("cnt")).otherwise(0)).cast("double").alias("n_words"),
        F.sum(F.when(~is_word, F.col("cnt")).otherwise(0)).cast("double").alias("n_pairs"),
    )
    frequent = bigram_counts(terms).where(F.col("cnt") >= min_count)
    a = words_.select(F.col("word").alias("w1"), F.col("cnt").cast("double").alias("c_a"))
    b = words_.select(F.col("word").alias("w2"), F.col("cnt").cast("double").alias("c_b"))
    scored = (
        frequent.join(a, "w1")
        .join(b, "w2")
        # ``totals`` is one row: the cross join attaches two scalars.
        .crossJoin(F.broadcast(totals))
    )
    c_ab = F.col("cnt").cast("double")
    n = F.col("n_words")
    if pair_total == "words":
        npmi = F.try_divide(F.log(c_ab * n / (F.col("c_a") * F.col("c_b"))), -F.log(c_ab / n))
    else:
        p_ab = c_ab / F.col("n_pairs")
        npmi = F.try_divide(F.log(p_ab / ((F.col("c_a") / n) * (F.col("c_b") / n))), -F.log(p_ab))
    result = scored.select(
        "w1",
        "w2",
        F.concat_ws("_", "w1", "w2").alias("bigram"),
        F.round(npmi, 3).alias("npmi"),
    )
    return top_k(result, [F.desc_nulls_last("npmi"), F.asc("bigram")], k)


def article_word_counts(tokens: DataFrame) -> DataFrame:
    """``article_id, word, cnt``: how often each article holds each word; rows with one id are one article.

    All texts of an article go to one task, so its words stay together for later steps. Articles with more than
    ``WORDS_PER_TASK`` words are counted in many tasks instead. The tokens are stored first, as they are read for both.
    """
    spark, folder = tokens.sparkSession, workspace(tokens.sparkSession, "article-word-counts")
    tokens = materialize(spark, tokens, f"{folder}/tokens")
    words_ = F.sum(F.size("tokens")).alias("words")
    tasks = (tokens.agg(words_).first()["words"] or 0) // WORDS_PER_TASK + 1
    large = tokens.groupBy("article_id").agg(words_).where(F.col("words") > WORDS_PER_TASK).select("article_id")
    large = materialize(spark, large, f"{folder}/large")
    whole = tokens.join(large, "article_id", "left_anti").repartition(tasks, "article_id")
    spread = tokens.join(large, "article_id", "left_semi")
    counts = [df.select("article_id", F.explode("tokens").alias("word")).groupBy("article_id", "word").agg(F.count(F.lit(1)).alias("cnt")) for df in (whole, spread)]
    return counts[0].unionByName(counts[1])


def article_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each article with the highest ``cnt * ln(N / df)``.

    ``counts`` has ``article_id, word, cnt``, one row per pair, and is read several times. ``df`` is the
    number of articles with the word, ``N`` that of all articles in ``counts``. Most rows have a common word; the
    weights of these words are broadcast, as their number does not grow with the articles. Only rows with other words
    are shuffled to their weights.
    """
    frequency = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # One row, attached to every word.
    total = counts.agg(F.count_distinct("article_id").alias("n"))
    weights = frequency.crossJoin(F.broadcast(total)).select("word", F.log(F.col("n") / F.col("df")).alias("weight"), (F.col("df") * COMMON >= F.col("n")).alias("common"))
    common = F.broadcast(weights.where("common"))
    rare = counts.join(common, "word", "left_anti").join(weights.where("not common"), "word")
    weighted = counts.join(common, "word").unionByName(rare)
    scored = weighted.select("article_id", "word", "cnt", F.round(F.col("cnt") * F.col("weight"), 6).alias("score"))
    ranked = top_k_per_group(scored, ["article_id"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("article_id", "rank", "word", "cnt", "score")
