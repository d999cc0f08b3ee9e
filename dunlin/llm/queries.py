"""Corpus jobs over the stored tables, one function of ``(spark, table_dir)`` each."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm import (
    decontamination,
    language_id,
    line_quality,
    mixing,
    quality_votes,
    shingle_join,
    token_counts,
    token_planes,
)
from dunlin.llm.periodic_runs import find_runs
from dunlin.llm.personal_data import find_personal_data, fit_field
from dunlin.llm.prefix_trie import build_trie
from dunlin.llm.repeated_passages import remove_repeats
from dunlin.llm.tokens import default_tokenizer_path
from dunlin.session import workspace
from dunlin.sources.tables import table_path


def documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, "documents"))


def quality_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text measures and the line-first verdict of every document."""
    docs = documents(spark, table_dir).select("doc_id", "text")
    return line_quality.clean_lines(docs, cleaned=None)


def benchmark_hits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item."""
    items = spark.read.parquet(table_path(table_dir, "benchmark"))
    found = decontamination.find_benchmark_text(documents(spark, table_dir).select("doc_id", "text"), items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        decontamination.items_digest().alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hits",
    )


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to their weights."""
    mixed = mixing.mix_sources(documents(spark, table_dir).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_planes_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the ids of all documents as byte planes and describe each document from the files."""
    path = workspace(spark, "token-planes")
    token_planes.write_token_planes(documents(spark, table_dir).select("doc_id", "text"), path, default_tokenizer_path())
    return token_planes.read_token_planes(spark, path, with_ids=False)


def document_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = documents(spark, table_dir).select("doc_id", "text")
    counted = token_counts.count_tokens(docs, default_tokenizer_path())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def near_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return shingle_join.similar_groups(documents(spark, table_dir), width=3, percent=90)


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """What stays of every document without passages of 50 bytes that an earlier one has."""
    return remove_repeats(documents(spark, table_dir), width=50, with_text=False)


def _remainder(parts: int) -> F.Column:
    """Fold of a document: the checksum of its id, as text, modulo ``parts``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def language_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = documents(spark, table_dir)
    model = language_id.fit_languages(docs.where(_remainder(3) != 1))
    return language_id.identify_languages(docs.select("doc_id", (_remainder(3) == 1).alias("held_out"), "text"), model)


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every document by the votes of labelled ones, learned from three quarters of the labels."""
    docs = documents(spark, table_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(table_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    chosen = quality_votes.sample_labels(labels.where(_remainder(4) != 2))
    model = quality_votes.fit_votes(docs.join(F.broadcast(chosen), "doc_id"))
    return quality_votes.vote_quality(docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), "text"), model)


def personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = documents(spark, table_dir).select("doc_id", "text")
    found = find_personal_data(docs, fit_field(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ends of each node; its rows follow one another, in order."""
    node, state = None, hashlib.sha256()

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": [node[0]], "depth": [node[1]], "ends_sha256": [state.hexdigest()]})

    for batch in batches:
        for conv, depth, ends in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ends"))):
            if (conv, depth) != node:
                if node:
                    yield closed()
                node, state = (conv, depth), hashlib.sha256()
            else:
                state.update(b",")
            state.update(",".join(map(str, ends)).encode())
    if node:
        yield closed()


def conversation_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every shared opening of conversations, with a digest of the conversations that end there."""
    trie = build_trie(turns, conversations)
    ends = trie.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part_of")
    digests = ends.select("conv_id", "depth", "ends").mapInArrow(_digest_ends, "conv_id long, depth long, ends_sha256 string")
    nodes = trie.nodes.withColumnRenamed("saved_bytes", "saved_tokens").join(digests, ["conv_id", "depth"], "left")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: their number, the one with the most periods, and digests."""
    found = find_runs(docs.select("doc_id", "text"))
    # A longer run of periods comes first; equal ratios are told by products, without rounding.
    better = (
        "runs[0], (best, r) -> CASE WHEN r.length * best.period > best.length * r.period THEN r ELSE best END"
    )
    best = F.expr(f"CASE WHEN size(runs) > 0 THEN aggregate(runs, {better}) END")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")),
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
