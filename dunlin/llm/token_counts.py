"""Token counts with a cache keyed by digests of content and tokenizer.

Counts are stored per digest of the normalised text and version of the tokenizer file. A run
encodes each distinct text that the cache lacks once, appends its count, and joins the counts to
the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.text_arrays import slices, texts_of
from dunlin.llm.tokens import BATCH_BYTES, TokenizerFile
from dunlin.session import workspace
from dunlin.sinks.fs import exists

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


def normalised(text: str, tokenizer: TokenizerFile) -> Column:
    """The text without differences that cannot change its count.

    Null is the empty text. Runs of blanks are one blank, if the tokenizer drops them anyway.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    return F.trim(F.regexp_replace(value, r"[\x20\x09-\x0D]+", " ")) if tokenizer.drops_blanks else value


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str | None = None, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, without special tokens around the text.

    ``cache`` is a folder that every executor can reach; later runs with the same folder encode new
    texts only. Without it, the counts of this run are kept in a new folder. Null counts as empty
    text and has 0 of both. Repeated rows stay. Other columns stay, unless a new one has their name.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile(spark, tokenizer_path)
    cache = cache or workspace(spark, "token-counts")
    content = F.unhex(F.sha2(normalised(text, tokenizer), 256))
    # One text per digest; copies meet in the map tasks first, so a text of many copies stays small.
    missing = docs.select(content.alias("content"), normalised(text, tokenizer).alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    if exists(spark, cache):
        missing = missing.join(_stored(docs, cache, tokenizer), "content", "left_anti")
    _encoded(missing, tokenizer).withColumn("tokenizer", F.lit(tokenizer.version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    kept = [c for c in docs.columns if c.lower() not in ("n_bytes", "n_tokens")]
    keyed = docs.select(*kept, F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_bytes"), content.alias("_content"))
    counts = _stored(docs, cache, tokenizer)
    return keyed.join(counts, keyed["_content"] == counts["content"]).select(*kept, "n_bytes", "n_tokens")


def _stored(docs: DataFrame, cache: str, tokenizer: TokenizerFile) -> DataFrame:
    """Counts of this tokenizer, once per text even if two runs have appended the same one."""
    rows = docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache)
    return rows.where(F.col("tokenizer") == tokenizer.version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _encoded(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in batches:
            content, text = batch.column(0), batch.column(1)
            for a, b in slices(texts_of(text), BATCH_BYTES):
                counts = encoder.count(text.slice(a, b - a).to_pylist())
                yield pa.RecordBatch.from_arrays([content.slice(a, b - a), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    return texts.mapInArrow(run, "content binary, n_tokens long")
