"""Store token ids as compressed byte planes, with an index of where each plane lies.

Ids are cut into blocks of fixed size. Each block is transposed, so that the lowest bytes of all
its ids come first, then the next ones, and each of the four planes is compressed by itself: the
upper planes of a small vocabulary are nearly constant and take almost no space.

A file is a Parquet table with one row per chunk of whole documents, so Spark's own committer makes
it safe against lost tasks, and any store that Spark reaches can hold it. Chunks are numbered within
segments, the ranges of document order that the writing tasks had.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.text_arrays import slices, texts_of
from dunlin.llm.tokens import BATCH_BYTES, TokenizerFile

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
PLANES = 4

FILE_SCHEMA = (
    "segment int, first_id long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
    "plane_index array<long>, planes binary"
)


def pack(ids: np.ndarray, block: int = BLOCK_IDS) -> tuple[bytes, np.ndarray]:
    """Compressed planes of all blocks, and where each plane starts (one more at the end)."""
    compress = zstandard.ZstdCompressor(level=3).compress
    ids = np.ascontiguousarray(ids, dtype="<u4")
    planes = [
        compress(np.ascontiguousarray(plane))
        for i in range(0, len(ids), block)
        for plane in ids[i : i + block].view(np.uint8).reshape(-1, PLANES).T
    ]
    return b"".join(planes), np.concatenate([[0], np.cumsum([len(p) for p in planes], dtype=np.int64)]).astype(np.int64)


def unpack(planes: bytes, index: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of blocks ``first`` up to ``last``; other blocks are not read."""
    expand = zstandard.ZstdDecompressor().decompress
    view = memoryview(planes)
    blocks = (len(index) - 1) // PLANES
    out = []
    for b in range(first, blocks if last is None else last):
        places = index[b * PLANES : b * PLANES + PLANES + 1]
        out.append(np.stack([np.frombuffer(expand(view[places[k] : places[k + 1]]), np.uint8) for k in range(PLANES)], axis=1).reshape(-1).view("<u4"))
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def write_token_planes(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, key: str = "doc_id", text: str = "text") -> None:
    """Encode the documents in ascending order of ``key`` and write their ids to ``path``.

    ``end_id`` follows each document. Null text is empty; null keys come first. Repeated keys stay
    and are ordered by a hash of the text, which also lets a key of very many rows be split.
    """
    tokenizer = TokenizerFile(docs.sparkSession, tokenizer_path)
    order = [F.col("key").asc_nulls_first(), F.col("tie")]
    keyed = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(partitions, *order).sortWithinPartitions(*order).select("key", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, segment = tokenizer.encoder(), TaskContext.get().partitionId()
        keys, parts, lengths, waiting, written = [], [], [], 0, 0

        def chunk() -> pa.RecordBatch:
            planes, index = pack(np.concatenate(parts))
            values = [[segment], [written], [waiting], [keys], [np.concatenate(lengths)], [index], [planes]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=[f.split()[0] for f in FILE_SCHEMA.split(", ")])

        for batch in batches:
            for a, b in slices(texts_of(batch.column(1)), BATCH_BYTES):
                ids, counts = encoder.encode([t or "" for t in batch.column(1).slice(a, b - a).to_pylist()])
                parts.append(np.insert(ids, np.cumsum(counts), end_id))
                lengths.append(counts + 1)
                keys += batch.column(0).slice(a, b - a).to_pylist()
                waiting += len(parts[-1])
                if waiting >= CHUNK_IDS:
                    yield chunk()
                    written += waiting
                    keys, parts, lengths, waiting = [], [], [], 0
        if keys:
            yield chunk()

    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def read_token_planes(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and their ``ids``.

    ``start`` counts the ids of all documents before it. The checksum covers the ids as
    little-endian unsigned 32-bit integers. Without ``with_ids`` the planes are read and checked, but
    the ids themselves are not returned.
    """
    chunks = spark.read.schema(FILE_SCHEMA).parquet(path)
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = (
        chunks.groupBy("segment")
        .agg(F.sum("n_ids").alias("n"))
        .select(F.col("segment").alias("of"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["planes"], row["plane_index"])
                n = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(n)
                raw = memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * (e - k) : 4 * e]) for e, k in zip(ends.tolist(), n.tolist())]
                columns = [
                    pa.array([row["segment"]] * len(n), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["first_id"] + ends - n, pa.int64()),
                    pa.array(n, pa.int64()),
                    pa.array(sums, pa.int64()),
                ]
                names = ["segment", "doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([ids[e - k : e].astype(np.int32) for e, k in zip(ends, n)], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "segment int, doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    found = chunks.drop("n_ids").mapInArrow(run, schema)
    joined = found.join(segments, found["segment"] == segments["of"])
    return joined.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else []))
