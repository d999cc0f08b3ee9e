"""Remove passages that an earlier document already has, with suffix arrays over the whole corpus.

A passage is any string of ``width`` bytes. To bring equal passages of all documents together, every
passage is filed under the least hash of the short strings inside it; neighbouring passages mostly
share it, so they travel as one segment. Only segments whose hash occurs in two documents travel.

For each bucket of hashes, a suffix array with common-prefix lengths is built over its distinct
segments. One scan with a stack walks its tree of common-prefix intervals; an interval whose members
differ in the byte before them is a maximal repeat, and the scan gives its length and all its
occurrences. Each occurrence then learns the least document that has it.

Texts are packed into slices, and every slice sends a bucket each distinct segment once. A passage
with very many copies therefore arrives as one entry per slice. Around a passage that many different
texts quote, the segments differ and would still crowd under one hash. Such hashes are found by a
count over all slices, and their passages are filed one by one under their own hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.sketches import COUNTERS, count_levels
from dunlin.llm.text_arrays import _BASE, _BYTE_VALUES, _INVERSE, Texts, mix, powers, running, slices, span_hashes, texts_of
from dunlin.session import workspace

GRAM = 20
SLICE = 6 << 20
BUCKET = 8 << 20
# Different segments under one hash from which on their passages are filed one by one.
CROWD = 1 << 14
LAST = np.iinfo(np.int64).max


def squeeze(values: np.ndarray | bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes() if isinstance(values, np.ndarray) else values)


def expand(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), kind)


@dataclass
class Segments:
    """Runs of passages: first byte, number of passages, document row, the hash they are filed under, and the hash of their bytes."""

    start: np.ndarray
    count: np.ndarray
    row: np.ndarray
    value: np.ndarray
    content: np.ndarray

    def take(self, which: np.ndarray) -> Segments:
        return Segments(self.start[which], self.count[which], self.row[which], self.value[which], self.content[which])

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The first segment of each content, and which of these every segment equals."""
        _, first, same = np.unique(self.content, return_index=True, return_inverse=True)
        return first, same


def expand_ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...``, ``count[i]`` numbers for each i, in a row."""
    ends = np.cumsum(count)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - ends + count, count)


def find_segments(texts: Texts, width: int, crowds: np.ndarray | None = None) -> Segments:
    """Segments of all passages, none longer than twice ``width``.

    Passages whose hash is marked in ``crowds`` are segments of their own, filed under their own hash.
    """
    parts = []
    for a, b in slices(texts, 1 << 20):
        part = texts.rows(a, b)
        n = len(part.data) - width + 1
        if n <= 0:
            continue
        inverse = powers(_INVERSE, len(part.data) + 1)
        total = np.zeros(len(part.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part.data] * powers(_BASE, len(part.data)), out=total[1:])
        least = mix((total[GRAM:] - total[:-GRAM]) * inverse[: len(total) - GRAM])
        span, have = width - GRAM + 1, 1
        while have < span:
            step = min(have, span - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        row = np.repeat(np.arange(len(part)), np.diff(part.offsets))[:n]
        inside = np.arange(n) + width <= part.offsets[row + 1]
        new = np.ones(n, bool)
        new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
        place = np.flatnonzero(new)
        since = np.arange(n) - np.repeat(place, np.diff(np.append(place, n)))
        start = np.flatnonzero(inside & (since % span == 0))
        stop = np.flatnonzero(inside & np.append((since % span == span - 1)[:-1] | new[1:] | ~inside[1:], True))
        count, value = stop - start + 1, least[start]
        if crowds is not None:
            crowded = crowds[value & np.uint64(COUNTERS - 1)]
            single = expand_ranges(start[crowded], count[crowded])
            own = mix((total[single + width] - total[single]) * inverse[single])
            start, value = np.concatenate([start[~crowded], single]), np.concatenate([value[~crowded], own])
            count = np.concatenate([count[~crowded], np.ones(len(single), np.int64)])
        content = mix((total[start + count + width - 1] - total[start]) * inverse[start])
        parts.append(Segments(start + texts.offsets[a], count, row[start] + a, value, content))
    if not parts:
        return Segments(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    return Segments(*(np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Segments)))


def find_crowds(packed: DataFrame, width: int, crowd: int) -> np.ndarray | None:
    """Marks of the hashes that ``crowd`` different segments share, or None if there are none.

    Hashes share a fixed number of counters by their lower bits, so the marks can be broadcast for
    any corpus. Once all counters are well filled, a crowd must also be eight times their mean.
    """

    def values(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for offsets, data in zip(*batch.columns):
            texts = Texts(expand(data.as_py(), np.uint8), expand(offsets.as_py(), np.int64))
            segments = find_segments(texts, width)
            yield segments.value[segments.distinct()[0]]

    counts = np.exp2(count_levels(packed.select("offsets", "texts"), values) / np.float32(8)) - 1
    marks = counts >= max(crowd, 8 * float(counts.mean(dtype=np.float64)))
    return marks if marks.any() else None


def suffix_order(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of the given suffixes, and the common prefix of each with the one before it."""
    words = []
    padded = np.concatenate([data, np.zeros(8 * (int(length.max()) // 8 + 2), np.uint8)])
    for k in range(0, int(length.max()), 8):
        word = np.zeros(len(start), np.uint64)
        for j in range(8):
            byte = np.where(k + j < length, padded[start + k + j], 0)
            word = (word << np.uint64(8)) | byte.astype(np.uint64)
        words.append(word)
    order = np.lexsort([length, *words[::-1]])
    common, open_ = np.zeros(len(start), np.int64), np.ones(len(start) - 1, bool)
    for word in words:
        differ = word[order][1:] ^ word[order][:-1]
        same = np.full(len(differ), 8)
        bits = np.frexp((differ >> np.uint64(32)).astype(np.float64))[1] + 32
        low = np.frexp((differ & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]
        bits = np.where(differ >> np.uint64(32) > 0, bits, low)
        same = np.where(differ > 0, (64 - bits) // 8, 8)
        common[1:] += np.where(open_, same, 0)
        open_ &= differ == 0
    common[1:] = np.minimum(common[1:], np.minimum(length[order][1:], length[order][:-1]))
    return order, common


def maximal_repeats(common: np.ndarray, before: np.ndarray, least: int) -> np.ndarray:
    """Rows of (length, first, last): intervals of the suffix array that are maximal repeats.

    ``common`` holds the common prefix with the suffix before, ``before`` the byte before each suffix
    in the same order, negative where it is not known. An interval whose members all have the same
    byte before them is part of a longer repeat and left out.
    """
    change = np.zeros(len(common), np.int64)
    change[1:] = np.where((before[1:] != before[:-1]) | (before[1:] < 0), np.arange(1, len(common)), 0)
    change = np.maximum.accumulate(change).tolist()
    found: list[tuple[int, int, int]] = []
    long = common >= least
    at = np.flatnonzero(long | np.append(False, long[:-1]))
    stack: list[tuple[int, int]] = []
    for i, length in zip(at.tolist(), common[at].tolist()):
        left = i - 1
        while stack and stack[-1][0] > length:
            size, left = stack.pop()
            if change[i - 1] > left:
                found.append((size, left, i - 1))
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, left))
    end = len(common) - 1
    while stack:
        size, left = stack.pop()
        if change[end] > left:
            found.append((size, left, end))
    return np.array(found, np.int64).reshape(-1, 3)


def least_documents(data: np.ndarray, count: np.ndarray, value: np.ndarray, document: np.ndarray, width: int) -> np.ndarray:
    """For every passage of the segments in ``data``, the least document that holds it."""
    start = running(count + width - 1)
    hashes = span_hashes(data, start[:-1], start[1:])
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    least = np.full(len(first), LAST)
    np.minimum.at(least, same, document)
    n, start = count[first], start[:-1][first]
    offset = running(n)
    known = np.repeat(least, n)
    # Segments that are alone under their hash share no passage with another one.
    _, group, sizes = np.unique(value[first], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(sizes[group] > 1)
    if len(shared):
        suffix = expand_ranges(start[shared], n[shared])
        passage = expand_ranges(offset[shared], n[shared])
        inside = passage - np.repeat(offset[shared], n[shared])
        order, common = suffix_order(data, suffix, np.repeat(n[shared], n[shared]) + width - 1 - inside)
        before = np.where(inside > 0, data[suffix - 1].astype(np.int64), -1)[order]
        repeats = maximal_repeats(common, before, width)
        if len(repeats):
            passage = passage[order]
            length, left, right = repeats.T
            members = expand_ranges(left, right - left + 1)
            of = np.repeat(np.arange(len(repeats)), right - left + 1)
            lowest = np.minimum.reduceat(known[passage[members]], running(right - left + 1)[:-1])
            covered = length[of] - width + 1
            np.minimum.at(known, expand_ranges(passage[members], covered), np.repeat(lowest[of], covered))
    return known[expand_ranges(offset[:-1][same], count)]


class _Slice:
    """One row of packed documents, with its segments."""

    def __init__(self, row: dict, width: int, buckets: int, crowds: np.ndarray | None) -> None:
        self.texts = Texts(expand(row["texts"], np.uint8), expand(row["offsets"], np.int64))
        self.keys = expand(row["keys"], np.int64)
        self.segments = find_segments(self.texts, width, crowds)
        self.buckets = buckets
        self.values, self.of = np.unique(self.segments.value, return_inverse=True)
        self.values_bucket = (self.values % np.uint64(buckets)).astype(np.int64)
        self.by_bucket = np.argsort(self.values_bucket, kind="stable")

    def bucket_parts(self, bucket: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Bucket, first and last place of each run in a sorted array of buckets."""
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(0, int)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield int(bucket[a]), a, b

    def repeated(self, marks: list[dict]) -> Segments:
        """Segments whose hash occurs in another slice or in two documents of this one."""
        low, high = np.full(len(self.values), LAST), np.full(len(self.values), -1)
        np.minimum.at(low, self.of, self.segments.row)
        np.maximum.at(high, self.of, self.segments.row)
        known = low < high
        parts = {b: self.by_bucket[i:j] for b, i, j in self.bucket_parts(self.values_bucket[self.by_bucket])}
        for mark in marks:
            part = parts[mark["bucket"]]
            known[part] |= np.unpackbits(np.frombuffer(mark["marks"], np.uint8), count=len(part)).astype(bool)
        return self.segments.take(known[self.of])

    def distinct(self, found: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One segment for each content, sorted by bucket, their buckets, and which one each segment equals."""
        first, same = found.distinct()
        bucket = (found.value[first] % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return first[order], bucket[order], place[same]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_slices(docs: DataFrame) -> DataFrame:
    """Documents (``key``, ``text``) packed into rows of about six megabytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, keys, datas, sizes, waiting = TaskContext.get().partitionId() << 32, [], [], [], 0
        schema = pa.schema([("slice", pa.int64()), ("bytes", pa.int64()), ("keys", pa.binary()), ("offsets", pa.binary()), ("texts", pa.binary())])

        def row() -> pa.RecordBatch:
            data, offsets = np.concatenate(datas), running(np.concatenate(sizes))
            return _batch([(number, len(data), squeeze(np.concatenate(keys)), squeeze(offsets), squeeze(data))], schema)

        for batch in batches:
            texts = texts_of(batch.column(1))
            key = batch.column(0).fill_null(LAST).to_numpy(zero_copy_only=False)
            for a, b in slices(texts, SLICE // 4):
                part = texts.rows(a, b)
                keys.append(key[a:b])
                datas.append(part.data)
                sizes.append(np.diff(part.offsets))
                waiting += len(part.data) + 100 * len(part)
                if waiting >= SLICE:
                    yield row()
                    number, keys, datas, sizes, waiting = number + 1, [], [], [], 0
        if keys:
            yield row()

    return docs.mapInArrow(run, "slice long, bytes long, keys binary, offsets binary, texts binary")


def remove_repeats(
    docs: DataFrame, width: int = 50, key: str = "doc_id", text: str = "text", with_text: bool = True, crowd: int = CROWD
) -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept_sha256`` and the bytes that stay, per document.

    Removed is every byte covered by a string of ``width`` bytes that also starts in a document with
    a smaller key. Null text is empty. A null key is larger than any other, and documents with equal
    keys do not remove anything from each other. Other columns are not returned. ``crowd`` changes
    how the work is spread, not the result.
    """
    if width <= GRAM:
        raise ValueError(f"width must be over {GRAM} bytes")
    spark = docs.sparkSession
    folder = workspace(spark, "repeated-passages")
    pack_slices(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))).write.parquet(f"{folder}/slices")
    packed = spark.read.parquet(f"{folder}/slices")
    total = packed.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(spark.sparkContext.defaultParallelism, -(-total // BUCKET))
    crowds = find_crowds(packed, width, crowd)
    shared = None if crowds is None else spark.sparkContext.broadcast(crowds)

    def each_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, _Slice]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield row, _Slice(row, width, buckets, shared and shared.value)

    def send_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32()), ("slice", pa.int64()), ("hashes", pa.binary())])
        for row, one in each_slice(batches):
            hashes = (one.values[one.by_bucket] >> np.uint64(32)).astype(np.uint32)
            yield _batch([(b, row["slice"], hashes[i:j].tobytes()) for b, i, j in one.bucket_parts(one.values_bucket[one.by_bucket])], schema)

    def mark(rows: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h.as_py(), np.uint32) for h in rows.column("hashes")]
        _, same, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        ends = np.cumsum([len(h) for h in hashes])
        marks = [np.packbits(m).tobytes() for m in np.split(counts[same] > 1, ends[:-1])]
        return pa.table({"bucket": rows.column("bucket"), "slice": rows.column("slice"), "marks": pa.array(marks, pa.binary())})

    hashes = packed.mapInArrow(send_hashes, "bucket int, slice long, hashes binary")
    hashes.groupBy("bucket").applyInArrow(mark, "bucket int, slice long, marks binary").write.parquet(f"{folder}/marks")
    marks = spark.read.parquet(f"{folder}/marks").groupBy("slice").agg(F.collect_list(F.struct("bucket", "marks")).alias("marks"))

    def send_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32()), ("slice", pa.int64()), ("counts", pa.binary()), ("hashes", pa.binary()), ("least", pa.binary()), ("texts", pa.binary())])
        for row, one in each_slice(batches):
            found = one.repeated(row["marks"] or [])
            first, bucket, same = one.distinct(found)
            least = np.full(len(first), LAST)
            np.minimum.at(least, same, one.keys[found.row])
            count, start, value = found.count[first], found.start[first], (found.value[first] >> np.uint64(32)).astype(np.uint32)
            out = []
            for b, i, j in one.bucket_parts(bucket):
                data = one.texts.data[expand_ranges(start[i:j], count[i:j] + width - 1)]
                out.append((b, row["slice"], count[i:j].astype(np.uint16).tobytes(), value[i:j].tobytes(), squeeze(least[i:j]), squeeze(data)))
            yield _batch(out, schema)

    def find(rows: pa.Table) -> pa.Table:
        def column(name: str, read) -> list[np.ndarray]:
            return [read(v.as_py()) for v in rows.column(name)]

        counts = column("counts", lambda v: np.frombuffer(v, np.uint16).astype(np.int64))
        known = least_documents(
            np.concatenate(column("texts", lambda v: expand(v, np.uint8))),
            np.concatenate(counts),
            np.concatenate(column("hashes", lambda v: np.frombuffer(v, np.uint32))),
            np.concatenate(column("least", lambda v: expand(v, np.int64))),
            width,
        )
        ends = np.cumsum([int(c.sum()) for c in counts])
        found = [squeeze(k) for k in np.split(known, ends[:-1])]
        return pa.table({"bucket": rows.column("bucket"), "slice": rows.column("slice"), "known": pa.array(found, pa.binary())})

    segments = packed.join(marks, "slice", "left").mapInArrow(
        send_segments, "bucket int, slice long, counts binary, hashes binary, least binary, texts binary"
    )
    segments.groupBy("bucket").applyInArrow(find, "bucket int, slice long, known binary").write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known").groupBy("slice").agg(F.collect_list(F.struct("bucket", "known")).alias("known"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [(key, pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
        schema = pa.schema(kinds + [("kept", pa.binary())] * with_text)
        for row, one in each_slice(batches):
            found, texts = one.repeated(row["marks"] or []), one.texts
            first, _, same = one.distinct(found)
            parts = sorted(row["known"] or [], key=lambda k: k["bucket"])
            least = np.concatenate([expand(p["known"], np.int64) for p in parts]) if parts else np.zeros(0, np.int64)
            offset = running(found.count[first])[:-1]
            passage = expand_ranges(found.start, found.count)
            passage = passage[least[expand_ranges(offset[same], found.count)] < np.repeat(one.keys[found.row], found.count)]
            edge = np.bincount(passage, minlength=len(texts.data) + 1) - np.bincount(passage + width, minlength=len(texts.data) + 1)
            gone = np.cumsum(edge)[: len(texts.data)] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            begins = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            opens[begins] = gone[begins]
            removed, spans = texts.totals(gone), texts.totals(opens)
            left = texts.data[~gone].tobytes()
            ends = running(~gone)[texts.offsets].tolist()
            out = []
            for i, k in enumerate(one.keys.tolist()):
                kept = left[ends[i] : ends[i + 1]]
                values = (None if k == LAST else k, int(texts.offsets[i + 1] - texts.offsets[i]), int(removed[i]), int(spans[i]), hashlib.sha256(kept).hexdigest())
                out.append(values + (kept,) * with_text)
            yield _batch(out, schema)

    result = f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return packed.join(marks, "slice", "left").join(known, "slice", "left").mapInArrow(cut, result)
