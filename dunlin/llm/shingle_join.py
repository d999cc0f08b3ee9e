"""Exact Jaccard join of documents on word shingles, by prefixes of their rarest shingles.

All shingles have one order, rarest first. Two sets that are similar enough must share a shingle
among the first few of each, so only those prefixes are joined. Before a pair is compared in full it
must pass three filters: the sizes may not differ too much, the places of the shared shingle must
leave room for enough common ones, and so must the counts of the sets' shingles by hash range.

Groups of near copies are handled without listing all their pairs. Documents with equal sets are one
node. In a first round, the nodes that share a shingle are compared with one of them; after that,
only nodes that are not yet connected are compared with each other. Every link between different
components is therefore found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.sketches import COUNTERS, count_levels
from dunlin.llm.text_arrays import LOWER, Texts, find_words, joined_hashes, mix, running, slices, span_hashes, texts_of
from dunlin.llm.tokens import forget_words
from dunlin.operators.components import connected_components
from dunlin.session import workspace

RANGES = 32


def shingle_sets(texts: Texts, width: int, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, rarest first, and where each row starts.

    A text with fewer words than ``width`` has all its words as one shingle.
    """
    texts = Texts(LOWER[texts.data], texts.offsets)
    words = find_words(texts)
    hashes, counts = span_hashes(texts.data, words.start, words.end), np.diff(words.first)
    row = words.rows()
    full = joined_hashes(hashes, width)
    whole = row[width - 1 :] == row[: len(full)] if len(full) else np.zeros(0, bool)
    values, rows = [full[whole]], [row[: len(full)][whole]]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        if len(short):
            values.append(joined_hashes(hashes, n)[words.first[short]])
            rows.append(short)
    value, row = np.concatenate(values), np.concatenate(rows)
    order = value >> np.uint64(8)
    if levels is not None:
        order |= levels[value & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(56)
    by = np.argsort(order)
    small = row[by].astype(np.uint16) if len(texts) < 1 << 16 else row[by]
    by = by[np.argsort(small, kind="stable")]
    value, row = value[by], row[by]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def set_ids(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit id per set, whatever the order of its values."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))


def _text_slices(batch: pa.RecordBatch, text: str) -> Iterator[tuple[int, int, Texts]]:
    """Texts in slices; a worker that encoded texts in an earlier task gives that memory back first."""
    forget_words()
    texts = texts_of(batch.column(batch.schema.get_field_index(text)))
    for a, b in slices(texts):
        yield a, b, texts.rows(a, b)


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: key, size and id of its set, the prefix to join on and its counts by hash range."""
    levels = docs.sparkSession.sparkContext.broadcast(
        count_levels(docs.select("text"), lambda batch: (shingle_sets(t, width)[0] for _, _, t in _text_slices(batch, "text")))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in _text_slices(batch, "text"):
                values, first = shingle_sets(texts, width, levels.value)
                n = np.diff(first)
                length = np.where(n > 0, n + (-percent * n // 100) + 1, 0)
                row = np.repeat(np.arange(len(n)), n)
                head = np.arange(len(values)) - first[:-1][row] < length[row]
                ranges = np.bincount(row * RANGES + (values >> np.uint64(59)).astype(np.int64), minlength=len(n) * RANGES)
                columns = [
                    batch.column(0).slice(a, b - a),
                    pa.array(n, pa.int64()),
                    pa.array(set_ids(values, first), pa.int64(), mask=n == 0),
                    _lists(values[head].view(np.int64), running(length), pa.int64()),
                    _lists(ranges, np.arange(len(n) + 1) * RANGES, pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "n", "node", "prefix", "ranges"])

    return docs.mapInArrow(run, "key long, n long, node long, prefix array<long>, ranges array<int>")


def _enough(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether ``common`` shared shingles make two sets of ``n`` and ``m`` similar enough."""
    return 100 * common >= percent * (n + m - common)


def _passes(a: str, b: str, percent: int) -> Column:
    """Length filter and positional filter at a shared shingle."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    room = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & _enough(room, n, m, percent)


class _Verifier:
    """Compares pairs of nodes in full; the sets are read again from the texts that need it."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> None:
        self._docs, self._nodes, self._width, self._percent = docs, nodes, width, percent

    def links(self, pairs: DataFrame, path: str) -> DataFrame:
        """The pairs (``a``, ``b``) that are similar enough; all candidates are kept under ``path``."""
        spark, nodes = pairs.sparkSession, self._nodes
        for side in "ab":
            pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("ranges").alias(f"r_{side}")), side)
        most = F.aggregate(F.zip_with("r_a", "r_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
        pairs = pairs.where(_enough(most, F.col("n_a"), F.col("n_b"), self._percent)).select("a", "b", "n_a", "n_b")
        pairs.write.parquet(f"{path}/pairs")
        pairs = spark.read.parquet(f"{path}/pairs")
        sets = self._sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        sets.write.parquet(f"{path}/sets")
        sets = spark.read.parquet(f"{path}/sets")
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"s_{side}")), side)
        common = F.size(F.array_intersect("s_a", "s_b"))
        pairs.where(_enough(common, F.col("n_a"), F.col("n_b"), self._percent)).select("a", "b").write.parquet(f"{path}/links")
        return spark.read.parquet(f"{path}/links")

    def _sets(self, wanted: DataFrame) -> DataFrame:
        """Shingles of the wanted nodes. A table of fixed size leaves out most others before the shuffle."""
        width = self._width
        marks = self._docs.sparkSession.sparkContext.broadcast(
            count_levels(wanted, lambda batch: [batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)])
        )

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sent: set[int] = set()
            for batch in batches:
                for _, _, texts in _text_slices(batch, "text"):
                    values, first = shingle_sets(texts, width)
                    ids = set_ids(values, first)
                    maybe = np.flatnonzero((marks.value[ids.view(np.uint64) & np.uint64(COUNTERS - 1)] > 0) & (np.diff(first) > 0))
                    rows = [i for i in maybe.tolist() if ids[i] not in sent and not sent.add(ids[i])]
                    if len(sent) > 1_000_000:
                        sent.clear()
                    found = [values[first[i] : first[i + 1]].view(np.int64) for i in rows]
                    yield pa.RecordBatch.from_arrays([pa.array(ids[rows], pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["node", "shingles"])

        found = self._docs.select("text").mapInArrow(run, "node long, shingles array<long>")
        return found.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("shingles").alias("shingles"))


def similar_groups(docs: DataFrame, width: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``docs``.

    Words are lower-cased (A to Z) and split at blanks. Two documents are linked when their distinct
    ``width``-word shingles have a Jaccard similarity of at least ``percent`` hundredths; the
    component id is the least key that links lead to. Null or empty text has no shingles and no
    links, so its component is its own key. Null keys are not least; repeated keys keep their rows.
    """
    spark = docs.sparkSession
    folder = workspace(spark, "shingle-join")
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    _signatures(docs, width, percent).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("n").alias("n"), F.first("ranges").alias("ranges"))
    prefixes = rows.where("node is not null").groupBy("node").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    entries = prefixes.select("node", "n", F.posexplode("prefix").alias("pos", "shingle"))

    # Shingles in more than one prefix, each with the node that has it earliest: the hub.
    hubs = entries.groupBy("shingle").agg(F.count("*").alias("nodes"), F.min(F.struct("pos", "n", "node")).alias("hub"))
    entries.join(hubs.where("nodes > 1"), "shingle").drop("nodes").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    compare = _Verifier(docs, nodes, width, percent)
    ordered = (F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    first = (
        entries.alias("e")
        .where((F.col("node") != F.col("hub.node")) & _passes("e", "hub", percent))
        .select(F.col("node").alias("x"), F.col("hub.node").alias("y"))
        .select(*ordered)
        .distinct()
    )
    links = compare.links(first, f"{folder}/first")
    roots = connected_components(links)

    # Pairs that share a shingle but no component; one side is always outside the hub's component.
    def placed(df: DataFrame, node: Column, name: str) -> DataFrame:
        found = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
        return df.join(found, node == F.col("_node"), "left").withColumn(name, F.coalesce("_root", node)).drop("_node", "_root")

    entries = placed(placed(entries, F.col("node"), "root"), F.col("hub.node"), "hub_root").drop("hub")
    outside = F.col("x.root") != F.col("x.hub_root")
    once = (F.col("y.root") == F.col("y.hub_root")) | (F.col("x.node") < F.col("y.node"))
    second = (
        entries.alias("x")
        .where(outside)
        .join(entries.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & once & _passes("x", "y", percent))
        .select(F.col("x.node").alias("x"), F.col("y.node").alias("y"))
        .select(*ordered)
        .distinct()
        .join(spark.read.parquet(f"{folder}/first/pairs"), ["a", "b"], "left_anti")
    )
    more = compare.links(second, f"{folder}/second")
    roots = connected_components(links.union(more))

    grouped = rows.select("key", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.where("root is not null").groupBy("root").agg(F.min("key").alias("least"))
    found = grouped.join(least, "root", "left")
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("least")).alias("component_id"))
