"""Quality scores by the votes of the most similar labelled documents.

Documents are described by their words and by the shapes of these: letters by case, digits, and
punctuation as it is, in pairs of neighbours, with repeated words marked. A word weighs more the
fewer documents have it and the more its documents differ in label from the others. A latent-semantic
projection, fitted on a bounded number of labelled documents, turns these counts into short vectors. The labelled vectors
are broadcast, every document is compared with all of them, and the labels of the nearest are
averaged with their cosine similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.text_arrays import LOWER, Texts, byte_table, find_words, joined_hashes, map_batches, running, slices, span_hashes, texts_of

FEATURES = 1024
# Words are told apart by 16 bits of their hash.
WORD_FEATURES = 1 << 16
# Word features that are held as a full matrix at a time.
WORD_BLOCK = 1 << 12
REPEATED = np.uint64(0x2545F4914F6CDD1D)

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[65:91] = ord("A")
_SHAPE[48:58] = ord("0")

_LETTERS = byte_table([b for b in range(256) if b >= 128 or chr(b).isalnum()])


def shape_counts(texts: Texts) -> np.ndarray:
    """One row of feature counts per text, damped and scaled to length 1."""
    words = find_words(texts)
    row, n = words.rows(), len(texts)
    if not len(words):
        return np.zeros((n, FEATURES), np.float32)
    hashes = span_hashes(texts.data, words.start, words.end)
    again = np.zeros(len(words), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    shape = _SHAPE[texts.data]
    keep = np.ones(len(shape), bool)
    keep[1:] = shape[1:] != shape[:-1]
    keep[words.start] = True
    place = running(keep)
    shapes = span_hashes(shape[keep], place[words.start], place[words.end])
    shapes = np.where(again, REPEATED, shapes)
    pairs = joined_hashes(shapes, 2)
    inside = row[1:] == row[:-1]
    feature = np.concatenate([shapes, pairs[inside]]) % np.uint64(FEATURES)
    at = np.concatenate([row, row[1:][inside]]) * FEATURES + feature.astype(np.int64)
    counts = np.sqrt(np.bincount(at, minlength=n * FEATURES).reshape(n, FEATURES)).astype(np.float32)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def word_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and damped count of the words of each text, by row, then feature."""
    lowered = Texts(LOWER[texts.data], texts.offsets)
    words = find_words(lowered, _LETTERS)
    feature = (span_hashes(lowered.data, words.start, words.end) % np.uint64(WORD_FEATURES)).astype(np.int64)
    found, counts = np.unique(words.rows() * WORD_FEATURES + feature, return_counts=True)
    return found // WORD_FEATURES, found % WORD_FEATURES, np.sqrt(counts).astype(np.float32)


def word_weights(row: np.ndarray, feature: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Inverse document frequency times the standard score of the difference between the labels."""
    n, ones = len(labels), labels.sum()
    having = np.bincount(feature, minlength=WORD_FEATURES)
    if not 0 < ones < n:
        return np.zeros(WORD_FEATURES, np.float32)
    having_one = np.bincount(feature, labels[row], WORD_FEATURES)
    one, zero = (having_one + 0.5) / (ones + 1), (having - having_one + 0.5) / (n - ones + 1)
    share = (one * ones + zero * (n - ones)) / n
    score = np.abs(one - zero) / np.sqrt(share * (1 - share) * (1 / ones + 1 / (n - ones)))
    return (np.log((1 + n) / (1 + having)) * score).astype(np.float32)


def _weighted(row: np.ndarray, feature: np.ndarray, counts: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Weighted counts, each row scaled to length 1."""
    values = counts * weights[feature]
    length = np.sqrt(np.bincount(row, values * values, n))
    return (values / np.maximum(length, 1e-9)[row]).astype(np.float32)


@dataclass
class VotingModel:
    """Weights of words, projections to latent dimensions, and the vectors and labels that vote."""

    weights: np.ndarray
    word_projection: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, texts: Texts) -> np.ndarray:
        """The latent vector of each text, of length 1."""
        row, feature, counts = word_counts(texts)
        values = _weighted(row, feature, counts, self.weights, len(texts))
        out = shape_counts(texts) @ self.projection
        if len(row):
            first = np.flatnonzero(np.diff(row, prepend=-1))
            out[row[first]] += np.add.reduceat(self.word_projection[feature] * values[:, None], first)
        return _unit(out)

    def score(self, texts: Texts) -> np.ndarray:
        """Weighted share of label 1 among the nearest vectors of each text."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        near = self.project(texts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, nearest, axis=1), 0)
        total = weight.sum(axis=1)
        votes = (weight * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9)
        return np.clip(np.where(total > 1e-6, votes, self.labels.mean()), 0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def sample_labels(labels: DataFrame, key: str = "doc_id", label: str = "label", per_label: int = 1000) -> DataFrame:
    """About ``per_label`` rows of each label (0 or 1), chosen by a hash of their key.

    The result does not grow with the labels, so it can be broadcast to find the documents.
    """
    rows = labels.select(F.col(key), F.col(label).cast("int").alias("label")).where(F.col(key).isNotNull() & F.col("label").isin(0, 1)).distinct()
    sizes = rows.groupBy("label").agg(F.count("*").alias("size"))
    return rows.join(sizes, "label").where(F.pmod(F.xxhash64(key), F.col("size")) < per_label).select(key, "label")


def fit_votes(labelled: DataFrame, text: str = "text", label: str = "label", per_label: int = 1000, dimensions: int = 48, neighbours: int = 15) -> VotingModel:
    """Fit on about ``per_label`` texts of each label (0 or 1), chosen by a hash of their text.

    Rows without text or label are left out. Without any, every score is 0.5.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    sizes = rows.groupBy("label").agg(F.count("*").alias("size"))
    chosen = rows.join(sizes, "label").where(F.pmod(F.xxhash64("text"), F.col("size")) < per_label).select("text", "label")

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        texts = texts_of(batch.column(0))
        out: dict[str, list] = {"shapes": [], "words": [], "counts": []}
        for a, b in slices(texts):
            part = texts.rows(a, b)
            row, feature, counts = word_counts(part)
            ends = np.searchsorted(row, np.arange(len(part) + 1))
            out["shapes"] += [c.tobytes() for c in shape_counts(part)]
            out["words"] += [feature[i:j].astype(np.uint16).tobytes() for i, j in zip(ends, ends[1:])]
            out["counts"] += [counts[i:j].tobytes() for i, j in zip(ends, ends[1:])]
        return out

    found = map_batches(chosen, run, "shapes binary, words binary, counts binary", drop=("text",)).collect()
    found.sort(key=lambda r: (r["shapes"], r["words"], r["counts"], r["label"]))
    labels = np.array([r["label"] for r in found], float)
    if not found:
        return VotingModel(np.zeros(WORD_FEATURES, np.float32), np.zeros((WORD_FEATURES, 1), np.float32), np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), labels, neighbours)
    shapes = np.stack([np.frombuffer(r["shapes"], np.float32) for r in found])
    row = np.repeat(np.arange(len(found)), [len(r["words"]) // 2 for r in found])
    feature = np.frombuffer(b"".join(r["words"] for r in found), np.uint16)
    counts = np.frombuffer(b"".join(r["counts"] for r in found), np.float32)
    weights = word_weights(row, feature, labels)
    values = _weighted(row, feature, counts, weights, len(found))
    order = np.argsort(feature, kind="stable")
    row, feature, values = row[order], feature[order].astype(np.int64), values[order]

    def blocks() -> Iterator[tuple[int, np.ndarray]]:
        for low in range(0, WORD_FEATURES, WORD_BLOCK):
            a, b = np.searchsorted(feature, [low, low + WORD_BLOCK])
            block = np.zeros((len(found), WORD_BLOCK), np.float32)
            block[row[a:b], feature[a:b] - low] = values[a:b]
            yield low, block

    # The axes of the joined counts, from the products of all pairs of documents.
    products = (shapes @ shapes.T).astype(float)
    for _, block in blocks():
        products += block @ block.T
    sizes, axes = np.linalg.eigh(products)
    strong = np.flatnonzero(sizes > 1e-6 * max(sizes[-1], 1e-9))[-dimensions:]
    axes = (axes[:, strong] / np.sqrt(sizes[strong])).astype(np.float32)
    word_projection = np.concatenate([block.T @ axes for _, block in blocks()])
    vectors = _unit((products @ axes).astype(np.float32))
    return VotingModel(weights, word_projection, shapes.T @ axes, vectors, labels, neighbours)


def vote_quality(docs: DataFrame, model: VotingModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``threshold`` on); ``text`` itself is left out.

    Null text and text without words resembles nothing and gets the mean label of the model. Other
    columns stay, unless a new one has their name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        texts = texts_of(batch.column(batch.schema.get_field_index(text)))
        scores = [np.zeros(0)]
        for a, b in slices(texts):
            for i in range(a, b, 1000):
                scores.append(shared.value.score(texts.rows(i, min(i + 1000, b))))
        score = np.concatenate(scores).astype(float)
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_batches(docs, run, "score double, predicted int", drop=(text,))
