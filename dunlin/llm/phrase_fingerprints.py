"""Fingerprints of texts by the phrases a Lempel-Ziv compressor would learn from them.

A text is cut into phrases, each the shortest string not met before. Texts that compress well
together share many phrases. The fingerprint keeps, for each of a fixed number of hash ranges, a byte
of the least phrase hash in it; the share of equal bytes estimates how much two phrase sets overlap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.text_arrays import map_batches, mix, running, value_hashes

SLOTS = 128
_EMPTY = "00"
# Phrases after which a compressor starts with a new dictionary, so that memory is bounded.
DICTIONARY = 1 << 18
# Phrases of many texts that are hashed by one array operation.
HASHED_TOGETHER = 1 << 16


def _phrases(text: str) -> Iterator[set[str]]:
    """The phrases of a text, a dictionary at a time."""
    seen: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
            if len(seen) == DICTIONARY:
                yield seen
                seen = set()
    yield seen


def _add_phrases(least: np.ndarray, phrases: list[str], rows: list[int], counts: list[int]) -> None:
    """Lower the least hash per row and range of hashes to those of ``phrases``."""
    ends = running(np.fromiter(map(len, phrases), np.int64, len(phrases)))
    codes = np.frombuffer("".join(phrases).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = value_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), ends[:-1], ends[1:])
    place = np.repeat(np.array(rows, np.int64), counts) * SLOTS + (hashes % np.uint64(SLOTS)).astype(np.int64)
    np.minimum.at(least.reshape(-1), place, hashes)


def fingerprints(texts: Iterable[str]) -> list[str]:
    """Two hexadecimal digits per hash range for each text; equal texts have equal fingerprints."""
    texts = list(texts)
    none = np.iinfo(np.uint64).max
    least = np.full((len(texts), SLOTS), none)
    phrases, rows, counts = [], [], []
    for row, text in enumerate(texts):
        for found in _phrases(text):
            phrases += found
            rows.append(row)
            counts.append(len(found))
            if len(phrases) > HASHED_TOGETHER:
                _add_phrases(least, phrases, rows, counts)
                phrases, rows, counts = [], [], []
    _add_phrases(least, phrases, rows, counts)
    found = np.where(least < none, mix(least) % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8)
    return [row.tobytes().hex() for row in found]


def add_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace each text column by a fingerprint column; ``texts`` names both.

    Null text is empty; an empty text has a fingerprint of zeros. Other columns stay, unless a new one has their
    name. Rows are independent of each other.
    """

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        return {new: fingerprints(t.as_py() or "" for t in batch.column(batch.schema.get_field_index(old))) for old, new in texts.items()}

    return map_batches(docs, run, ", ".join(f"{new} string" for new in texts.values()), drop=tuple(texts))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common phrases, from 0 to 1, of two fingerprint columns.

    Ranges that are empty in both say nothing; two empty texts are alike. Equal bytes by chance are taken off.
    """
    slots = F.sequence(F.lit(1), F.lit(2 * SLOTS - 1), F.lit(2))

    def count(test) -> Column:
        return F.size(F.filter(slots, lambda i: test(F.substring(a, i, F.lit(2)), F.substring(b, i, F.lit(2)))))

    used = count(lambda x, y: (x != _EMPTY) | (y != _EMPTY))
    equal = count(lambda x, y: (x == y) & (x != _EMPTY))
    chance = 1 / 255
    return F.when(F.col(a) == F.col(b), F.lit(1.0)).otherwise(F.greatest((equal / used - chance) / (1 - chance), F.lit(0.0)))
