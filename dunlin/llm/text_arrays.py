"""Whole columns of text as NumPy byte arrays, and a Spark map over them.

An Arrow text column already is one UTF-8 buffer with row offsets. Working on that buffer lets the
operators of this package find words, lines and hashes for thousands of documents with a few array
operations instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text handled by one array operation; a longer document is handled alone.
SLICE_BYTES = 1 << 20

BLANKS = b" \t\n\v\f\r"

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Texts:
    """Texts of consecutive rows: their UTF-8 bytes, and where each row starts (one more at the end)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self, start: int, end: int) -> Texts:
        a, b = self.offsets[start], self.offsets[end]
        return Texts(self.data[a:b], self.offsets[start : end + 1] - a)

    def row_bytes(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()

    def totals(self, counts: np.ndarray) -> np.ndarray:
        """Sum per row of one number per byte."""
        return np.diff(running(counts)[self.offsets])


def running(counts: np.ndarray) -> np.ndarray:
    """Running sum with a leading 0, so that ``r[b] - r[a]`` sums ``counts[a:b]``."""
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def texts_of(column: pa.Array) -> Texts:
    """The rows of an Arrow string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def slices(texts: Texts, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes, or of one row."""
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(texts.offsets, texts.offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def byte_table(members: bytes | list[int], outside: bool = False) -> np.ndarray:
    """A lookup table that is true for ``members``, or for all other bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return ~table if outside else table


NOT_BLANK = byte_table(BLANKS, outside=True)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Spans:
    """Parts of a ``Texts``: byte ranges, and the number of the first one of each row (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(texts: Texts, inside: np.ndarray = NOT_BLANK) -> Spans:
    """Longest runs of bytes for which the table ``inside`` is true; none crosses rows."""
    n = len(texts.data)
    member = inside[texts.data]
    cut = np.zeros(n + 1, bool)
    cut[texts.offsets] = True
    padded = np.zeros(n + 2, bool)
    padded[1:-1] = member
    start = np.flatnonzero(member & (~padded[:-2] | cut[:-1]))
    end = np.flatnonzero(member & (~padded[2:] | cut[1:])) + 1
    return Spans(start, end, np.searchsorted(start, texts.offsets))


def find_lines(texts: Texts) -> Spans:
    """Lines split at line feeds; an empty row has one empty line."""
    feeds = np.flatnonzero(texts.data == 10)
    start = np.sort(np.concatenate([texts.offsets[:-1], feeds + 1]), kind="stable")
    end = np.sort(np.concatenate([texts.offsets[1:], feeds]), kind="stable")
    counts = np.diff(np.searchsorted(feeds, texts.offsets)) + 1
    return Spans(start, end, running(counts))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2 to the 64th."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= SLICE_BYTES + 1:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can choose a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def value_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``values``, equal for equal ranges anywhere.

    A polynomial over the values, which should look random: the sum of the range is taken from one
    running sum, then moved back to the origin with the inverse of the base.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=total[1:])
    return mix((total[end] - total[start]) * powers(_INVERSE, len(values) + 1)[start])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, equal for equal bytes anywhere."""
    return value_hashes(_BYTE_VALUES[data], start, end)


def joined_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` consecutive spans, in order: one for each start that has enough after it."""
    n = max(len(hashes) - width + 1, 0)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + hashes[k : k + n])
    return out


def row_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes made different between rows, to find repeats within a row by one sort of all."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(_INVERSE))


def map_batches(docs: DataFrame, function: Callable[[pa.RecordBatch], dict[str, pa.Array]], schema: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns of ``schema`` that ``function`` computes from each Arrow batch.

    Input columns stay, except those in ``drop`` and those with the name of a new column.
    """
    added = StructType.fromDDL(schema)
    gone = {f.name.lower() for f in added} | {c.lower() for c in drop}
    kept = [c for c in docs.columns if c.lower() not in gone]
    out = StructType([f for f in docs.schema if f.name in kept] + added.fields)
    names = [f.name for f in added]
    types = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = function(batch)
            arrays = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            arrays += [pa.array(new[n], type=types.field(n).type) if not isinstance(new[n], pa.Array) else new[n] for n in names]
            yield pa.RecordBatch.from_arrays(arrays, names=kept + names)

    return docs.mapInArrow(run, out)
