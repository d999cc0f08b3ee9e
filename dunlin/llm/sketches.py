"""Counts of 64-bit values in a table of fixed size, built over all rows.

Values share counters by their lower bits, so a count is never too low. The table has the same size
for any input, which makes it safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

COUNTERS = 1 << 23
PARTS = 64


def count_levels(rows: DataFrame, values: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> np.ndarray:
    """Eight times the binary logarithm of each counter plus one, as bytes; 0 means no value."""
    width = COUNTERS // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for found in values(batch):
                np.add.at(counts, found & np.uint64(COUNTERS - 1), np.uint32(1))
        if counts.any():
            compress = zstandard.ZstdCompressor(level=1).compress
            parts = [compress(np.ascontiguousarray(p)) for p in counts.reshape(PARTS, width)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = totals.setdefault(part, np.zeros(width, np.uint64))
                total += np.frombuffer(expand(counts.as_py()), np.uint32)
        levels = [np.minimum(8 * np.log2(t + 1.0), 255).astype(np.uint8).tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    out = np.zeros((PARTS, width), np.uint8)
    for part, levels in rows.mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(add, schema).collect():
        out[part] = np.frombuffer(levels, np.uint8)
    return out.reshape(-1)
