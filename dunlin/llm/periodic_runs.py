"""Find runs of words that repeat with a period, such as a sentence written again and again.

Each text is read word by word. Earlier occurrences of a word open diagonals: a diagonal is a lag at
which the words go on being equal, and the run it stands for is emitted at the word where it ends.
Three rules keep the diagonals few without losing a run:

* Only stretches whose words all occurred a short time before are read this way. Array operations
  find them for many texts at once, and most texts have none.
* A lag from 2**k on opens at every 2**k-th word only, since a run has three periods of repeated
  words. Equal words before the opening are added when the diagonal ends.
* A lag does not open where a run of a shorter period reaches back a sum of both periods: runs of
  different periods cannot overlap that much, so it would be a multiple of the shorter one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.llm.text_arrays import Texts, find_words, map_batches, row_keys, running, slices, span_hashes, texts_of

# A run has this many words and periods at least.
SHORTEST = 6
PERIODS = 4

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Run(NamedTuple):
    start: int
    length: int
    period: int


class _Reader:
    """Finds the runs in a row of word keys; keys of different texts differ."""

    def __init__(self, keys: np.ndarray) -> None:
        self.words = keys.tolist()
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        self.since = np.full(len(keys), len(keys))
        self.since[order[1:][same]] = (order[1:] - order[:-1])[same]
        self.found: dict[tuple[int, int], Run] = {}
        # End of the first period of the run, of those over a word, where it ends earliest.
        self.settled = np.full(len(keys), len(keys))

    def runs(self, longest: int) -> list[Run]:
        """All runs in texts of at most ``longest`` words, by period class."""
        k = 0
        while PERIODS << k <= longest:
            near = np.concatenate([[False], self.since < 2 << k, [False]])
            edges = np.flatnonzero(near[1:] != near[:-1])
            start, end = edges[::2], edges[1::2]
            long = end - start >= max((PERIODS - 1) << k, SHORTEST - (2 << k) + 1)
            new = [r for a, b in zip(start[long].tolist(), end[long].tolist()) for r in self._read(a, b, k)]
            for run in new:
                self.found[run.start, run.length] = run
                part = self.settled[run.start : run.start + run.length]
                np.minimum(part, run.start + run.period, out=part)
            k += 1
        return sorted(self.found.values(), key=lambda r: (r.start, r.period))

    def _read(self, a: int, b: int, k: int) -> list[Run]:
        """Runs with a period from 2**k to 2**(k + 1) - 1 whose repeated words lie in ``a`` to ``b``."""
        words, low, high = self.words, 1 << k, 2 << k
        places: dict[int, list[int]] = defaultdict(list)
        for i in range(max(a - high, 0), a):
            places[words[i]].append(i)
        opened: dict[int, int] = {}
        ended: list[tuple[int, int, int]] = []
        for i in range(a, b):
            word = words[i]
            if opened:
                for lag in [lag for lag in opened if words[i - lag] != word]:
                    ended.append((lag, opened.pop(lag), i))
            earlier = places[word]
            if not i & (low - 1):
                least = max(low, i + 1 - int(self.settled[i]))
                for j in earlier[bisect_left(earlier, i - high + 1) : bisect_left(earlier, i - least + 1)]:
                    opened.setdefault(i - j, i)
            earlier.append(i)
        ended += [(lag, i, b) for lag, i in opened.items()]
        return [r for r in (self._whole(*e) for e in ended if e[2] - e[1] >= e[0]) if r]

    def _whole(self, lag: int, start: int, end: int) -> Run | None:
        """The run of a diagonal with the words before its opening, unless it is short or has a shorter period."""
        words = self.words
        while start > lag and words[start - 1] == words[start - 1 - lag]:
            start -= 1
        run = Run(start - lag, end - start + lag, lag)
        return run if run.length >= max(SHORTEST, PERIODS * lag) and (run.start, run.length) not in self.found else None


def _collapse(texts: Texts, start: np.ndarray, end: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each row joined by one space: all bytes, and the length of each row."""
    sizes = end - start
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(word)) - running(sizes)[word]
    out = np.full(len(word) + len(sizes), 32, np.uint8)
    out[np.arange(len(word)) + word] = texts.data[start[word] + place]
    last = np.flatnonzero(np.diff(row, append=-1))
    space = np.zeros(len(out), bool)
    space[np.cumsum(sizes + 1)[last] - 1] = True
    lengths = np.bincount(row, sizes + 1, len(texts)).astype(np.int64)
    return out[~space], lengths - (lengths > 0)


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, the periodic ``runs`` of words and the ``collapsed`` text without their repeats.

    Words are split at blanks. A run is a longest stretch of at least 6 words in which words ``period``
    apart are equal, over four periods or more, with no shorter period; ``start`` counts words from 0. Of every run,
    ``collapsed`` keeps the first period, unless another run removes it, and its words are joined by one space. Null
    text is empty and has no runs. ``text`` itself is left out; other columns stay, unless a new one has
    their name. Rows are independent of each other, so repeated ones give repeated results.
    """

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        counts, found, parts, lengths = [], [], [], []
        column = texts_of(batch.column(batch.schema.get_field_index(text)))
        for a, b in slices(column):
            texts = column.rows(a, b)
            words = find_words(texts)
            row, n = words.rows(), np.diff(words.first)
            keys = row_keys(span_hashes(texts.data, words.start, words.end), row)
            kept = np.ones(len(words), bool)
            of_row: list[list[dict]] = [[] for _ in range(b - a)]
            for r in _Reader(keys).runs(int(n.max(initial=0))) if len(words) else ():
                kept[r.start + r.period : r.start + r.length] = False
                at = int(row[r.start])
                of_row[at].append({"start": r.start - int(words.first[at]), "length": r.length, "period": r.period})
            data, size = _collapse(texts, words.start[kept], words.end[kept], row[kept])
            counts += n.tolist()
            found += of_row
            parts.append(data)
            lengths.append(size)
        ends = running(np.concatenate(lengths)) if lengths else np.zeros(1, np.int64)
        data = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
        collapsed = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data)).cast(pa.string())
        return {"n_words": pa.array(counts, pa.int64()), "runs": pa.array(found, _RUNS), "collapsed": collapsed}

    return map_batches(docs, run, "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string", drop=(text,))
