"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Questions and answers are normalised to lower-case words and cut into windows of consecutive words.
The automaton holds every window with a short code for each word, and reads each document once; a match is mapped back
from the words to the characters of the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.text_arrays import map_batches
from dunlin.session import workspace

# Bytes that belong to words: digits, letters and all of UTF-8 beyond ASCII. The rest separates.
_FOLD = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

HITS = "n_words long, n_hit long, items array<string>, hits array<struct<start:int,end:int>>, longest_window int, longest_run int"

# Words of all windows that one automaton holds, which takes about 200 MB in each worker; more are searched in turns.
AUTOMATON_WORDS = 2_500_000
_UNKNOWN = "\0\0"


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def word_code(number: int) -> str:
    """Two characters for a word of the benchmark.

    The automaton looks through the characters that may follow one by one, so each place should have few. First and
    second characters differ, so that no match starts inside a word.
    """
    return chr(257 + (number >> 8)) + chr(1 + (number & 255))


def build_automaton(pieces: list[tuple[str, bytes]], width: int) -> tuple[ahocorasick.Automaton, dict[bytes, str]]:
    """An automaton with all windows of ``width`` words of the pieces, and the code of each word.

    ``pieces`` are item ids with normalised text; a piece of fewer words is one window.
    """
    automaton = ahocorasick.Automaton()
    codes: dict[bytes, str] = {}
    for item, text in pieces:
        words = [codes.setdefault(w, word_code(len(codes))) for w in text.split()]
        for i in range(max(len(words) - width, 0) + 1):
            window = "".join(words[i : i + width])
            known = automaton.get(window, None)
            if known is None:
                automaton.add_word(window, (len(window) // 2, [item]))
            elif known[1][-1] != item:
                known[1].append(item)
    automaton.make_automaton()
    return automaton, codes


def search(automaton: ahocorasick.Automaton, codes: dict[bytes, str], words: list[bytes]) -> tuple[np.ndarray, set[str], int]:
    """Which words lie in an occurrence of a window, the items whose windows occur, and the words of the longest."""
    hit, items, longest = np.zeros(len(words) + 1, np.int64), set(), 0
    if words and codes:
        for end, (width, found) in automaton.iter("".join([codes.get(w, _UNKNOWN) for w in words])):
            last = end // 2
            hit[last + 1 - width] += 1
            hit[last + 1] -= 1
            items.update(found)
            longest = max(longest, width)
    return np.cumsum(hit[:-1]) > 0, items, longest


def longest_run(hit: np.ndarray) -> int:
    """Most hit words in a row."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return int((edges[1::2] - edges[::2]).max(initial=0))


def original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as character ranges of the original text."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    places = [m.span() for m in _WORD.finditer(text.translate(_UPPER))]
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges.reshape(-1, 2).tolist()]


def _blocks(benchmark: DataFrame, item: str, text: str, width: int, limit: int) -> Iterator[list[tuple[str, bytes]]]:
    """Item ids with normalised text, in blocks whose windows have at most ``limit`` words, read one after another.

    A longer item is cut into pieces that share words, so that each window lies in one of them.
    """
    block, free = [], max(limit // width, 1)
    left = free
    for row in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        words = normalised_words(row[1])
        start, windows = 0, max(len(words) - width, 0) + 1 if words else 0
        while start < windows:
            if not left:
                yield block
                block, left = [], free
            taken = min(left, windows - start)
            block.append((row[0] or "", b" ".join(words[start : start + taken + width - 1])))
            start, left = start + taken, left - taken
    yield block


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    text: str = "text",
    item: str = "item_id",
    benchmark_text: str = "text",
    block_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Add the number of words, of words inside benchmark windows, the items found and the hit ranges.

    ``longest_window`` and ``longest_run`` are the words of the longest window found, and the most hit
    words in a row.

    Null or empty text has no words and no hits; an item without words matches nothing, a null item
    id counts as the empty string, and repeated items count once. A benchmark whose
    windows have more than ``block_words`` words is searched in turns, with the documents written in between, so
    that no more than one block is ever sent to the executors at a time. Input columns stay, unless a new column
    has their name.
    """
    spark = docs.sparkSession
    found, before = docs, None
    for block in _blocks(benchmark, item, benchmark_text, width, block_words):
        if before is not None:
            path = workspace(spark, "benchmark-turns")
            found.write.parquet(path)
            found = spark.read.parquet(path)
        found = map_batches(found, _searcher(spark.sparkContext.broadcast(block), width, text, before is not None), HITS + ", hit_words binary")
        before = block
    return found.drop("hit_words")


_automata: dict[int, tuple[ahocorasick.Automaton, dict[bytes, str]]] = {}


def _searcher(block, width: int, text: str, again: bool):
    key = block._jbroadcast.id() if block._jbroadcast is not None else id(block)

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        if key not in _automata:
            _automata.clear()
            _automata[key] = build_automaton(block.value, width)
        automaton, codes = _automata[key]
        out = {"n_words": [], "n_hit": [], "items": [], "hits": [], "longest_window": [], "longest_run": [], "hit_words": []}
        texts = batch.column(batch.schema.get_field_index(text))
        earlier = [batch.column(batch.schema.get_field_index(c)) for c in ("items", "hit_words", "longest_window")] if again else None
        for i, value in enumerate(texts):
            value = value.as_py() or ""
            words = normalised_words(value)
            hit, items, longest = search(automaton, codes, words)
            if again:
                items |= set(earlier[0][i].as_py())
                hit |= np.unpackbits(np.frombuffer(earlier[1][i].as_py(), np.uint8), count=len(words)).astype(bool)
                longest = max(longest, earlier[2][i].as_py())
            any_hit = bool(hit.any())
            out["n_words"].append(len(words))
            out["n_hit"].append(int(hit.sum()))
            out["items"].append(sorted(items))
            out["hits"].append(original_spans(value, hit) if any_hit else [])
            out["longest_window"].append(longest)
            out["longest_run"].append(longest_run(hit) if any_hit else 0)
            out["hit_words"].append(np.packbits(hit).tobytes())
        return out

    return run


def holds_passage(width: int = 10) -> F.Column:
    """Whether a document that was searched with windows of ``width`` words holds a benchmark passage.

    A full window is one. A shorter item may be an everyday word or phrase, so it counts only if it
    has half as many words and benchmark text fills ``width`` words in a row, as when a short
    question is followed by its answer.
    """
    short = (2 * F.col("longest_window") >= width) & (F.col("longest_run") >= width)
    return (F.col("longest_window") >= width) | short


def items_digest(items: str = "items") -> F.Column:
    """SHA-256 of the item ids, sorted as strings and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(items), ","), 256)
