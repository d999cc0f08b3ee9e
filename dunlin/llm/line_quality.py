"""Line-first cleaning: judge every line, remove those that fail, then judge what is left.

A line fails when its symbols, exclamation marks or repeated words outweigh its words, when it is a
row of links, or when it holds a boilerplate phrase. A document is rejected when its text is too
short or repeats itself, or when removing its failed lines takes too many of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dunlin.llm.text_arrays import (
    LOWER,
    Texts,
    byte_table,
    find_lines,
    find_words,
    joined_hashes,
    map_batches,
    row_keys,
    running,
    slices,
    span_hashes,
    texts_of,
)

SYMBOLS = byte_table(b"#*$%&|<>")

# Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "privacy policy",
    "terms of service",
    "terms of use",
    "click here",
    "subscribe to our newsletter",
    "sign in to continue",
    "enable javascript",
    "lorem ipsum",
)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines_removed long, n_words_removed long, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; a ratio is over the words of the line or of the document."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.3
    max_exclamations_per_word: float = 0.3
    max_links_per_word: float = 0.2
    max_same_as_previous: float = 0.3
    boilerplate: tuple[str, ...] = BOILERPLATE
    max_removed_words: float = 0.3


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    many, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    many[order[1:][same]] = True
    many[order[:-1][same]] = True
    return many, later


def measure(texts: Texts, rules: LineRules) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Measures and verdict per row, and a flag per byte that says whether it stays."""
    data = texts.data
    words, lines = find_words(texts), find_lines(texts)
    n_words = np.diff(words.first)
    hashes = span_hashes(data, words.start, words.end)
    row = words.rows()

    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.start] += 1
    np.subtract.at(in_word, words.end, 1)
    characters = (np.cumsum(in_word[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)
    symbols = running(SYMBOLS[data])

    # Words in a window of three that occurs again in the same text.
    threes = joined_hashes(hashes, 3)
    whole = row[2:] == row[:-2] if len(row) > 2 else np.zeros(0, bool)
    place = np.flatnonzero(whole)
    place = place[repeated(row_keys(threes[whole], row[place]))[0]]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[place + k] = True

    line_row = lines.rows()
    first_word, last_word = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    line_words = last_word - first_word
    worded = np.flatnonzero(line_words > 0)
    line_hash = span_hashes(data, lines.start[worded], lines.end[worded])
    later = worded[repeated(row_keys(line_hash, line_row[worded]))[1]]

    def per_word(member: np.ndarray) -> np.ndarray:
        total = running(member)
        return (total[lines.end] - total[lines.start]) / np.maximum(line_words, 1)

    again = np.zeros(len(words) + 1, bool)
    again[1:-1] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]) if len(words) else False
    again = running(again)
    failed = (symbols[lines.end] - symbols[lines.start]) / np.maximum(line_words, 1) > rules.max_symbols_per_word
    failed |= per_word(data == ord("!")) > rules.max_exclamations_per_word
    failed |= per_word(data == ord("|")) > rules.max_links_per_word
    failed |= (again[last_word] - again[first_word]) / np.maximum(line_words, 1) > rules.max_same_as_previous
    lowered = LOWER[data].tobytes()
    for phrase in rules.boilerplate:
        found = phrase.encode()
        at = lowered.find(found)
        while at >= 0:
            line = np.searchsorted(lines.start, at, side="right") - 1
            failed[line] |= at + len(found) <= lines.end[line]
            at = lowered.find(found, at + 1)
    failed &= line_words > 0

    def rows_total(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(running(values)[first])

    n_repeat = rows_total(covered, words.first)
    removed = rows_total(np.where(failed, line_words, 0), lines.first)
    base_failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeat_percent * n_words)
    gone = np.zeros(len(data) + 2, np.int8)
    np.add.at(gone, lines.start[failed], 1)
    np.subtract.at(gone, np.minimum(lines.end[failed] + 1, texts.offsets[line_row[failed] + 1]), 1)
    stays = np.cumsum(gone[: len(data)], dtype=np.int8) == 0
    duplicate = np.zeros(len(lines), bool)
    duplicate[later] = True
    return {
        "n_words": n_words,
        "word_chars": texts.totals(characters),
        "n_symbols": np.diff(symbols[texts.offsets]),
        "n_dup_lines": rows_total(duplicate, lines.first),
        "n_repeat_words": n_repeat,
        "n_lines_removed": rows_total(failed, lines.first),
        "n_words_removed": removed,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed <= rules.max_removed_words * n_words),
    }, stays


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text", cleaned: str | None = "cleaned_text") -> DataFrame:
    """Add the measures, the verdict ``kept`` and the text without its failed lines.

    Null or empty text has no words, so it fails and is not kept. Rows are judged one by one:
    repeated rows and null keys change nothing. Input columns stay, unless a new column has their
    name. With ``cleaned=None`` no text is returned, and ``text`` itself is left out.
    """

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = texts_of(batch.column(batch.schema.get_field_index(text)))
        parts, left = [], []
        for a, b in slices(texts):
            part = texts.rows(a, b)
            values, stays = measure(part, rules)
            parts.append(values)
            if cleaned:
                ends = running(stays)[part.offsets]
                rest = pa.py_buffer(part.data[stays].tobytes())
                left.append(pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(ends), rest).cast(pa.string()))
        names = [f.split()[0] for f in MEASURES.split(", ")]
        out = {n: np.concatenate([p[n] for p in parts]) if parts else np.zeros(0) for n in names}
        return out | ({cleaned: pa.chunked_array(left, pa.string()).combine_chunks()} if cleaned else {})

    return map_batches(docs, run, MEASURES + (f", `{cleaned}` string" if cleaned else ""), drop=() if cleaned else (text,))
