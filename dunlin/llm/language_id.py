"""Language identification by words, backing off to shorter and shorter character n-grams.

A word seen in training scores its log frequency in each language. Any other word scores by its
longest n-grams that were seen. The model is fitted on a bounded number of documents per language,
so its size does not grow with the corpus. Words and n-grams are looked up by 64-bit hashes of their
characters, all those of many documents at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.llm.text_arrays import map_batches, mix, running, slices, texts_of, value_hashes

UNKNOWN = "und"
LONGEST = 5
WORD_START, WORD_END = "^", "$"
# Characters that the n-grams of a long word are taken from at a time.
PIECE = 100


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _values(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


@dataclass
class ScoreTable:
    """Log frequencies per language of strings, found by the sorted hashes of their characters."""

    keys: np.ndarray
    scores: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


@dataclass
class LanguageModel:
    """Scores of words, and of n-grams with ``^`` and ``$`` at word ends."""

    languages: list[str]
    words: ScoreTable
    grams: ScoreTable

    def totals(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the word scores of each text, one column per language, and its number of words."""
        lowered = [t.lower() for t in texts]
        codes = _codes(" ".join(lowered) + " ")
        first = running(np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1)
        edges = np.flatnonzero(np.diff(_letters()[codes], prepend=False))
        start, end = edges[::2], edges[1::2]
        keys, sample, place = np.unique(value_hashes(_values(codes), start, end), return_index=True, return_inverse=True)
        at = self.words.find(keys)
        scores = np.zeros((len(keys), len(self.languages)))
        scores[at >= 0] = self.words.scores[at[at >= 0]]
        unseen = sample[at < 0]
        scores[at < 0] = self._back_off(codes, start[unseen], end[unseen])
        row = np.searchsorted(first, start, side="right") - 1
        sums = [np.bincount(row, column[place], len(texts)) for column in scores.T]
        return np.array(sums).reshape(-1, len(texts)).T, np.bincount(row, minlength=len(texts))

    def _back_off(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mean score of the longest known n-grams of each word; 0 if none is known."""
        count = len(start)
        size = end - start + 2
        first = running(size)
        word = np.repeat(np.arange(count), size)
        offset = np.arange(first[-1]) - first[word]
        marked = codes[np.maximum(start[word] + offset - 1, 0)]
        marked[first[:-1]] = ord(WORD_START)
        marked[first[1:] - 1] = ord(WORD_END)
        values = _values(marked)
        out = np.zeros((count, len(self.languages)))
        left = np.ones(count, bool)
        for n in range(LONGEST, 0, -1):
            gram = np.flatnonzero(left[word] & (offset + n <= size[word]))
            at = self.grams.find(value_hashes(values, gram, gram + n))
            owner, at = word[gram[at >= 0]], at[at >= 0]
            found = np.bincount(owner, minlength=count)
            for k in range(len(self.languages)):
                out[:, k] += np.bincount(owner, self.grams.scores[at, k], count) / np.maximum(found, 1)
            left &= found == 0
        return out


def _entries(word: F.Column) -> F.Column:
    """A word as entry of length 0, and its marked n-grams with their lengths."""
    marked = F.concat(F.lit(WORD_START), word, F.lit(WORD_END))
    pieces = F.regexp_extract_all(marked, F.lit(f"(.{{1,{PIECE}}})"), 1)
    after = F.regexp_extract_all(marked, F.lit(f".{{1,{PIECE}}}(?=(.{{0,{LONGEST - 1}}}))"), 1)

    def grams(piece: F.Column, n: int) -> F.Column:
        starts = F.filter(F.sequence(F.lit(1), F.least(F.length(piece), F.lit(PIECE))), lambda i: i <= F.length(piece) - (n - 1))
        return F.transform(starts, lambda i: F.struct(F.lit(n).alias("length"), F.substring(piece, i, F.lit(n)).alias("entry")))

    whole = F.array(F.struct(F.lit(0).alias("length"), word.alias("entry")))
    joined = F.zip_with(pieces, after, lambda x, y: F.concat(x, y))
    return F.concat(whole, F.flatten(F.transform(joined, lambda p: F.concat(*[grams(p, n) for n in range(1, LONGEST + 1)]))))


def _entry_keys(entries: list[str]) -> np.ndarray:
    ends = running(np.fromiter(map(len, entries), np.int64, len(entries)))
    return value_hashes(_values(_codes("".join(entries))), ends[:-1], ends[1:])


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", documents: int = 1000, entries: int = 40_000) -> LanguageModel:
    """Fit on about ``documents`` texts of each language, chosen by a hash of their text.

    At most ``entries`` words, and as many n-grams of each length, are kept per language, the most
    frequent first. Rows without text or language are left out, and copies of a text count once.
    The model has a column for every language, so there must be few; their sizes are broadcast.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = known.select("lang", F.xxhash64("text").alias("hash")).distinct().groupBy("lang").agg(F.count("*").alias("size"))
    chosen = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.col("size")) < documents).distinct()
    words = (
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
    )
    counted = words.select("lang", "n", F.inline(_entries(F.col("word")))).groupBy("lang", "length", "entry").agg(F.sum("n").alias("n"))
    of = Window.partitionBy("lang", "length")
    ranked = counted.withColumn("total", F.sum("n").over(of)).withColumn("rank", F.row_number().over(of.orderBy(F.desc("n"), "entry")))
    chosen = ranked.where(F.col("rank") <= entries).select("entry", "lang", "length", "n", "total")
    # Entries come as hashes: numbers in arrays, where a million strings would fill the driver.
    keyed = map_batches(chosen, lambda batch: {"key": _entry_keys(batch.column(0).to_pylist()).view(np.int64)}, "key long", drop=("entry",))
    rows = keyed.toArrow().combine_chunks()
    lang = rows["lang"].combine_chunks().dictionary_encode()
    names = lang.dictionary.to_pylist()
    languages = sorted(names)
    language = np.array([languages.index(n) for n in names], int)[lang.indices.to_numpy()]
    key, length, n, total = (rows[c].to_numpy() for c in ("key", "length", "n", "total"))

    def table(part: np.ndarray) -> ScoreTable:
        """Log frequencies; an entry not kept for a language counts as seen half a time."""
        keys, sample, number = np.unique(key[part].view(np.uint64), return_index=True, return_inverse=True)
        totals = np.ones((LONGEST + 1, len(languages)))
        totals[length[part], language[part]] = total[part]
        scores = np.log(0.5 / totals)[length[part][sample]].astype(np.float32)
        scores[number, language[part]] = np.log(n[part] / total[part])
        return ScoreTable(keys, scores)

    return LanguageModel(languages, table(length == 0), table(length > 0))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``; ``text`` itself is left out.

    Null text and text without letters is ``und`` with score 0, and so is all text if the model has
    no language. Ties go to the first language in code point order. Other columns stay, unless a new
    one has their name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        names, scores = [], []
        column = batch.column(batch.schema.get_field_index(text))
        languages = shared.value.languages
        if not languages:
            return {"lang_pred": [UNKNOWN] * len(column), "score": [0.0] * len(column)}
        for a, b in slices(texts_of(column)):
            logs, words = shared.value.totals([t or "" for t in column.slice(a, b - a).to_pylist()])
            best = logs.argmax(axis=1)
            share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            names += [languages[k] if n else UNKNOWN for k, n in zip(best, words)]
            scores += np.where(words > 0, share, 0.0).tolist()
        return {"lang_pred": names, "score": scores}

    return map_batches(docs, run, "lang_pred string, score double", drop=(text,))
