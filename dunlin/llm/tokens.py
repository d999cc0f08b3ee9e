"""Encode texts with a public tokenizer file, reusing the ids of words seen before.

Some tokenizers drop white space and never join characters across it. For those the ids of a text
are the ids of its words in a row, so every word needs encoding only once per worker; the library
still encodes each of them. Other tokenizers get whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import chain

import numpy as np
from pyspark.sql import SparkSession

# Words and characters of words whose ids a worker keeps before it starts anew.
KEPT_WORDS = 1_000_000
KEPT_CHARACTERS = 32_000_000

# New words encoded as one text.
WORDS_PER_TEXT = 64

# Text encoded at a time, in bytes.
BATCH_BYTES = 1 << 20

_encoders: dict[str, Encoder | WordEncoder] = {}


class TokenizerFile:
    """A tokenizer file, broadcast to the executors, with a digest of its content as version.

    ``.json`` files are read by tokenizers, ``.model`` files by sentencepiece. Both are vocabulary
    files of a few megabytes, whatever the size of the corpus.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, "rb") as file:
            content = file.read()
        self.version = hashlib.sha256(content).hexdigest()
        self.is_model = path.endswith(".model")
        self.drops_blanks = not self.is_model and words_stand_alone(json.loads(content))
        self._content = spark.sparkContext.broadcast(content)

    def encoder(self) -> Encoder | WordEncoder:
        """The worker's encoder for this file, loaded once."""
        if self.version not in _encoders:
            _encoders[self.version] = load_encoder(self._content.value, self.is_model)
        return _encoders[self.version]


def forget_words() -> None:
    """Free what this worker's encoders keep; the next text they get is encoded anew."""
    _encoders.clear()


def default_tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_encoder(content: bytes, is_model: bool = False) -> Encoder | WordEncoder:
    """An encoder for the content of a tokenizer file."""
    if is_model:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return Encoder(lambda texts: model.encode(texts, num_threads=1))
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    if words_stand_alone(json.loads(content)):
        return WordEncoder(tokenizer)
    return Encoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def words_stand_alone(spec: dict) -> bool:
    """Whether white space is dropped before encoding, so that words cannot affect each other.

    True for a pre-tokenizer that first keeps only the matches of a pattern whose parts exclude
    white space, when no added token holds white space or takes in what is beside it.
    """
    steps = spec.get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    only_matches = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    parts = pattern.split("|")
    free = pattern and all(" " not in p and (r"\s" not in p or p.startswith(r"[^\s")) for p in parts)
    added = spec.get("added_tokens") or []
    plain = all(not any(c.isspace() for c in t["content"]) and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in added)
    return bool(only_matches and free and plain)


class Encoder:
    """Ids of whole texts."""

    def __init__(self, encode) -> None:
        self._encode = encode

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        ids = self._encode(texts)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts

    def count(self, texts: list[str]) -> np.ndarray:
        return self.encode(texts)[1]


class WordEncoder:
    """Ids of texts from the ids of their words, for tokenizers whose words stand alone."""

    def __init__(self, tokenizer) -> None:
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._characters = 0
        self._ids = np.zeros(1 << 20, np.uint32)
        self._start = np.zeros(1 << 18, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one text, and cut the ids where the words end."""
        parts = [words[i : i + WORDS_PER_TEXT] for i in range(0, len(words), WORDS_PER_TEXT)]
        found = self._tokenizer.encode_batch([" ".join(p) for p in parts], add_special_tokens=False)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        before = np.concatenate([[0], ends])[::WORDS_PER_TEXT][: len(parts)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        n_ids = int(sizes.sum())
        place = np.fromiter((a for e in found for a, _ in e.offsets), np.int64, n_ids) + np.repeat(before, sizes)
        counts = np.bincount(np.searchsorted(ends, place, side="right"), minlength=len(words))
        n = len(self._number)
        base = int(self._start[n])
        while base + n_ids > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while n + len(words) + 1 > len(self._start):
            self._start = np.concatenate([self._start, np.zeros_like(self._start)])
        self._ids[base : base + n_ids] = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32, n_ids)
        self._start[n + 1 : n + 1 + len(words)] = base + np.cumsum(counts)
        self._number.update(zip(words, range(n, n + len(words))))
        self._characters += int(ends[-1])

    def _numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word of the texts, and the words per text."""
        if len(self._number) > KEPT_WORDS or self._characters > KEPT_CHARACTERS:
            self._forget()
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = set(chain.from_iterable(words)).difference(self._number)
        if new:
            self._learn(list(new))
        counts = np.fromiter(map(len, words), np.int64, len(words))
        number = self._number.__getitem__
        return np.fromiter(map(number, chain.from_iterable(words)), np.int64, int(counts.sum())), counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        numbers, words = self._numbers(texts)
        total = np.concatenate([[0], np.cumsum(self._start[numbers + 1] - self._start[numbers])])
        ends = np.cumsum(words)
        return total[ends] - total[ends - words]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        numbers, words = self._numbers(texts)
        start = self._start[numbers]
        counts = self._start[numbers + 1] - start
        total = np.concatenate([[0], np.cumsum(counts)])
        place = np.arange(total[-1]) + np.repeat(start - total[:-1], counts)
        ends = np.cumsum(words)
        return self._ids[place], total[ends] - total[ends - words]
