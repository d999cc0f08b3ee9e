"""Benchmark search against a plain comparison of every window with every place of every document."""

import random
import re

import pytest

from dunlin.llm.decontamination import find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, width):
    words, hit, found = words_of(text), set(), set()
    for key, item in items:
        item = words_of(item)
        for i in range(max(len(item) - width, 0) + 1 if item else 0):
            window = item[i : i + width]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(key))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [4_000_000, 50, 7])
def test_every_window_is_found_in_any_number_of_turns(spark, block_words):
    rng = random.Random(11)

    def text(n):
        return "".join(rng.choice(["a", "B", "b1", "É", "é", "词"]) + rng.choice([" ", "-", ".\n", " _ "]) for _ in range(n))

    # Few different words, so that windows overlap, repeat within a text and lie in several items.
    items = [(i, text(rng.choice([1, 3, 4, 5, 9]))) for i in range(2, 14)] + [(14, None), (15, "?!"), (2, "a b1 a")]
    rows = [(i, text(rng.randrange(40)), i) for i in range(60)] + [(60, None, 0), (61, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_hit int")
    found = find_benchmark_text(docs, spark.createDataFrame(items, "item_id int, text string"), width=4, block_words=block_words)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {i: expected(value, items, 4) for i, value, _ in rows}
