"""Periodic runs against every lag tried in turn, and fingerprints of like and unlike texts."""

import random

from dunlin.llm import phrase_fingerprints
from dunlin.llm.periodic_runs import find_runs
from dunlin.llm.phrase_fingerprints import add_fingerprints, fingerprints, likeness


def brute_force(words):
    """Longest stretches for every period, the shortest period first."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = p
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - p]:
                i += 1
            if i - start + p >= max(6, 4 * p):
                found.setdefault((start - p, i - start + p), p)
            i += i == start
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_text(rng):
    words = []
    for _ in range(rng.randrange(1, 5)):
        words += [rng.choice("abcd") for _ in range(rng.randrange(1, 9))] * rng.randrange(1, 9)
        words += [rng.choice(["a", "é", "日本"]) for _ in range(rng.randrange(4))]
    return "".join(w + rng.choice([" ", "\n", " \t"]) for w in words)


def test_runs_match_brute_force(spark):
    rng = random.Random(3)
    texts = [made_up_text(rng) for _ in range(500)] + [None, "", " \n", "same " * 30_000, "one two", "a a a a a a", "a a a a a"]
    texts.append(" ".join(rng.choice("abcdefgh") for _ in range(9000)) + " x" * 7)
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)] + [(0, texts[0], None)], "doc_id long, text string, RUNS string")
    found = find_runs(docs).collect()
    assert len(found) == len(texts) + 1 and "RUNS" not in found[0].asDict()
    for r in found:
        words = (texts[r.doc_id] or "").split()
        runs = [tuple(run) for run in r.runs]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.n_words == len(words)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert runs == (brute_force(words) if len(set(words)) > 1 or len(words) < 100 else [(0, 30_000, 1)])
    assert find_runs(docs.limit(0)).count() == 0


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(4)
    a, b = ("".join(rng.choice("abcdefghij klmno") for _ in range(6000)) for _ in "ab")
    pairs = [(a, a), (a, a[:4000] + b[:2000]), (a, a[:2000] + b[:4000]), (a, b), ("", None), ("", a), ("x", "x"), ("x", "y")]
    docs = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "n int, x string, y string")
    rows = add_fingerprints(docs, {"x": "fx", "y": "fy"}).select("n", likeness("fx", "fy").alias("near")).collect()
    near = [r.near for r in sorted(rows)]
    assert near[0] == near[4] == near[6] == 1 and near[5] == near[7] == 0
    assert 1 > near[1] > near[2] > near[3]


def test_small_dictionaries_give_the_phrases_of_all_parts(monkeypatch):
    text = "".join(random.Random(5).choice("abc ") for _ in range(5000))
    whole = fingerprints([text, "", text])
    assert whole[0] == whole[2] and whole[1] == "00" * phrase_fingerprints.SLOTS
    monkeypatch.setattr(phrase_fingerprints, "HASHED_TOGETHER", 10)
    assert fingerprints([text, "", text]) == whole
    monkeypatch.setattr(phrase_fingerprints, "DICTIONARY", 50)
    parts = fingerprints([text, "x", text])
    assert parts[0] == parts[2] != whole[0]
