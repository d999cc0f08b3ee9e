"""Addresses and names against plain patterns on made-up strings, and languages of very long words."""

import random
import re

from dunlin.llm.language_id import fit_languages, identify_languages
from dunlin.llm.personal_data import candidates, rule_spans

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return [
        True, all(int(p) <= 255 for p in text.split(".")) if kind == 1 else None,
        14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15,
    ][kind]


def test_rules_match_the_plain_patterns():
    rng = random.Random(2)
    pieces = ["ab", "@", "@", ".", "-", "\n", " ", "é", "%", "1", "25", "300", "4242 4242 4242 4242", "+49 (30) 1234567", "."]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(2, 14)))
        want = [(*m.span(), k) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0])]
        assert rule_spans(text) == sorted(want, key=lambda s: (s[0], s[2])), text


def test_names_of_addresses_are_found_alone():
    text = "jo.doe7@example.com jo.doe7. jo.doe7x xjo.doe7 smith@example.com smith.jones smith-jones (smith)"
    found = [text[a:b] for a, b, _ in candidates(text, rule_spans(text))]
    assert found == ["jo.doe7", "smith", "smith"]
    many = " ".join(f"user{i}@example.com user{i}" for i in range(20_000))
    assert len(candidates(many, rule_spans(many))) == 20_000


def test_all_of_a_long_word_counts(spark):
    # Both languages use the same first letters; only later ones tell them apart.
    start = "ab" * 100
    rows = [(i, lang, start + part * 50) for i, (lang, part) in enumerate([("aa", "xyz"), ("bb", "uvw")] * 20)]
    docs = spark.createDataFrame([(i, lang, text + str(i)) for i, lang, text in rows], "doc_id long, lang string, text string")
    tests = spark.createDataFrame([(0, start + "xyz" * 3000), (1, start + "uvw" * 3000)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(tests, fit_languages(docs)).collect()}
    assert found == {0: "aa", 1: "bb"}
