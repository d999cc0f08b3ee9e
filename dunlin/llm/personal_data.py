"""Find personal data, with a skip-chain conditional random field for mentions that rules miss.

Rules find e-mail addresses, IP addresses, card and phone numbers by their form. Other numbers and
names may be the same data written differently: a phone number without its country code, or the
name part of an address on its own. These candidates and the rule matches of a document are the
nodes of a random field. Neighbours are linked as a chain, and distant nodes with the same digits or
the same name share a potential that favours equal labels. A name that is also a common word, such as
the one of support@, has a low potential of its own, so that its other uses stay. Message passing then spreads the labels
of the rules to the candidates that repeat them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.text_arrays import map_batches

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[(0-9][0-9().\x20-]*[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

# Digits at the end of two numbers that make them mentions of the same one.
SAME_DIGITS = 7
SHORTEST_NAME = 5
# A name is common if so many different texts use it as a word, without such an address: at least
# COMMON_TEXTS, and COMMON_TEXTS of every COMMON_AMONG.
COMMON_TEXTS = 3
COMMON_AMONG = 5000

_NAME = re.compile(r"(?<![\w.%+-])[A-Za-z0-9._%+-]+")
_JOINED = re.compile(r"[\w@]")
_WORD = re.compile(r"(?<![\w.%+-])[A-Za-z]+(?![\w%+@-])")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """Leftmost addresses: the name runs back from each @, but not into the match before."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        match = _DOMAIN.match(text, at)
        start = at
        if match:
            step = 64
            while True:  # look back in growing steps, so that a long text is not searched whole
                low = max(free, at - step)
                start = low + _LOCAL.search(text[low:at]).start()
                if start > low or low == free:
                    break
                step *= 4
        if match and start < at:
            found.append((start, match.end(), 0))
            free = match.end()
            at = text.find("@", free)
        else:
            free = at + 1
            at = text.find("@", at + 1)
    return found


def rule_spans(text: str) -> list[Span]:
    """(start, end, kind) of everything that the rules find, by start, then kind."""
    found = _emails(text) if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in m[0].split(".")):
                found.append((*m.span(), 1))
        for m in _CARD.finditer(text):
            digits = _NO_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), 2))
        for m in _PHONE.finditer(text):
            if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _repeated_names(text: str, names: set[str]) -> Iterator[Span]:
    """Where one of the names stands alone, or before a full stop."""
    longest = max(map(len, names), default=0)
    for match in _NAME.finditer(text) if names else ():
        start, end = match.span()
        stop = text.find(".", start + SHORTEST_NAME, min(end, start + longest + 1))
        while stop >= 0 and text[start:stop] not in names:
            stop = text.find(".", stop + 1, min(end, start + longest + 1))
        if stop < 0 and end - start <= longest and match[0] in names and not _JOINED.match(text, end):
            stop = end
        if stop >= 0:
            yield start, stop, OTHER


def candidates(text: str, rules: list[Span]) -> list[Span]:
    """Numbers and names outside the rule matches that could repeat one of them."""
    found = []
    if rules:
        if any(kind for _, _, kind in rules):
            found += [(*m.span(), OTHER) for m in _NUMBER.finditer(text) if sum(map(str.isdigit, m[0])) >= SAME_DIGITS]
        names = {text[a:b].partition("@")[0] for a, b, kind in rules if kind == 0}
        found += _repeated_names(text, {n for n in names if len(n) >= SHORTEST_NAME})
    taken = sorted((a, b) for a, b, _ in rules)
    out, k, end = [], 0, 0
    for a, b, kind in sorted(found):
        while k < len(taken) and taken[k][0] < b:
            end = max(end, taken[k][1])
            k += 1
        if a >= end:
            out.append((a, b, kind))
            end = b
    return out


def _key(text: str, span: Span) -> str:
    """What two mentions of the same data have in common."""
    value = text[span[0] : span[1]]
    name = value.partition("@")[0]
    if span[2] == 0 or (span[2] == OTHER and any(c.isalpha() for c in value)):
        return name.lower()
    return _NO_DIGIT.sub("", value)[-SAME_DIGITS:]


@dataclass(frozen=True)
class FieldWeights:
    """Log potentials: labels by number of digits, labels of neighbours, and equal labels of repeats.

    ``common`` has the names that many texts use as a word, without an address of that name.
    """

    alone: np.ndarray
    chain: np.ndarray
    same: float = 6.0
    certain: float = 0.8
    common: frozenset[str] = frozenset()

    def candidate(self, text: str, span: Span) -> np.ndarray:
        """Potentials of the labels of a candidate; a common word is hardly ever a name."""
        own = self.alone[_size(text, span)]
        if text[span[0] : span[1]].lower() not in self.common:
            return own
        return own - 2 * self.same * (np.arange(OTHER + 1) != OTHER)


def _size(text: str, span: Span) -> int:
    return min(sum(map(str.isdigit, text[span[0] : span[1]])), 20)


def infer(text: str, rules: list[Span], others: list[Span], weights: FieldWeights, turns: int = 10) -> list[Span]:
    """Candidates that message passing labels with enough certainty.

    A node is linked to the next one in the text and to the next one with the same key, so the number
    of links grows with the nodes only. Labels of rule matches are fixed.
    """
    nodes = sorted(rules + others)
    n, labels = len(nodes), OTHER + 1
    alone = np.array([np.where(np.arange(labels) == s[2], 0.0, -30.0) if s[2] != OTHER else weights.candidate(text, s) for s in nodes])
    last: dict[str, int] = {}
    links, kinds = [(i, i + 1) for i in range(n - 1)], [0] * (n - 1)
    for i, span in enumerate(nodes):
        key = _key(text, span)
        if key in last:
            links.append((last[key], i))
            kinds.append(1)
        last[key] = i
    a, b = np.array(links).T
    table = np.exp(np.stack([weights.chain, weights.same * np.eye(labels)]))[kinds]
    tables = np.concatenate([table, table.transpose(0, 2, 1)])
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    back = np.roll(np.arange(2 * len(a)), len(a))
    messages = np.zeros((2 * len(a), labels))
    for _ in range(turns):
        belief = alone.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        sent = np.einsum("ij,ijk->ik", np.exp(sent - sent.max(axis=1, keepdims=True)), tables)
        messages = 0.5 * messages + 0.5 * np.log(sent / sent.sum(axis=1, keepdims=True))
    belief = alone.copy()
    np.add.at(belief, target, messages)
    share = np.exp(belief - belief.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    best = share[:, :OTHER].argmax(axis=1)
    return [(s[0], s[1], int(k)) for s, k, p in zip(nodes, best, share) if s[2] == OTHER and p[k] >= weights.certain]


def fit_field(docs: DataFrame, text: str = "text") -> FieldWeights:
    """Fit the potentials to the labels of the rules in all texts.

    Counts of labels by number of digits and of neighbouring labels are smoothed by one. The driver
    gets these counts and the names that stand alone in a text with their address, once each; only such
    names are looked up in the texts to find the common ones.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    labels = OTHER + 1
    first_pair = 21 * labels

    def label(batch: pa.RecordBatch) -> dict[str, list]:
        found = []
        for value in batch.column(0).to_pylist():
            rules = rule_spans(value)
            others = candidates(value, rules)
            nodes = sorted(rules + others)
            codes = [_size(value, s) * labels + s[2] for s in nodes]
            codes += [first_pair + x[2] * labels + y[2] for x, y in zip(nodes, nodes[1:])]
            names = {value[a:b].lower() for a, b, _ in others if value[a:b].isalpha()}
            found.append([{"code": c, "name": None} for c in codes] + [{"code": None, "name": n} for n in names])
        return {"found": found}

    read = map_batches(texts, label, "found array<struct<code: int, name: string>>", drop=("text",))
    counts, names = np.zeros(first_pair + labels * labels), set()
    for row in read.select(F.inline("found")).groupBy("code", "name").count().toLocalIterator():
        if row["name"] is None:
            counts[row["code"]] = row["count"]
        else:
            names.add(row["name"])
    alone, chain = 1 + counts[:first_pair].reshape(21, labels), 1 + counts[first_pair:].reshape(labels, labels)
    alone = np.log(alone / alone.sum(axis=1, keepdims=True))
    chain = np.log(chain / chain.sum(axis=0) / chain.sum(axis=1, keepdims=True) * chain.sum()).clip(-1, 1)
    return FieldWeights(np.maximum(alone, -4.0), chain, common=_common_names(texts, frozenset(names)))


def _common_names(texts: DataFrame, names: frozenset[str]) -> frozenset[str]:
    """Those of the lower-case ``names`` that many different texts use as a word, without an address of that name."""
    if not names:
        return names

    def used(batch: pa.RecordBatch) -> dict[str, list]:
        words = []
        for value in batch.column(0).to_pylist():
            found = names.intersection(w.lower() for w in _WORD.findall(value))
            if found and "@" in value:
                found -= {value[a:b].partition("@")[0].lower() for a, b, _ in _emails(value)}
            words.append(list(found))
        return {"words": words}

    hashed = texts.withColumn("hash", F.xxhash64("text"))
    total = hashed.agg(F.count_distinct("hash")).first()[0]
    uses = map_batches(hashed, used, "words array<string>", drop=("text",)).select("hash", F.explode("words").alias("word")).distinct()
    least = max(COMMON_TEXTS, COMMON_TEXTS * total / COMMON_AMONG)
    return frozenset(r["word"] for r in uses.groupBy("word").count().where(F.col("count") >= least).toLocalIterator())


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], s[2], s[1])))


def find_personal_data(docs: DataFrame, weights: FieldWeights, text: str = "text") -> DataFrame:
    """Add counts of rule matches per kind, their joined spans and those of all matches.

    Spans are ``kind:start:end`` in characters, the end exclusive. Null text is empty and has none.
    ``text`` itself is left out; other columns stay, unless a new one has their name.
    """

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {f"n_{k}": [] for k in KINDS} | {"base_spans": [], "spans": []}
        for value in batch.column(batch.schema.get_field_index(text)):
            value = value.as_py() or ""
            rules = rule_spans(value)
            others = candidates(value, rules)
            for i, kind in enumerate(KINDS):
                out[f"n_{kind}"].append(sum(s[2] == i for s in rules))
            out["base_spans"].append(_joined(rules))
            out["spans"].append(_joined(rules + (infer(value, rules, others, weights) if others else [])))
        return out

    return map_batches(docs, run, ", ".join(f"n_{k} long" for k in KINDS) + ", base_spans string, spans string", drop=(text,))
