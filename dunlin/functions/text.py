"""Tokenising and word-pair expressions for article text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, digits and underscore.
WORD = r"[\p{L}\p{N}_]+"
WORD_CHAR = r"[\p{L}\p{N}_]"
# Whitespace as Python's str.isspace() sees it: Unicode White_Space (``\s`` under ``(?U)``) plus
# the ASCII separators 1C-1F.
SPACE = r"[\s\x{1C}-\x{1F}]"


def words(text: Column) -> Column:
    """Words of the lower-cased text, in text order; an empty array for NULL text."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0), F.array().cast("array<string>"))


def collapse_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, f"(?U){SPACE}+", " ")


def anchored_followers(text: Column, anchor: str, whole_word: bool = False) -> Column:
    """Words that directly follow ``anchor`` in the lower-cased text, matches taken left to right.

    The anchor may end a longer word unless ``whole_word`` is set; anything but whitespace between
    the anchor and the next word blocks a match. A whitespace run counts as one space, so the text
    need not be rewritten first.
    """
    left = f"(?<!{WORD_CHAR})" if whole_word else ""
    pattern = f"(?U){left}{_quote(anchor)}{SPACE}+({WORD})"
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 1)


def adjacent_pairs(tokens: Column) -> Column:
    """``array<struct<w1, w2>>`` of each token with the one after it."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, n),
        F.slice(tokens, 2, n),
        lambda a, b: F.struct(a.alias("w1"), b.alias("w2")),
    )


def _quote(literal: str) -> str:
    """Java-regex quoting of a literal (``\\Q...\\E``)."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E" if re.search(r"\W", literal) else literal
