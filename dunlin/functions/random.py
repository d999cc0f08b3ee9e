"""Seeded pseudo-random values computed from column contents, so they repeat on every run and on
every re-executed task whatever the input's partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of ``seed`` and the given columns."""
    return F.xxhash64(F.lit(seed).cast("long"), *cols)


def uniform_int(lo: int, hi: int, seed: int, *cols: Column | str) -> Column:
    """An integer in ``[lo, hi]`` (both included), uniform over the hash of ``seed`` and ``cols``."""
    return (F.lit(lo) + F.pmod(seeded_hash(seed, *cols), F.lit(hi - lo + 1))).cast("int")
