"""Evaluate expensive column expressions exactly once per row.

Catalyst pushes a filter below the projection that defines its columns by substituting their
expressions, so a filter on a parsed field would re-run the parser (a regular expression, an XML
parse) once per reference. Producing the fields from a one-element ``inline`` generator stops
that: filters on generator output stay above it, and the expressions run once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df.select(*columns)`` (each aliased), with every expression evaluated once per row."""
    return df.select(F.inline(F.array(F.struct(*columns))))
