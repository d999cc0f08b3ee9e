"""Readers for the text formats the jobs were first written against.

All of them declare their schema; none infers one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """``id<TAB>text`` lines split at the first tab only; lines with no tab are skipped."""
    parts = F.split(F.col("value"), "\t", 2)
    return (
        spark.read.text(path)
        .where(F.col("value").contains("\t"))
        .select(F.get(parts, 0).alias("article_id"), F.get(parts, 1).alias("text"))
    )


def _tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("sep", "\t").option("quote", "").option("nullValue", "\\N").csv(path)


def read_ip_regions(spark: SparkSession, path: str) -> DataFrame:
    """Headerless TSV of ``ip, region``."""
    return _tsv(spark, path, "ip string, region string")


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Headerless TSV of ``ip, browser, sex, age``."""
    return _tsv(spark, path, "ip string, browser string, sex string, age int")


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Headerless TSV edge list stored destination first; returns ``src, dst``."""
    return _tsv(spark, path, "dst long, src long").select("src", "dst")


def read_csv_with_header(spark: SparkSession, path: str, columns: list[str], escape: str = '"') -> DataFrame:
    """CSV with a header row, every column read as a string and selected by name.

    ``escape='"'`` reads doubled quotes inside quoted fields correctly; pass ``"\\\\"`` for
    Spark's own default.
    """
    df = spark.read.option("header", "true").option("escape", escape).option("inferSchema", "false").csv(path)
    return df.select(*[F.col(c).cast("string") for c in columns])
