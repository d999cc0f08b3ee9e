"""File-set jobs: merge raw line datasets into a few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunlin.session import workspace
from dunlin.sinks.writers import compact_datasets
from dunlin.sources.tables import read_table


def compact_lines(spark: SparkSession, table_dir: str, tables: tuple[str, ...], path: str, num_files: int = 8) -> DataFrame:
    """The ``line`` column of each raw table merged into exactly ``num_files`` files at ``path``."""
    lines = [read_table(spark, table_dir, name).select("line") for name in tables]
    return compact_datasets(spark, lines, path, num_files)


def compact_raw_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return compact_lines(spark, table_dir, ("access_log", "post_rows"), workspace(spark, "compact_raw_lines"), 8)


COMPACT_RAW_LINES_SQL = "SELECT line FROM access_log UNION ALL SELECT line FROM post_rows"
