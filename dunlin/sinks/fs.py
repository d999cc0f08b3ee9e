"""Small file-system queries through Hadoop's FileSystem API, so they work on any store Spark does."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def count_data_files(spark: SparkSession, path: str) -> int:
    """Number of data files directly under ``path``, ignoring markers such as ``_SUCCESS``."""
    return sum(1 for name in list_children(spark, path) if not name.startswith(("_", ".")))


def numbered_children(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, str]]:
    """Folders under ``path`` named ``prefix`` and a number, as (number, path), the newest first."""
    names = [n for n in list_children(spark, path) if n.startswith(prefix)]
    return sorted(((int(n[len(prefix) :]), f"{path}/{n}") for n in names), reverse=True)


def newest_committed(spark: SparkSession, path: str, prefix: str, before: int | None = None) -> str | None:
    """The newest numbered folder (below ``before``) whose write was committed.

    The search starts at the newest, so it normally looks for one marker, however many there are.
    """
    for number, folder in numbered_children(spark, path, prefix):
        if (before is None or number < before) and exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None
