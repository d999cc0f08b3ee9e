"""Raw input tables stored as Parquet, one file or folder per table.

Each table is read with its declared schema, so a scan never infers types and Catalyst can push
filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables the jobs receive.
TABLE_SCHEMAS = {
    "access_log": "line string",
    "user_profiles": "ip string, browser string, sex string, age int",
    "ip_regions": "ip string, region string",
    "post_rows": "line string",
    "articles": "article_id string, text string",
    "stop_words": "word string",
    "follow_edges": "dst long, src long",
    "view_messages": "offset long, partition int, timestamp timestamp, value binary",
    "movie_catalog": "movieId string, title string, genres string",
    "movie_ratings": "userId string, movieId string, rating string, timestamp string",
    "record_ids": "id string",
}


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``table_dir`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(table_dir, name))


def read_table_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files under ``path`` as a stream.

    ``path`` may be a folder that receives new files, or a single file; a single file is read
    as the only member of its folder (the file source lists folders, not files).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
