"""Record-ID jobs: seeded random batches and repeated IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import batching as ops
from dunlin.session import workspace
from dunlin.sinks.writers import materialize
from dunlin.sources.tables import read_table

SEED = 42


def batch_ids(spark: SparkSession, raw: DataFrame, path: str, seed: int = SEED, min_size: int = 1, max_size: int = 5) -> DataFrame:
    """Batch the cleaned IDs, keep the batches at ``path``/table and write them as comma-joined
    lines at ``path``/text, replacing earlier output. Returns the batches as read back."""
    batches = materialize(
        spark, ops.shuffle_into_batches(ops.clean_ids(raw), seed, min_size, max_size), f"{path}/table"
    )
    batches.select(F.array_join("ids", ",").alias("value")).write.mode("overwrite").text(f"{path}/text")
    return batches


def random_id_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    return batch_ids(spark, read_table(spark, table_dir, "record_ids"), workspace(spark, "random_id_batches"))


def repeated_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.repeated_ids(ops.clean_ids(read_table(spark, table_dir, "record_ids")))


REPEATED_IDS_SQL = r"""
SELECT id, count(*) AS n
FROM (SELECT regexp_replace(id, '[\t\n\x0B\f\r ]+', '', 'g') AS id FROM record_ids)
WHERE length(id) > 0 GROUP BY id HAVING count(*) > 1
"""
