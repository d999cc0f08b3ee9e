"""Message-queue source for the click stream.

The Kafka connector is not bundled with Spark; the job needs the ``spark-sql-kafka`` package on
the classpath. The returned frame has the same ``offset, partition, timestamp, value`` columns
as the stored ``view_messages`` table, so every streaming job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_kafka(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; ``max_offsets_per_trigger`` bounds the records per micro-batch."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select("offset", "partition", "timestamp", "value")
