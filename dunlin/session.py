"""Where jobs keep the tables and checkpoints they write.

Every job that writes output or cuts lineage works under the folder named by the session's
``spark.checkpoint.dir``: on a cluster that is a shared file system every executor can reach.
Only when it is unset in a ``local[...]`` session (tests, a laptop) is a private folder created
for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one up only for local sessions."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a random sub-folder to the folder it was given; work beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "before running jobs that write tables or checkpoints"
        )
    root = tempfile.mkdtemp(prefix="dunlin-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/dunlin/{name}/{uuid.uuid4().hex}"
