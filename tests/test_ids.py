import collections

import pyarrow.parquet as pq
import pytest

from dunlin.operators import batching as ops
from dunlin.plans import ids as jobs
from tests.oracle import assert_same_rows, duck


def cleaned(table_dir):
    ids = pq.read_table(f"{table_dir}/record_ids.parquet").column("id").to_pylist()
    out = ["".join(x.split()) for x in ids]
    return [x for x in out if x]


def batch_sets(df):
    return sorted(tuple(r.ids) for r in df.collect())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_batches_keep_every_id_and_respect_sizes(spark, data_root, which, tmp_path):
    table_dir = f"{data_root}/{which}"
    batches = jobs.batch_ids(spark, spark.read.parquet(f"{table_dir}/record_ids.parquet"), str(tmp_path / "b"))
    rows = batches.collect()
    assert collections.Counter(i for r in rows for i in r.ids) == collections.Counter(cleaned(table_dir))
    assert all(1 <= r.size <= 5 and r.size == len(r.ids) for r in rows)
    assert len({r.batch_id for r in rows}) == len(rows)
    lines = spark.read.text(str(tmp_path / "b" / "text")).collect()
    assert sorted(line.value for line in lines) == sorted(",".join(r.ids) for r in rows)


def test_batch_sizes_are_uniform(spark):
    ids = spark.range(30000).selectExpr("lower(hex(id * 7919)) AS id")
    rows = ops.shuffle_into_batches(ids, seed=42, buckets=4).collect()
    sizes = collections.Counter(r.size for r in rows)
    assert len(rows) >= 1000
    for s in range(1, 6):
        assert abs(sizes[s] / len(rows) - 0.2) <= 0.03


def test_batches_ignore_partitioning_and_follow_seed(spark, data_root):
    table_dir = f"{data_root}/sf0.01"
    ids = ops.clean_ids(spark.read.parquet(f"{table_dir}/record_ids.parquet"))
    a = batch_sets(ops.shuffle_into_batches(ids, seed=7))
    b = batch_sets(ops.shuffle_into_batches(ids.repartition(13).orderBy("id"), seed=7))
    assert a == b
    assert batch_sets(ops.shuffle_into_batches(ids, seed=8)) != a
    # several buckets and sliced expansion of repeated IDs give the same laws
    many = batch_sets(ops.shuffle_into_batches(ids, seed=7, buckets=5))
    assert sorted(i for t in many for i in t) == sorted(i for t in a for i in t)


def test_heavily_repeated_id_is_sliced(spark, monkeypatch):
    monkeypatch.setattr(ops, "COPIES_PER_SLICE", 7)
    ids = spark.createDataFrame([("hot",)] * 50 + [(" a\t",), ("",), (" ",), ("b",)], "id string")
    rows = ops.shuffle_into_batches(ops.clean_ids(ids), seed=1, buckets=3).collect()
    assert collections.Counter(i for r in rows for i in r.ids) == {"hot": 50, "a": 1, "b": 1}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_repeated_ids_match_reference_sql(spark, data_root, which):
    table_dir = f"{data_root}/{which}"
    assert_same_rows(jobs.repeated_ids(spark, table_dir), duck(table_dir), jobs.REPEATED_IDS_SQL)
