import os

import pytest

from dunlin.sinks import register_table, write_delimited
from dunlin.sinks.keyed import read_keyed_table, upsert_table
from dunlin.sinks.partitions import read_partitioned
from dunlin.sinks.writers import write_partitioned
from dunlin.sources import read_articles, read_csv_with_header, read_edges, read_ip_regions, read_lines, read_users


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return str(path)


def test_line_and_article_readers(spark, tmp_path):
    lines = read_lines(spark, write(tmp_path / "ids.txt", "a\n b\t\n\n"))
    assert [r.line for r in lines.collect()] == ["a", " b\t", ""]
    articles = read_articles(spark, write(tmp_path / "articles.txt", "1\tone\ttwo\nno tab here\n2\t\n"))
    assert sorted(map(tuple, articles.collect())) == [("1", "one\ttwo"), ("2", "")]


def test_tsv_readers(spark, tmp_path):
    users = read_users(spark, write(tmp_path / "users.tsv", "1.1.1.1\tChrome\tmale\t30\n2.2.2.2\t\\N\tfemale\tx\n"))
    assert [tuple(r) for r in users.collect()] == [("1.1.1.1", "Chrome", "male", 30), ("2.2.2.2", None, "female", None)]
    regions = read_ip_regions(spark, write(tmp_path / "regions.tsv", "1.1.1.1\tNorth\n"))
    assert [tuple(r) for r in regions.collect()] == [("1.1.1.1", "North")]
    # the edge file is stored destination first: "2<TAB>1" is an edge from 1 to 2
    edges = read_edges(spark, write(tmp_path / "edges.tsv", "2\t1\n3\t2\n"))
    assert [tuple(r) for r in edges.collect()] == [(1, 2), (2, 3)]


def test_csv_with_header_reads_quotes(spark, tmp_path):
    path = write(tmp_path / "movies.csv", 'movieId,title,genres\n1,"Say ""Hi"", Bob (1990)",Drama\n2,Plain (2001),Horror|Sci-Fi\n')
    movies = read_csv_with_header(spark, path, ["movieId", "title", "genres"])
    assert [tuple(r) for r in movies.collect()] == [
        ("1", 'Say "Hi", Bob (1990)', "Drama"),
        ("2", "Plain (2001)", "Horror|Sci-Fi"),
    ]


def test_delimited_writer_and_sql_view(spark, tmp_path):
    df = spark.createDataFrame([(2010, "java", 2), (2016, "c#", 1)], "year int, tag string, cnt long")
    out = str(tmp_path / "out")
    write_delimited(df, out)
    write_delimited(df.limit(1), out)
    assert [r.value for r in spark.read.text(out).collect()] == ["2010\tjava\t2"]
    register_table(df, "tag_counts")
    assert spark.sql("SELECT sum(cnt) AS n FROM tag_counts").first().n == 3


def test_keyed_upsert_replaces_equal_keys(spark, tmp_path):
    path = str(tmp_path / "keyed")
    schema = "k int, v string"
    assert read_keyed_table(spark, path, schema) is None
    upsert_table(spark, spark.createDataFrame([(1, "a"), (2, "b")], schema), path, ["k"], schema)
    merged = upsert_table(spark, spark.createDataFrame([(2, "c"), (3, "d")], schema), path, ["k"], schema)
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "c"), (3, "d")]
    assert sorted(os.listdir(path)) == ["v=00000001", "v=00000002"]


def test_partitions_keep_empty_strings_and_nulls_apart(spark, tmp_path):
    schema = "k long, part string, v string"
    rows = [(1, "", "a"), (2, None, "b"), (3, "x", "c")]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "partitioned")
    for _ in range(2):
        write_partitioned(df, path, by=["part"])
        assert sorted(map(tuple, read_partitioned(spark, path, schema, ["part"]).collect())) == rows
    keyed = str(tmp_path / "keyed")
    for _ in range(2):
        table = upsert_table(spark, df, keyed, ["k", "part"], schema, partition_by=["part"])
    assert sorted(map(tuple, table.where("k <> 2").collect())) == [rows[0], rows[2]]
    assert table.where("part = ''").count() == 1
