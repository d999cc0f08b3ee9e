"""Circles of a directed graph: groups of vertices that can all reach each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dunlin.sinks.writers import materialize


def follow_circles(edges: DataFrame, folder: str) -> DataFrame:
    """``vertex, circle, size`` for every vertex of ``edges`` (``src``, ``dst``); a circle is named by its least vertex.

    Vertices get random numbers. Each turn finds, for every vertex, the least number that reaches it and the least
    number it reaches. Where both are the same, the vertex lies in the circle of that number. All vertices of a circle
    agree on both, so edges between vertices that differ are dropped, which breaks the rest into ever smaller pieces:
    the turns grow with the logarithm of the graph, also for long chains. Every turn is stored under ``folder``.
    """
    spark = edges.sparkSession
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    shuffled = ends.repartition("vertex").sortWithinPartitions(F.xxhash64("vertex"), "vertex")
    numbers = materialize(spark, shuffled.withColumn("number", F.monotonically_increasing_id()), f"{folder}/numbers")
    links = materialize(spark, edges.where("src <> dst").select("src", "dst").distinct(), f"{folder}/links")
    rest = links.join(numbers.toDF("src", "a"), "src").join(numbers.toDF("dst", "b"), "dst").select("a", "b")

    found, turn = numbers.select("number", F.col("number").alias("root")).limit(0), 0
    while not (rest := materialize(spark, rest, f"{folder}/rest-{turn}")).isEmpty():
        # Even nodes follow the edges, odd nodes go against them, so that one search serves both directions.
        along = F.struct((F.col("a") * 2).alias("node"), (F.col("b") * 2).alias("next"))
        against = F.struct((F.col("b") * 2 + 1).alias("node"), (F.col("a") * 2 + 1).alias("next"))
        least = least_sources(rest.select(F.inline(F.array(along, against))), f"{folder}/search-{turn}")
        source = F.shiftright("least", 1)
        reach = least.groupBy(F.shiftright("node", 1).alias("number")).agg(
            F.max(F.when(F.col("node") % 2 == 0, source)).alias("before"), F.max(F.when(F.col("node") % 2 == 1, source)).alias("after")
        )
        reach = materialize(spark, reach, f"{folder}/reach-{turn}")
        reach.where("before = after").select("number", F.col("before").alias("root")).write.parquet(f"{folder}/found/turn={turn}")
        found = spark.read.schema("number long, root long").parquet(f"{folder}/found")
        open_ends = reach.where("before <> after")
        rest = rest.join(open_ends.toDF("a", "before", "after"), "a").join(open_ends.toDF("b", "before", "after"), ["b", "before", "after"]).select("a", "b")
        turn += 1

    placed = numbers.join(found, "number", "left").select("vertex", F.coalesce("root", "number").alias("root"))
    # Both sides of the last join are stored, so that Spark can split a circle with most vertices.
    placed = materialize(spark, placed, f"{folder}/placed")
    circles = placed.groupBy("root").agg(F.min("vertex").alias("circle"), F.count(F.lit(1)).alias("size"))
    return placed.join(materialize(spark, circles, f"{folder}/circles"), "root").select("vertex", "circle", "size")


def least_sources(links: DataFrame, folder: str) -> DataFrame:
    """``node, least`` for every node of ``links`` (``node``, ``next``): the least node from which it can be reached.

    A node takes the least value of the nodes before it, and then the value of the node it has found, which
    looks further back. With nodes numbered at random, each turn so covers a multiple of the distance.
    """
    spark = links.sparkSession
    links = materialize(spark, links, f"{folder}/links")
    nodes = links.select(F.explode(F.array("node", "next")).alias("node")).distinct()
    state, turn, moved = materialize(spark, nodes.withColumn("least", F.col("node")), f"{folder}/0"), 0, 1
    while moved:
        turn += 1
        heard = links.join(state, "node").groupBy(F.col("next").alias("node")).agg(F.min("least").alias("heard"))
        nearer = state.join(heard, "node", "left").select("node", "least", F.least("least", "heard").alias("via"))
        further = nearer.join(state.toDF("via", "known"), "via").select("node", F.col("least").alias("old"), F.least("via", "known").alias("least"))
        seen = Observation()
        further.observe(seen, F.count_if(F.col("least") < F.col("old")).alias("moved")).drop("old").write.parquet(f"{folder}/{turn}")
        moved, state = seen.get["moved"], spark.read.schema("node long, least long").parquet(f"{folder}/{turn}")
    return state
