"""Follow-graph jobs: hop distances, degrees, most-followed users and mutual follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import graph as ops
from dunlin.operators.circles import follow_circles as find_circles
from dunlin.session import workspace
from dunlin.sources.tables import read_table

SOURCE = 12
TARGET = 34


def _edges(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.follow_edges(read_table(spark, table_dir, "follow_edges"))


def shortest_path_length(
    spark: SparkSession, edges: DataFrame, source: int, target: int, min_hops: int = 0, max_hops: int | None = None
) -> DataFrame:
    """One row ``src, dst, hops``: the search's answer, NULL when no qualifying walk exists
    (or none within ``max_hops`` hops of breadth-first search, when given)."""
    if source == target and min_hops == 0:
        hops = 0
    else:
        search = ops.HopSearch(spark, edges, workspace(spark, "hop_search"))
        try:
            hops = search.distance(source, target, min_hops=min_hops, max_hops=max_hops)
        finally:
            search.close()
    return spark.range(1).select(
        F.lit(source).cast("long").alias("src"),
        F.lit(target).cast("long").alias("dst"),
        F.lit(hops).cast("int").alias("hops"),
    )


def hop_distance(spark: SparkSession, table_dir: str) -> DataFrame:
    return shortest_path_length(spark, _edges(spark, table_dir), SOURCE, TARGET)


def hop_distance_min_two(spark: SparkSession, table_dir: str) -> DataFrame:
    return shortest_path_length(spark, _edges(spark, table_dir), SOURCE, TARGET, min_hops=2)


def hop_distances_from_source(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distances of every vertex reachable from the source; the levels are the result table."""
    search = ops.HopSearch(spark, _edges(spark, table_dir), workspace(spark, "hop_distances"))
    try:
        return search.distances_from(SOURCE)
    finally:
        search.close()


def follower_degrees(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.follower_degrees(_edges(spark, table_dir))


def top_followed_vertices(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.top_followed(_edges(spark, table_dir), k=100)


def mutual_follow_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.mutual_pairs(_edges(spark, table_dir))


# Reference SQL (DuckDB dialect) for the non-iterative graph jobs.
_EDGES = "SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL"

FOLLOWER_DEGREES_SQL = f"""
WITH e AS ({_EDGES}),
     v AS (SELECT src AS vertex FROM e UNION SELECT dst FROM e)
SELECT v.vertex,
       (SELECT count(*) FROM e WHERE e.dst = v.vertex) AS in_edges,
       (SELECT count(*) FROM e WHERE e.src = v.vertex) AS out_edges,
       (SELECT count(DISTINCT src) FROM e WHERE e.dst = v.vertex AND e.src <> v.vertex) AS followers
FROM v
"""

TOP_FOLLOWED_VERTICES_SQL = f"""
SELECT vertex, followers FROM ({FOLLOWER_DEGREES_SQL}) ORDER BY followers DESC, vertex LIMIT 100
"""

MUTUAL_FOLLOW_PAIRS_SQL = f"""
WITH e AS ({_EDGES})
SELECT DISTINCT x.src AS a, x.dst AS b FROM e x JOIN e y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
"""


def reciprocal_follow_ratio(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.reciprocal_follows(_edges(spark, table_dir))


RECIPROCAL_FOLLOW_RATIO_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({_EDGES}) WHERE src <> dst)
SELECT x.src AS vertex, count(*) AS following,
       CAST(count(y.src) AS BIGINT) AS followed_back, count(y.src) / count(*) AS ratio
FROM e x LEFT JOIN e y ON y.src = x.dst AND y.dst = x.src
GROUP BY x.src
"""


def follow_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Separate communities: users linked by follows in any direction."""
    return ops.follow_components(_edges(spark, table_dir))


def follow_pagerank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Influence of every user: being followed by influential users counts more."""
    return ops.pagerank(_edges(spark, table_dir), workspace(spark, "follow_pagerank"))


def follow_suggestions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whom every user could follow next: accounts that many of those they follow also follow."""
    return ops.follow_suggestions(_edges(spark, table_dir), workspace(spark, "follow_suggestions"), k=10)


FOLLOW_SUGGESTIONS_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({_EDGES}) WHERE src <> dst),
     p AS (SELECT x.src AS vertex, y.dst AS suggested, count(*) AS via
           FROM e x JOIN e y ON x.dst = y.src WHERE x.src <> y.dst GROUP BY ALL),
     c AS (SELECT p.* FROM p ANTI JOIN e ON e.src = p.vertex AND e.dst = p.suggested)
SELECT vertex, CAST(row_number() OVER (PARTITION BY vertex ORDER BY via DESC, suggested) AS INT) AS rank, suggested, via
FROM c QUALIFY rank <= 10
"""


def follow_core_numbers(spark: SparkSession, table_dir: str) -> DataFrame:
    """How deep every user sits in the follow graph, to tell its tightly knit core from the fringe."""
    return ops.core_numbers(_edges(spark, table_dir), workspace(spark, "follow_core_numbers"))


def follow_circles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Circles of users in which news can travel from everyone to everyone along the follows."""
    return find_circles(_edges(spark, table_dir), workspace(spark, "follow_circles"))
