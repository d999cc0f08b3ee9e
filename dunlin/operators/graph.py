"""Directed follow-graph statistics and breadth-first hop distances.

The search keeps its frontier and visited set as DataFrames. Every level is written as Parquet
before the next hop, so the plan stays one hop long and a lost executor costs at most one hop;
Spark's driver only sees each level's size and whether it holds the target.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.operators.components import connected_components
from dunlin.operators.ranking import top_k, top_k_per_group
from dunlin.session import workspace
from dunlin.sinks.writers import materialize


def follow_edges(raw: DataFrame) -> DataFrame:
    """``src, dst`` edges of the stored ``dst, src`` rows; rows with a NULL end are dropped."""
    return raw.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Each (src, dst) once, with ``n`` the number of rows it had."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def follower_degrees(edges: DataFrame) -> DataFrame:
    """In-edges, out-edges and distinct followers (sources other than itself) per vertex.

    Edges are first reduced to distinct pairs with their multiplicity; each pair then adds to its
    two ends and the per-vertex sums are partial-aggregated, so a vertex with a huge number of
    followers is never gathered in one place.
    """
    pairs = distinct_edges(edges)
    as_dst = pairs.select(
        F.col("dst").alias("vertex"),
        F.col("n").alias("in_edges"),
        F.lit(0).cast("long").alias("out_edges"),
        (F.col("src") != F.col("dst")).cast("long").alias("followers"),
    )
    as_src = pairs.select(
        F.col("src").alias("vertex"),
        F.lit(0).cast("long").alias("in_edges"),
        F.col("n").alias("out_edges"),
        F.lit(0).cast("long").alias("followers"),
    )
    return (
        as_dst.unionByName(as_src)
        .groupBy("vertex")
        .agg(
            F.sum("in_edges").cast("long").alias("in_edges"),
            F.sum("out_edges").cast("long").alias("out_edges"),
            F.sum("followers").cast("long").alias("followers"),
        )
    )


def top_followed(edges: DataFrame, k: int = 100) -> DataFrame:
    degrees = follower_degrees(edges).select("vertex", "followers")
    return top_k(degrees, [F.desc("followers"), F.asc("vertex")], k)


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` with an edge each way; found by grouping, not by a self-join."""
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    return (
        pairs.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.count(F.lit(1)).alias("directions"))
        .where(F.col("directions") == 2)
        .select("a", "b")
    )


def reciprocal_follows(edges: DataFrame) -> DataFrame:
    """Per user who follows someone: accounts followed, how many follow back, and the ratio.

    Mutual pairs come from grouping each distinct pair under its unordered key (no self-join);
    both ends of a mutual pair then count it once.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    following = pairs.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("following"))
    mutual = mutual_pairs(edges)
    ends = mutual.select(F.col("a").alias("vertex")).unionByName(mutual.select(F.col("b").alias("vertex")))
    followed_back = ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("followed_back"))
    return (
        following.join(followed_back, "vertex", "left")
        .select(
            "vertex",
            "following",
            F.coalesce(F.col("followed_back"), F.lit(0)).cast("long").alias("followed_back"),
        )
        .withColumn("ratio", F.col("followed_back") / F.col("following"))
    )


class HopSearch:
    """Breadth-first search over a fixed edge set.

    Edges are deduplicated and persisted once. Self-loops are kept: they never shorten a path,
    but a walk of at least ``min_hops`` edges may use one. They stay spread by the whole
    (src, dst) pair, so a source with a huge number of edges does not fill one partition. Each level is
    written as Parquet under ``folder`` (``hops=<n>``) before the next is computed: that cuts the
    lineage, gives Spark exact sizes to choose the next join by, and the folder read as a
    whole is the visited set (and the final distances) in one scan.
    """

    def __init__(self, spark: SparkSession, edges: DataFrame, folder: str):
        self.spark = spark
        self.folder = folder
        self.edges = edges.select("src", "dst").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        self._runs = 0
        self._walks = 0

    def close(self) -> None:
        self.edges.unpersist()

    def _vertices(self, ids: Iterable[int]) -> DataFrame:
        ids = [int(v) for v in ids]
        return self.spark.range(1).select(F.explode(F.array(*[F.lit(v).cast("long") for v in ids])).alias("vertex"))

    def step(self, frontier: DataFrame) -> DataFrame:
        """Distinct vertices one edge away from ``frontier``."""
        return (
            frontier.join(self.edges, frontier["vertex"] == self.edges["src"])
            .select(F.col("dst").alias("vertex"))
            .distinct()
        )

    def _write(self, df: DataFrame, path: str, target: int | None = None) -> tuple[DataFrame, int, bool]:
        """Write a level; return it read back, its size and whether it holds ``target``.

        Size and target test are observed while the level is written, so they cost no extra job.
        """
        seen = Observation()
        is_target = F.col("vertex") == (target if target is not None else F.lit(None))
        metrics = [F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(is_target, F.lit(False))).alias("hits")]
        df.observe(seen, *metrics).write.mode("errorifexists").parquet(path)
        found = seen.get
        return self.spark.read.schema("vertex long").parquet(path), found["rows"], found["hits"] > 0

    def levels(self, sources: DataFrame, start: int = 0, target: int | None = None, max_hops: int | None = None):
        """Yield ``(hops, frontier, has_target)`` for each BFS level from ``sources`` (level ``start``).

        Each frontier holds vertices first reached at that level. Stops when a level is empty,
        when ``target`` is reached, or after ``max_hops`` further hops.
        """
        self._runs += 1
        root = f"{self.folder}/search-{self._runs}"
        hops = start
        frontier, size, hit = self._write(sources.distinct(), f"{root}/hops={hops}", target)
        while size:
            yield hops, frontier, hit
            if hit or (max_hops is not None and hops - start >= max_hops):
                return
            visited = self.spark.read.schema("vertex long").parquet(root)
            step = self.step(frontier).join(visited, "vertex", "left_anti")
            hops += 1
            frontier, size, hit = self._write(step, f"{root}/hops={hops}", target)

    def distance(self, source: int, target: int, min_hops: int = 0, max_hops: int | None = None) -> int | None:
        """Fewest hops of a walk from ``source`` to ``target`` with at least ``min_hops`` edges.

        With ``min_hops`` 0 this is the shortest-path length. Otherwise the first ``min_hops``
        steps may revisit vertices (no visited set); the search then continues breadth-first
        from every vertex reached, which is the shortest such walk. ``None`` if none exists with at
        most ``max_hops`` edges in all.
        """
        if max_hops is not None and max_hops < min_hops:
            return None
        self._walks += 1
        frontier = self._vertices([source])
        for i in range(min_hops):
            frontier, size, _ = self._write(self.step(frontier), f"{self.folder}/walk-{self._walks}-{i + 1}")
            if not size:
                return None
        for hops, _, hit in self.levels(frontier, start=min_hops, target=target, max_hops=None if max_hops is None else max_hops - min_hops):
            if hit:
                return hops
        return None

    def distances_from(self, source: int, max_hops: int | None = None) -> DataFrame:
        """``vertex, hops`` for every vertex reachable from ``source``, itself included at 0."""
        for _ in self.levels(self._vertices([source]), max_hops=max_hops):
            pass
        root = f"{self.folder}/search-{self._runs}"
        return self.spark.read.schema("vertex long, hops int").parquet(root)


def follow_components(edges: DataFrame) -> DataFrame:
    """``vertex, component, size``: vertices joined by edges in any direction, named by the least one."""
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    roots = connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    placed = vertices.join(roots, vertices["vertex"] == roots["node"], "left").select("vertex", F.coalesce("root", "vertex").alias("component"))
    # Both sides of the last join are stored, so that Spark can split a component with most vertices.
    folder = workspace(edges.sparkSession, "follow_components")
    placed = materialize(edges.sparkSession, placed, f"{folder}/placed")
    sizes = materialize(edges.sparkSession, placed.groupBy("component").agg(F.count(F.lit(1)).alias("size")), f"{folder}/sizes")
    return placed.join(sizes, "component").select("vertex", "component", "size")


def pagerank(edges: DataFrame, folder: str, damping: float = 0.85, precision: float = 0.001) -> DataFrame:
    """``vertex, score`` of every vertex on an edge between two different ones; repeats count once.

    The score of a vertex without outgoing edges is spread over all vertices. Each turn is written
    under ``folder``, which cuts the lineage; the mass to spread and the largest relative change are
    observed on the way. It stops when no score changes by more than ``precision``.
    """
    spark = edges.sparkSession
    distinct_edges(edges.where("src <> dst")).select("src", "dst").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    ends = links.select(F.col("src").alias("vertex"), F.lit(1).alias("out")).union(links.select("dst", F.lit(0)))
    ends.groupBy("vertex").agg(F.sum("out").alias("out")).write.parquet(f"{folder}/vertices")
    vertices = spark.read.parquet(f"{folder}/vertices")
    n, ends_here = vertices.agg(F.count(F.lit(1)), F.count_if(F.col("out") == 0)).first()
    scores, turn = vertices.withColumn("score", F.lit(1.0 / max(n, 1))), 0
    spread, change = ends_here / max(n, 1), 1.0
    while n and change > precision:
        given = scores.where("out > 0").select(F.col("vertex").alias("src"), (F.col("score") / F.col("out")).alias("part"))
        received = links.join(given, "src").groupBy(F.col("dst").alias("vertex")).agg(F.sum("part").alias("received"))
        new = F.lit((1 - damping + damping * spread) / n) + damping * F.coalesce("received", F.lit(0.0))
        moved = scores.join(received, "vertex", "left").select("vertex", "out", new.alias("score"), F.abs(new / F.col("score") - 1).alias("change"))
        seen = Observation()
        observed = moved.observe(seen, F.sum(F.when(F.col("out") == 0, F.col("score")).otherwise(0.0)).alias("spread"), F.max("change").alias("change"))
        observed.drop("change").write.parquet(f"{folder}/turn-{turn}")
        spread, change = seen.get["spread"], seen.get["change"]
        scores, turn = spark.read.parquet(f"{folder}/turn-{turn}"), turn + 1
    return scores.select("vertex", "score")


# Two-hop paths through one account that one part of a join may make.
PATHS_PER_PART = 10_000_000


def follow_suggestions(edges: DataFrame, folder: str, k: int = 10, paths_per_part: int = PATHS_PER_PART) -> DataFrame:
    """``vertex, rank, suggested, via``: the ``k`` accounts that most of the accounts followed by a vertex follow.

    Every path over two different edges counts. The paths through an account grow with its followers
    times those it follows, so its followers are dealt into parts of at most ``paths_per_part`` paths, each
    joined with all whom it follows. Accounts already followed drop out in the same grouping that counts the
    paths. Edges and parts are stored under ``folder``, where Spark sees their sizes and can split a hot account.
    """
    spark = edges.sparkSession
    links = materialize(spark, edges.where("src <> dst").select("src", "dst").distinct(), f"{folder}/links")
    followed = links.select(F.col("dst").alias("middle"), F.lit(1).alias("followers"), F.lit(0).alias("follows"))
    ends = followed.unionByName(links.select(F.col("src").alias("middle"), F.lit(0).alias("followers"), F.lit(1).alias("follows")))
    degrees = ends.groupBy("middle").agg(F.sum("followers").alias("followers"), F.sum("follows").alias("follows")).where("followers > 0 and follows > 0")
    parts = F.ceil(F.col("followers") * F.col("follows") / paths_per_part)
    middles = materialize(spark, degrees.select("middle", F.least(parts, F.col("followers")).cast("int").alias("parts")), f"{folder}/middles")

    first = links.join(middles, links["dst"] == middles["middle"]).select("middle", F.col("src").alias("vertex"), F.pmod(F.xxhash64("src"), "parts").cast("int").alias("part"))
    second = links.join(middles, links["src"] == middles["middle"]).select(
        "middle", F.col("dst").alias("suggested"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    paths = first.join(second, ["middle", "part"]).where("vertex <> suggested").select("vertex", "suggested", F.lit(1).alias("via"))
    known = links.select(F.col("src").alias("vertex"), F.col("dst").alias("suggested"), F.lit(None).cast("int").alias("via"))
    counted = paths.unionByName(known).groupBy("vertex", "suggested").agg(F.count("via").alias("via"), F.count(F.lit(1)).alias("rows"))
    found = top_k_per_group(counted.where("via = rows").drop("rows"), ["vertex"], [F.desc("via"), F.asc("suggested")], k)
    return found.select("vertex", "rank", "suggested", "via")


def core_numbers(edges: DataFrame, folder: str) -> DataFrame:
    """``vertex, core, neighbours``: the largest k for which a vertex lies in a set whose members have k neighbours in it.

    Directions, repeated edges and self-loops do not matter. Every vertex starts from its number of neighbours
    and then takes, turn by turn, the largest k for which k neighbours have k or more; what no longer changes is
    the core number. Neighbours are counted by their value before they are put in order, and a graph of E edges has at
    most about the root of 2E different values at a vertex, so a vertex with very many neighbours fits a task. Each turn is
    stored under ``folder``.
    """
    spark = edges.sparkSession
    pairs = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    ends = F.inline(F.array(F.struct(F.col("a").alias("vertex"), F.col("b").alias("other")), F.struct(F.col("b").alias("vertex"), F.col("a").alias("other"))))
    links = materialize(spark, pairs.select(ends), f"{folder}/links")
    neighbours = F.count(F.lit(1))
    state = links.groupBy("vertex").agg(neighbours.alias("neighbours"), neighbours.alias("core"))
    state, turn, changed = materialize(spark, state, f"{folder}/0"), 0, 1
    at_least = Window.partitionBy("vertex").orderBy(F.desc("value"))
    while changed:
        turn += 1
        values = links.join(state.select(F.col("vertex").alias("other"), F.col("core").alias("value")), "other")
        counts = values.groupBy("vertex", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("n", F.sum("n").over(at_least))
        new = counts.groupBy("vertex").agg(F.max(F.least("value", "n")).alias("new"))
        seen = Observation()
        moved = state.join(new, "vertex").select("vertex", "neighbours", F.least("core", "new").alias("core"), (F.col("new") < F.col("core")).alias("moved"))
        moved.observe(seen, F.count_if("moved").alias("moved")).drop("moved").write.parquet(f"{folder}/{turn}")
        changed, state = seen.get["moved"], spark.read.parquet(f"{folder}/{turn}")
    return state.select("vertex", F.col("core").cast("int").alias("core"), "neighbours")
