import collections

import pyarrow.parquet as pq
import pytest

from dunlin.operators import graph as ops
from dunlin.plans import graph as jobs
from tests.oracle import assert_same_rows, duck

HAND_EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 6), (1, 2), (None, 7)]


def bfs(adj, sources, start=0):
    dist = {s: start for s in sources}
    level = set(sources)
    d = start
    while level:
        d += 1
        nxt = {w for v in level for w in adj.get(v, ()) if w not in dist}
        for w in nxt:
            dist[w] = d
        level = nxt
    return dist


def walk_distance(adj, source, target, min_hops):
    level = {source}
    for _ in range(min_hops):
        level = {w for v in level for w in adj.get(v, ())}
    dist = bfs(adj, level, start=min_hops)
    return dist.get(target)


@pytest.fixture(scope="module")
def hand(spark):
    raw = spark.createDataFrame([(d, s) for s, d in HAND_EDGES], "dst long, src long")
    return ops.follow_edges(raw)


@pytest.mark.parametrize(
    "src, dst, plain, two",
    [(1, 3, 2, 2), (1, 4, 3, 3), (1, 2, 1, 4), (1, 1, 0, 3), (5, 6, 1, None), (1, 6, None, None)],
)
def test_hand_distances(spark, hand, src, dst, plain, two):
    assert jobs.shortest_path_length(spark, hand, src, dst).first().hops == plain
    assert jobs.shortest_path_length(spark, hand, src, dst, min_hops=2).first().hops == two


def test_self_loop_counts_in_a_walk(spark, hand):
    looped = hand.unionByName(spark.createDataFrame([(1, 1)], "src long, dst long"))
    assert jobs.shortest_path_length(spark, looped, 1, 2).first().hops == 1
    assert jobs.shortest_path_length(spark, looped, 1, 2, min_hops=2).first().hops == 2
    assert jobs.shortest_path_length(spark, looped, 1, 1, min_hops=2).first().hops == 2


def test_hand_degrees(hand):
    looped = hand.unionByName(hand.sparkSession.createDataFrame([(1, 1)], "src long, dst long"))
    got = {r.vertex: (r.in_edges, r.out_edges, r.followers) for r in ops.follower_degrees(looped).collect()}
    assert got == {1: (2, 3, 1), 2: (2, 1, 1), 3: (1, 2, 1), 4: (1, 0, 1), 5: (0, 1, 0), 6: (1, 0, 1)}
    assert [tuple(r) for r in ops.mutual_pairs(hand).collect()] == []
    both_ways = looped.unionByName(hand.sparkSession.createDataFrame([(2, 1)], "src long, dst long"))
    assert [tuple(r) for r in ops.mutual_pairs(both_ways).collect()] == [(1, 2)]
    ratios = {r.vertex: (r.following, r.followed_back) for r in ops.reciprocal_follows(both_ways).collect()}
    assert ratios == {1: (1, 1), 2: (2, 1), 3: (2, 0), 5: (1, 0)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_search_against_python_bfs(spark, data_root, which):
    table_dir = f"{data_root}/{which}"
    t = pq.read_table(f"{table_dir}/follow_edges.parquet").to_pylist()
    adj = collections.defaultdict(set)
    for row in t:
        if row["src"] is not None and row["dst"] is not None:
            adj[row["src"]].add(row["dst"])
    want = bfs(adj, [jobs.SOURCE])
    got = {r.vertex: r.hops for r in jobs.hop_distances_from_source(spark, table_dir).collect()}
    assert got == want
    assert jobs.hop_distance(spark, table_dir).first().hops == want.get(jobs.TARGET)
    assert jobs.hop_distance_min_two(spark, table_dir).first().hops == walk_distance(adj, jobs.SOURCE, jobs.TARGET, 2)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.follower_degrees, jobs.FOLLOWER_DEGREES_SQL),
        (jobs.top_followed_vertices, jobs.TOP_FOLLOWED_VERTICES_SQL),
        (jobs.mutual_follow_pairs, jobs.MUTUAL_FOLLOW_PAIRS_SQL),
        (jobs.reciprocal_follow_ratio, jobs.RECIPROCAL_FOLLOW_RATIO_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_graph_jobs_match_reference_sql(spark, data_root, job, sql, which):
    table_dir = f"{data_root}/{which}"
    assert_same_rows(job(spark, table_dir), duck(table_dir), sql)


def test_components_and_ranks_against_python(spark, sf_tiny, tmp_path):
    edges = {(r.src, r.dst) for r in ops.follow_edges(spark.read.parquet(f"{sf_tiny}/follow_edges.parquet")).collect()}
    edges |= {(-5, -5), (-7, -8), (-8, -9)}
    frame = spark.createDataFrame(sorted(edges) * 2, "src long, dst long")
    both = collections.defaultdict(set)
    for a, b in edges:
        both[a].add(b)
        both[b].add(a)
    want = {}
    for v in sorted(both):
        if v not in want:
            members = bfs(both, [v])
            want |= {m: (v, len(members)) for m in members}
    assert {r.vertex: (r.component, r["size"]) for r in ops.follow_components(frame).collect()} == want

    plain = {(a, b) for a, b in edges if a != b}
    out = collections.Counter(a for a, _ in plain)
    n = len({v for e in plain for v in e})
    score = {v: 1 / n for e in plain for v in e}
    for _ in range(200):
        rest = (0.15 + 0.85 * sum(s for v, s in score.items() if not out[v])) / n
        new = dict.fromkeys(score, rest)
        for a, b in plain:
            new[b] += 0.85 * score[a] / out[a]
        score = new
    got = {r.vertex: r.score for r in ops.pagerank(frame, str(tmp_path / "ranks")).collect()}
    assert got == {v: pytest.approx(s, rel=0.01) for v, s in score.items()}
