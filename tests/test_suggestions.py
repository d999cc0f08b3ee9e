"""Follow suggestions, answer times and movie recommendations, on made-up and stored tables."""

import collections
import datetime
import random
import re
import statistics
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from dunlin.operators import graph
from dunlin.operators.medians import exact_medians
from dunlin.operators.recommendations import recommend_movies
from dunlin.plans import graph as graph_jobs
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_follow_suggestions_match_sql(spark, data_root, which):
    table_dir = f"{data_root}/{which}"
    assert_same_rows(graph_jobs.follow_suggestions(spark, table_dir), duck(table_dir), graph_jobs.FOLLOW_SUGGESTIONS_SQL)


@pytest.mark.parametrize("paths_per_part", [10_000_000, 40])
def test_paths_through_a_hot_account_all_count(spark, tmp_path, paths_per_part):
    rng = random.Random(1)
    # Account 0 has a third of all edges; everyone else follows a few.
    edges = {(a, 0) for a in range(1, 80)} | {(0, a) for a in range(60, 100)} | {(rng.randrange(100), rng.randrange(100)) for _ in range(240)}
    edges = {(a, b) for a, b in edges if a != b}
    follows = collections.defaultdict(set)
    for a, b in edges:
        follows[a].add(b)
    want = set()
    for a in list(follows):
        via = collections.Counter(c for b in follows[a] for c in follows.get(b, ()) if c != a and c not in follows[a])
        want |= {(a, i + 1, c, n) for i, (c, n) in enumerate(sorted(via.items(), key=lambda x: (-x[1], x[0]))[:10])}
    df = spark.createDataFrame([*edges, *list(edges)[:5], (3, 3)], "src long, dst long")
    assert {tuple(r) for r in graph.follow_suggestions(df, str(tmp_path / "w"), paths_per_part=paths_per_part).collect()} == want


def test_medians_of_even_odd_and_negative_values(spark, tmp_path):
    rng = random.Random(2)
    groups = {"hot": [rng.randrange(-(10**14), 10**14) for _ in range(3000)], "two": [-5, 2], "one": [7], "same": [3] * 10, "near": [-1, 0, 1, 65536, 65537]}
    counts = [(k, v, n) for k, values in groups.items() for v, n in collections.Counter(values).items()]
    found = exact_medians(spark.createDataFrame(counts, "k string, v long, n long"), "k", "v", "n", str(tmp_path / "m"))
    assert {r.k: r["median"] for r in found.collect()} == {k: statistics.median(v) for k, v in groups.items()}


def posts_of(table_dir):
    """(attributes, creation time) of each different valid post."""
    for line in set(pq.read_table(f"{table_dir}/post_rows.parquet")["line"].to_pylist()):
        try:
            row = ET.fromstring(line.strip())
        except (ET.ParseError, AttributeError):
            continue
        created = row.attrib.get("CreationDate", "")
        if row.tag != "row" or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?", created):
            continue
        yield row.attrib, datetime.datetime.fromisoformat(created)


def tags_of(post):
    return {t for t in post.get("Tags", "")[1:-1].split("><") if t}


def test_recommendations_are_unrated_movies_of_the_same_taste(spark, tmp_path):
    rng = random.Random(3)
    rows = [(f"u{u}", f"m{m}", 5.0 if u % 2 == m % 2 else 1.0) for u in range(40) for m in rng.sample(range(80), 30)]
    rows += [("all", f"m{m}", 3.0) for m in range(79)] + [(None, "m1", 1.0), ("u1", None, 1.0)]
    known = {r[:2] for r in rows}
    ratings = spark.createDataFrame(rows, "userId string, movieId string, rating double")
    found = collections.defaultdict(list)
    for r in recommend_movies(ratings, str(tmp_path / "r")).orderBy("userId", "rank").collect():
        assert (r.userId, r.movieId) not in known
        found[r.userId].append(r)
    assert [r.movieId for r in found.pop("all")] == ["m79"]
    assert len(found) == 40 and all([r.rank for r in rows] == list(range(1, 11)) for rows in found.values())
    assert all(a.predicted >= b.predicted for rows in found.values() for a, b in zip(rows, rows[1:]))
    same = [int(r.userId[1:]) % 2 == int(r.movieId[1:]) % 2 for rows in found.values() for r in rows]
    assert sum(same) > 0.9 * len(same)
    assert recommend_movies(ratings.limit(0), str(tmp_path / "none")).count() == 0


def peeled(edges):
    """Core numbers by taking away the vertex with the fewest neighbours again and again."""
    near = collections.defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    counts, found, k = {v: len(n) for v, n in near.items()}, {}, 0
    while near:
        v = min(near, key=lambda v: len(near[v]))
        k = max(k, len(near[v]))
        found[v] = (k, counts[v])
        for other in near.pop(v):
            near[other].discard(v)
    return found


def test_core_numbers_match_peeling(spark, data_root, tmp_path):
    rng = random.Random(5)
    made_up = [(i, i + 1) for i in range(30)] + [(100 + i, 100 + (i + 1) % 9) for i in range(9)] + [(200, 300 + i) for i in range(50)]
    made_up += [(rng.randrange(400, 440), rng.randrange(400, 440)) for _ in range(300)] + [(7, 7), (0, 1)]
    found = graph.core_numbers(spark.createDataFrame(made_up, "src long, dst long"), str(tmp_path / "c")).collect()
    assert {r.vertex: (r.core, r.neighbours) for r in found} == peeled(made_up)
    stored = pq.read_table(f"{data_root}/odd/follow_edges.parquet")
    found = graph_jobs.follow_core_numbers(spark, f"{data_root}/odd").collect()
    assert {r.vertex: (r.core, r.neighbours) for r in found} == peeled(zip(stored["src"].to_pylist(), stored["dst"].to_pylist()))
