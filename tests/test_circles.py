"""Circles of the follow graph against a depth-first search in Python."""

import collections
import random

import pyarrow.parquet as pq

from dunlin.operators.circles import follow_circles
from dunlin.plans import graph as jobs


def circles(edges):
    """Vertex to (least vertex, size) of its circle: search forwards for an order, then backwards in that order."""
    out, back = collections.defaultdict(list), collections.defaultdict(list)
    for a, b in edges:
        out[a].append(b)
        back[b].append(a)
    order, seen = [], set()
    for start in {v for e in edges for v in e}:
        stack = [(start, iter(out[start]))] if start not in seen else []
        seen.add(start)
        while stack:
            vertex, rest = stack[-1]
            for other in rest:
                if other not in seen:
                    seen.add(other)
                    stack.append((other, iter(out[other])))
                    break
            else:
                order.append(vertex)
                stack.pop()
    found = {}
    for start in reversed(order):
        if start in found:
            continue
        members, todo = {start}, [start]
        while todo:
            new = [v for v in back[todo.pop()] if v not in found and v not in members]
            members.update(new)
            todo.extend(new)
        found |= dict.fromkeys(members, (min(members), len(members)))
    return found


def test_circles_of_made_up_graphs(spark, tmp_path):
    rng = random.Random(4)
    edges = [(i, (i + 1) % 90) for i in range(90)]  # one long cycle
    edges += [(1000 + i, 1001 + i) for i in range(90)]  # one long chain
    edges += [e for i in range(2000, 2080, 2) for e in ((i, i + 1), (i + 1, i), (i + 1, i + 2))]  # a chain of pairs
    edges += [(rng.randrange(-150, -1), rng.randrange(-150, -1)) for _ in range(230)]
    edges += [(5000, 5000), (5001, 5000), *edges[:9]]
    found = follow_circles(spark.createDataFrame(edges, "src long, dst long"), str(tmp_path / "c"))
    assert {r.vertex: (r.circle, r["size"]) for r in found.collect()} == circles(edges)
    assert len(list(tmp_path.glob("c/rest-*"))) < 15 and len(list(tmp_path.glob("c/search-0/[0-9]*"))) < 20


def test_circles_of_stored_edges(spark, data_root):
    for which in ("odd", "sf0.01"):
        stored = pq.read_table(f"{data_root}/{which}/follow_edges.parquet")
        edges = [(a, b) for a, b in zip(stored["src"].to_pylist(), stored["dst"].to_pylist()) if a is not None and b is not None]
        found = {r.vertex: (r.circle, r["size"]) for r in jobs.follow_circles(spark, f"{data_root}/{which}").collect()}
        assert found == circles(edges)


def test_no_edges_have_no_circles(spark, tmp_path):
    assert follow_circles(spark.createDataFrame([], "src long, dst long"), str(tmp_path / "c")).count() == 0
