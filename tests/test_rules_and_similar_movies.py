"""Tag rules against a count of every subset, and similar movies against SQL."""

import collections
import itertools
import random
import re

import pytest

from dunlin.operators import similar_movies as similar
from dunlin.operators.similar_movies import similar_movies
from dunlin.operators.tag_rules import tag_rules
from dunlin.plans import movies
from tests.oracle import assert_same_rows, duck
from tests.test_plans import plan_of


def rules_of(sets):
    counts = collections.Counter(s for tags in sets for n in range(1, len(tags) + 1) for s in itertools.combinations(sorted(tags), n))
    found = set()
    for items, n in counts.items():
        for tag in items if len(items) > 1 and n >= 2 else ():
            rest = tuple(t for t in items if t != tag)
            if 2 * n >= counts[rest]:
                found.add(("<" + "><".join(rest) + ">", tag, n, n / counts[rest]))
    return found


def test_rules_of_made_up_tags(spark, tmp_path):
    rng = random.Random(8)
    sets = [set(rng.sample(["c#", "C#", ".net", "a b", "é", "x", "y", "z"], rng.randrange(1, 7))) for _ in range(60)]
    df = spark.createDataFrame([(list(s),) for s in sets], "tags array<string>")
    assert {tuple(r) for r in tag_rules(df, str(tmp_path / "r")).collect()} == rules_of(sets)
    assert tag_rules(df.limit(0), str(tmp_path / "none")).count() == 0
    assert tag_rules(df.limit(1), str(tmp_path / "one")).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_similar_movies_match_sql(spark, data_root, which):
    table_dir = f"{data_root}/{which}"
    assert_same_rows(movies.similar_movies(spark, table_dir), duck(table_dir), movies.SIMILAR_MOVIES_SQL)


def test_a_user_who_likes_everything_counts_for_every_pair(spark, tmp_path):
    rng = random.Random(9)
    fans = {("all", f"m{m}") for m in range(60)} | {(f"u{u}", f"m{rng.randrange(60)}") for u in range(30) for _ in range(12)}
    df = spark.createDataFrame(sorted(fans), "userId string, movieId string")
    whole = similar_movies(df, str(tmp_path / "whole")).collect()
    assert whole and sorted(similar_movies(df, str(tmp_path / "parts"), pairs_per_part=100).collect()) == sorted(whole)


@pytest.mark.parametrize("busiest, min_common", [(3, 3), (62, 3), (5, 1)])
def test_busy_users_count_but_make_few_pairs(spark, tmp_path, monkeypatch, busiest, min_common):
    monkeypatch.setattr(similar, "BUSIEST", busiest)
    rng = random.Random(10)
    movies = [f"m{m}" for m in range(40)]
    fans = {m: {f"all{u}" for u in range(2)} | {f"busy{u}" for u in range(4) if rng.random() < 0.5} | {f"u{rng.randrange(30)}" for _ in range(4)} for m in movies}
    want = set()
    for a in movies:
        shared = [(len(fans[a] & fans[b]), len(fans[a] | fans[b]), b) for b in movies if a != b]
        best = sorted((-n / either, -n, b) for n, either, b in shared if n >= min_common)[:10]
        want |= {(a, i + 1, b, -share, -n) for i, (share, n, b) in enumerate(best)}
    df = spark.createDataFrame([(u, m) for m in movies for u in sorted(fans[m])], "userId string, movieId string")
    assert {tuple(r) for r in similar_movies(df, str(tmp_path / "s"), min_common=min_common).collect()} == want
    # Three common fans can't be the two who like everything alone, so these two make no pairs.
    pairing = spark.read.parquet(str(tmp_path / "s" / "own")).where("userId like 'all%'").count()
    assert pairing == (0 if min_common == 3 else 80)


def test_pairs_are_dealt_by_their_number(spark, tmp_path):
    df = spark.createDataFrame([(f"u{u}", f"m{m}") for u in range(100) for m in range(20)], "userId string, movieId string")
    found = similar_movies(df, str(tmp_path / "s"), pairs_per_part=1000)
    # Everyone but the two busiest makes 400 pairs, 39,200 in all: 40 tasks, and 7 * 7 blocks of movies.
    assert re.findall(r"block#\d+\), (\d+)\)", plan_of(found)) == ["49"]
    assert {(r.similarity, r.common) for r in found.collect()} == {(1.0, 100)} and found.count() == 200


def test_fans_without_an_id_and_no_fans_at_all(spark, tmp_path):
    fans = [(u, m) for u in "abcd" for m in "xy"] + [(None, "x"), ("a", None)]
    df = spark.createDataFrame(fans, "userId string, movieId string")
    assert {tuple(r) for r in similar_movies(df, str(tmp_path / "s")).collect()} == {("x", 1, "y", 0.8, 4), ("y", 1, "x", 0.8, 4)}
    assert similar_movies(df.limit(0), str(tmp_path / "none")).count() == 0
