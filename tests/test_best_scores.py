"""The best unrated movies of every user, against a score for every user and movie."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunlin.operators import best_scores


def table(spark, factors):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(factors)], "id int, features array<float>")


@pytest.mark.parametrize("first_users, guides", [(1000, 2048), (5, 12), (1, 1)])
def test_best_unrated_movies_equal_a_full_comparison(spark, tmp_path, monkeypatch, first_users, guides):
    monkeypatch.setattr(best_scores, "FIRST_USERS", first_users)
    monkeypatch.setattr(best_scores, "GUIDES", guides)
    rng = np.random.default_rng(4)
    users, movies = (rng.normal(size=(n, 3)).astype(np.float32) for n in (60, 700))
    movies[100:300] = movies[5]
    scores = (users.astype(float) @ movies.T.astype(float)).astype(np.float32)
    rated = rng.random(scores.shape) < 0.02
    # User 0 has rated everything, user 1 all but three movies, user 2 their own 400 best.
    rated[0], rated[1], rated[2, np.argsort(-scores[2])[:400]] = True, np.arange(700) >= 3, True
    rated[:, 6] |= ~rated.any(axis=1)
    pairs = spark.createDataFrame(np.argwhere(rated).tolist(), "user int, movie int")
    found = best_scores.best_unrated(table(spark, users), table(spark, movies), pairs, str(tmp_path), 10).collect()
    want = {}
    for u, row in enumerate(scores):
        best = sorted((-row[m], m) for m in np.flatnonzero(~rated[u]))[:10]
        want |= {(u, i + 1): (m, -s) for i, (s, m) in enumerate(best)}
    assert {(r.user, r["rank"]): r.movie for r in found} == {key: m for key, (m, _) in want.items()}
    assert all(r.predicted == pytest.approx(want[r.user, r["rank"]][1], rel=1e-6) for r in found)


def test_few_movies_are_scored(spark, tmp_path):
    rng = np.random.default_rng(5)
    users, movies = (rng.normal(size=(n, 3)) for n in (50, 20_000))
    cells = best_scores.movie_cells(table(spark, movies), np.eye(3), str(tmp_path / "cells"))
    ready = table(spark, users).select("*", F.lit(5).alias("rated"), F.array().cast("array<int>").alias("seen"))
    guides = movies[np.argsort(-np.linalg.norm(movies, axis=1))[:500]]
    asked = best_scores.promising_cells(ready, cells, np.eye(3), guides, 10)
    scored = asked.join(cells, "cell").agg(F.sum(F.size("users") * F.col("n"))).first()[0]
    assert 50 * 10 <= scored < 50 * 20_000 / 10
