"""Find the movies with the highest scores for every user, where a score is the product of two rows of factors.

Movies with similar factors share a cell. The lowest and highest value of each factor in a cell bound the
scores of its movies, so a user's scores are worked out only for cells that can hold one of their best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dunlin.operators.ranking import top_k, top_k_per_group
from dunlin.sinks.writers import materialize

MOVIES_PER_CELL = 64
# Rows of factors that shape the cells; every movie and user is then put into one.
SAMPLE = 1 << 16
# Users whose best movies are found first, and how many of these movies guide the search for all users.
FIRST_USERS, GUIDES = 1000, 2048
# Scores or bounds that are held at once.
AT_ONCE = 1 << 21
# Bounds and scores are rounded differently; scores this close count as equal.
ROUNDING = 1e-6


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of factors as one array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``values`` cut at ``starts``, which end with their number."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.ravel()))


def halves(sample: np.ndarray, depth: int) -> Callable[[np.ndarray], np.ndarray]:
    """Halve ``sample`` ``depth`` times where it differs most; the result numbers the part of any rows."""
    inner = (1 << depth) - 1
    directions, borders, parts = np.zeros((inner, sample.shape[1])), np.zeros(inner), {0: sample}
    for node in range(inner):
        rows = parts.pop(node)
        if len(rows):
            centred = rows - rows.mean(axis=0)
            directions[node] = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            borders[node] = np.median(rows @ directions[node])
        right = rows @ directions[node] > borders[node]
        parts[2 * node + 1], parts[2 * node + 2] = rows[~right], rows[right]

    def part(rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), int)
        for _ in range(depth):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", rows, directions[node]) > borders[node])
        return node - inner

    return part


def by_likeness(factors: DataFrame, per_part: int) -> DataFrame:
    """The rows of ``factors`` with ``part``, ordered so that rows with similar ``features`` are near each other."""
    sample = matrix(top_k(factors.select("id", "features"), [F.xxhash64("id"), F.asc("id")], SAMPLE).toArrow()["features"])
    depth = int(np.ceil(np.log2(max(1, min(factors.count() / per_part, len(sample) / 4)))))
    part = halves(sample, depth)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts = pa.array(part(matrix(batch["features"])))
                yield pa.RecordBatch.from_arrays([*batch.columns, parts], [*batch.schema.names, "part"])

    parts = factors.mapInArrow(run, StructType([*factors.schema, StructField("part", LongType())]))
    return parts.repartitionByRange("part", "id").sortWithinPartitions("part", "id")


def movie_cells(movies: DataFrame, axes: np.ndarray, folder: str) -> DataFrame:
    """``cell, n, low, high, movies, factors``: similar movies in one row, with bounds along ``axes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            part, factors = batch["part"].to_numpy(), matrix(batch["features"])
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            turned, width = factors @ axes, factors.shape[1]
            bounds = [lists(f.reduceat(turned, starts[:-1]), np.arange(len(starts)) * width) for f in (np.minimum, np.maximum)]
            columns = [pa.array(np.diff(starts)), *bounds, lists(batch["id"].to_numpy(), starts), lists(factors, starts * width)]
            yield pa.RecordBatch.from_arrays(columns, ["n", "low", "high", "movies", "factors"])

    schema = "n long, low array<double>, high array<double>, movies array<int>, factors array<double>"
    cells = by_likeness(movies, MOVIES_PER_CELL).mapInArrow(run, schema)
    return materialize(movies.sparkSession, cells.withColumn("cell", F.monotonically_increasing_id()), folder)


def promising_cells(users: DataFrame, cells: DataFrame, axes: np.ndarray, guides: np.ndarray, k: int) -> DataFrame:
    """``cell, users, floors, tastes``: the users who can have one of their ``k`` best unrated movies in a cell.

    ``users`` has ``id, features, rated`` (a number) and ``seen``, the places in ``guides`` of rated movies. A user's k-th
    best unrated guide is their floor, the least score worth a look. Users with fewer such guides look for their best
    k + ``rated`` movies, and the cells with the highest lower bounds hold as many.
    """
    known = cells.select("cell", "n", "low", "high").toArrow()
    numbers, sizes, low, high = known["cell"].to_numpy(), known["n"].to_numpy(), matrix(known["low"]), matrix(known["high"])
    step = max(1, AT_ONCE // max(len(numbers), len(guides)))

    def least(factors: np.ndarray, above: np.ndarray, below: np.ndarray, rated: np.ndarray, seen: pa.Array) -> np.ndarray:
        found = np.full(len(factors), -np.inf)
        if len(guides) >= k:
            scores = factors @ guides.T
            scores[np.repeat(np.arange(len(seen)), np.diff(seen.offsets)), seen.flatten()] = -np.inf
            found = np.partition(scores, -k, axis=1)[:, -k]
        for i in np.flatnonzero(np.isinf(found)):
            sure = above[i] @ low.T + below[i] @ high.T
            order = np.argsort(-sure)
            enough = np.searchsorted(np.cumsum(sizes[order]), k + rated[i])
            if enough < len(order):
                found[i] = sure[order[enough]]
        return found - ROUNDING * np.abs(np.where(np.isinf(found), 0, found))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors, rated = matrix(batch["features"]), batch["rated"].to_numpy()
            floors, pairs = np.empty(len(factors)), [np.empty((2, 0), int)]
            for at in range(0, len(factors), step):
                here = slice(at, at + step)
                turned = factors[here] @ axes
                above, below = np.maximum(turned, 0), np.minimum(turned, 0)
                floors[here] = least(factors[here], above, below, rated[here], batch["seen"][here])
                cell, user = np.nonzero((high @ above.T + low @ below.T) >= floors[here])
                pairs.append(np.stack([cell, user + at]))
            cell, user = np.concatenate(pairs, axis=1)
            order = np.argsort(cell, kind="stable")
            cell, user = cell[order], user[order]
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True]) if len(cell) else np.zeros(1, int)
            columns = [pa.array(numbers[cell[starts[:-1]]]), lists(batch["id"].to_numpy()[user], starts), lists(floors[user], starts)]
            columns.append(lists(factors[user].astype(np.float32), starts * factors.shape[1]))
            yield pa.RecordBatch.from_arrays(columns, ["cell", "users", "floors", "tastes"])

    return users.mapInArrow(ask, "cell long, users array<int>, floors array<double>, tastes array<float>")


def good_scores(asked: DataFrame, cells: DataFrame) -> DataFrame:
    """``user, movie, predicted``: every score in the cells of ``asked`` that reaches its user's floor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                users, floors, tastes, movies, factors = (batch[c][i].values.to_numpy() for c in ("users", "floors", "tastes", "movies", "factors"))
                tastes, factors = tastes.astype(float).reshape(len(users), -1), factors.reshape(len(movies), -1)
                step = max(1, AT_ONCE // len(movies))
                for at in range(0, len(users), step):
                    scores = tastes[at : at + step] @ factors.T
                    user, movie = np.nonzero(scores >= floors[at : at + step, None])
                    columns = [pa.array(users[user + at]), pa.array(movies[movie]), pa.array(scores[user, movie].astype(np.float32))]
                    yield pa.RecordBatch.from_arrays(columns, ["user", "movie", "predicted"])

    return asked.join(cells.select("cell", "movies", "factors"), "cell").mapInArrow(run, "user int, movie int, predicted float")


def best_unrated(users: DataFrame, movies: DataFrame, rated: DataFrame, folder: str, k: int) -> DataFrame:
    """``user, rank, movie, predicted``: the ``k`` movies with the highest scores that each user has not rated.

    ``users`` and ``movies`` have ``id, features``, and ``rated`` has each ``user, movie`` once. The best movies of some users
    are found first: among them, others soon find good ones, which rule out most cells. Works under ``folder``.
    """
    spark = users.sparkSession
    movies = materialize(spark, movies, f"{folder}/movies")
    sample = matrix(top_k(movies, [F.xxhash64("id"), F.asc("id")], SAMPLE).toArrow()["features"])
    axes = np.linalg.eigh(sample.T @ sample)[1]
    cells = movie_cells(movies, axes, f"{folder}/cells")
    counts = rated.groupBy(F.col("user").alias("id")).agg(F.count(F.lit(1)).alias("rated"))
    users = materialize(spark, by_likeness(materialize(spark, users.join(counts, "id"), f"{folder}/users"), 1000), f"{folder}/ordered")

    def best(users: DataFrame, guides: np.ndarray) -> DataFrame:
        found = good_scores(promising_cells(users, cells, axes, guides, k), cells)
        new = found.join(rated.select("user", "movie"), ["user", "movie"], "left_anti")
        return top_k_per_group(new, ["user"], [F.desc("predicted"), F.asc("movie")], k)

    first = top_k(users, [F.xxhash64("id"), F.asc("id")], FIRST_USERS).withColumn("seen", F.array().cast("array<int>"))
    often = best(first, sample[:0]).groupBy(F.col("movie").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    guides = top_k(often, [F.desc("n"), F.asc("id")], GUIDES).join(movies, "id").select("id", "features").toArrow()
    places = spark.createDataFrame([(m, i) for i, m in enumerate(guides["id"].to_pylist())], "movie int, place int")
    seen = rated.join(F.broadcast(places), "movie").groupBy(F.col("user").alias("id")).agg(F.collect_list("place").alias("seen"))
    ready = users.join(seen, "id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<int>")))
    ready = ready.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    return best(ready, matrix(guides["features"]))
