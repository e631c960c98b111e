"""Clusters integer vectors around centroids (k-means), skipping distances that bounds rule out.

Every vector keeps its nearest and second-nearest centroid, an upper bound of
the distance to the first and a lower bound of the distance to all others. A
round widens the bounds by how far centroids moved. Only vectors whose bounds
meet are compared again: from the closer of their two centroids outward, along
its neighbours, until these lie beyond a ball that shrinks with every closer
centroid found. Comparisons are of integers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.common import discard, staged

SLACK = 1 + 1e-9  # far above the rounding errors of the bounds


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``."""
    return np.square(a - b).sum(-1)


class Centroids:
    """Centroids, each with all others in order of their distance, and how far each moved in the last update."""

    def __init__(self, points: np.ndarray, before: np.ndarray):
        self.points = points
        self.moved = np.sqrt(squared(points, before))
        gaps = np.sqrt(np.stack([squared(points, point) for point in points]))
        np.fill_diagonal(gaps, -1.0)  # a centroid comes first among its neighbours
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def widen(self, own: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds that hold for the moved centroids."""
        farthest = np.argsort(self.moved)[::-1]
        others = np.where(own == farthest[0], self.moved[farthest[1:2]].max(initial=0.0), self.moved[farthest[0]])
        return (upper + self.moved[own]) * SLACK, np.maximum(lower - others, 0) / SLACK

    def assign(self, x: np.ndarray, own: np.ndarray, second: np.ndarray, upper: np.ndarray,
               lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nearest and second-nearest centroids of all rows of ``x`` with their bounds; ties go to the smaller number."""
        own, second = own.copy(), second.copy()
        upper, lower = self.widen(own, upper, lower)
        nearest_gap = self.gaps[:, 1] / 2 / SLACK if len(self.points) > 1 else np.zeros(1)
        open_ = np.flatnonzero(upper >= np.maximum(lower, nearest_gap[own]))
        upper[open_] = np.sqrt(squared(x[open_], self.points[own[open_]])) * SLACK
        open_ = open_[upper[open_] >= np.maximum(lower[open_], nearest_gap[own[open_]])]

        rows, one, two = x[open_], own[open_], second[open_]
        d_one, d_two = squared(rows, self.points[one]), squared(rows, self.points[two])
        swap = (d_two < d_one) | ((d_two == d_one) & (two < one))
        one, two = np.where(swap, two, one), np.where(swap, one, two)
        d_one, d_two = np.where(swap, d_two, d_one), np.where(swap, d_one, d_two)
        home, reach, other = one.copy(), np.sqrt(d_one), two.copy()
        left = np.arange(len(rows))
        for rank in range(1, len(self.points)):
            left = left[self.gaps[home[left], rank] <= (reach[left] + np.sqrt(d_two[left])) * SLACK]
            if not len(left):
                break
            found = self.order[home[left], rank]
            new = left[found != other[left]]
            found = found[found != other[left]]
            d = squared(rows[new], self.points[found])
            first = (d < d_one[new]) | ((d == d_one[new]) & (found < one[new]))
            later = ~first & (d < d_two[new])
            a, b = new[first], new[later]
            two[a], d_two[a], one[a], d_one[a] = one[a], d_one[a], found[first], d[first]
            two[b], d_two[b] = found[later], d[later]
        own[open_], second[open_] = one, two
        upper[open_], lower[open_] = np.sqrt(d_one) * SLACK, np.sqrt(d_two) / SLACK
        return own, second, upper, lower


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 digests together with ``seed``, in the order of these."""
    draw = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    drawn = vectors.filter("id is not null").orderBy(draw, "vector").limit(k).select("vector").collect()
    return np.array([row["vector"] for row in drawn], "i8")


def moved_to_means(state: DataFrame, points: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; those without vectors stay."""
    sums = state.groupBy("own").agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.sum(F.get("vector", F.lit(i))) for i in range(points.shape[1])]).alias("total")).collect()
    points = points.copy()
    for row in sums:
        points[row["own"]] = [total // row["n"] for total in row["total"]]
    return points


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int = 0) -> DataFrame:
    """Assigns every vector to one of ``k`` centroids after ``rounds`` updates.

    ``vectors`` has ``id`` (long) and ``vector`` (array of longs, all of one
    length); other columns are ignored. Null vectors take no part; vectors with
    a null id do, but never become first centroids. With fewer ids than ``k``,
    there are as many centroids as ids; without any, the result is empty.
    Results are exact while squared distances fit a long.

    Returns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``. Every round reads and writes one table, and only ``k`` sums
    reach the driver.
    """
    state = vectors.select("id", "vector").dropna(subset=["vector"])
    points = first_centroids(state, k, seed)
    if not len(points):
        return state.limit(0).select("id", F.lit(0).alias("cluster"), *[
            F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")], F.col("vector").alias("centroid"))
    state = state.select("id", "vector", F.lit(0).alias("own"), F.lit(min(1, len(points) - 1)).alias("second"),
                         F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"), F.lit(0).cast("long").alias("distance"))
    schema, before, previous = state.schema, points, None
    for done in range(rounds + 1):
        state = staged(state.mapInArrow(assigner(Centroids(points, before)), schema), "centroid-round")
        if previous is not None:
            discard(previous)
        if done < rounds:
            previous, before, points = state, points, moved_to_means(state, points)
    inertia = dict(state.groupBy("own").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    clusters = state.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), total, points[i].tolist()) for i in range(len(points))],
        "own int, cluster_inertia long, inertia long, centroid array<long>")
    return state.join(F.broadcast(clusters), "own").select(
        "id", F.col("own").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid")


def assigner(centroids: Centroids):
    """One round over batches of the state table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
            own, second, upper, lower = centroids.assign(x, *(batch[c].to_numpy() for c in ("own", "second", "upper", "lower")))
            arrays = [batch["id"], batch["vector"], pa.array(own, pa.int32()), pa.array(second, pa.int32()), pa.array(upper),
                      pa.array(lower), pa.array(squared(x, centroids.points[own]))]
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

    return run
