"""Centroid clusters and vector codes against plain searches over all centroids."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from corpuslab.llm import centroid_clusters, vector_codes

RNG = np.random.default_rng(11)


def plain_means(x: np.ndarray, points: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels, squared distances and centroids after ``rounds`` updates, comparing everything with everything."""
    for done in range(rounds + 1):
        distances = np.square(x[:, None] - points[None]).sum(-1)
        own = distances.argmin(1)
        if done < rounds:
            points = np.array([x[own == i].sum(0) // (own == i).sum() if (own == i).any() else p for i, p in enumerate(points)])
    return own, distances.min(1), points


def clumps(n: int, size: int, spread: int) -> np.ndarray:
    """Vectors in clumps, with repeats and, where ``spread`` is small, many ties."""
    x = RNG.integers(-4, 5, (9, size))[RNG.integers(0, 9, n)] * spread + RNG.integers(-spread, spread + 1, (n, size))
    x[n // 2:n // 2 + n // 5] = x[0]
    return x


@pytest.mark.parametrize("spread,k", [(1, 8), (1, 13), (300, 8), (40, 1), (40, 2), (9, 30)])
def test_bounded_search_equals_a_plain_search(spread, k):
    x = clumps(2000, 6, spread)
    points = before = x[:k]
    state = (np.zeros(len(x), "i8"), np.full(len(x), min(1, k - 1)), np.full(len(x), np.inf), np.zeros(len(x)))
    for rounds in range(8):
        state = centroid_clusters.Centroids(points, before).assign(x, *state)
        own, _, _ = plain_means(x, points, 0)
        assert state[0].tolist() == own.tolist()
        before, points = points, plain_means(x, points, 1)[2]


@pytest.mark.parametrize("spread,k", [(1, 16), (300, 16), (40, 1), (9, 30)])
def test_ball_search_equals_a_plain_search(spread, k):
    x = clumps(2000, 6, spread)
    points, own = x[:k], RNG.integers(0, k, len(x))
    for _ in range(8):
        own, distance = vector_codes.nearest(x, own, points)
        wanted, least, _ = plain_means(x, points, 0)
        assert own.tolist() == wanted.tolist() and distance.tolist() == least.tolist()
        points = plain_means(x, points, 1)[2]


def test_clusters_equal_a_plain_search(spark):
    x, k = clumps(700, 6, 40), 8
    rows = [(i, v.tolist(), "other") for i, v in enumerate(x)] + [(9000, None, "x")]
    found = centroid_clusters.cluster(spark.createDataFrame(rows, "id long, vector array<long>, own string"), k, 3, seed=3).toPandas()
    start = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    own, distance, points = plain_means(x, x[start], 3)
    found = found.sort_values("id")
    assert found["cluster"].tolist() == own.tolist() and found["distance"].tolist() == distance.tolist()
    assert found["centroid"].map(list).tolist() == points[own].tolist()
    assert found["cluster_inertia"].tolist() == np.bincount(own, distance)[own].tolist()
    assert set(found["inertia"]) == {distance.sum()}


def test_few_or_no_vectors_make_fewer_clusters(spark):
    rows = spark.createDataFrame([(1, [5, 5]), (None, [1, 1]), (2, None)], "id long, vector array<long>")
    assert centroid_clusters.cluster(rows, 8, 1).select("id", "cluster", "distance").collect() == [(1, 0, 8), (None, 0, 8)]
    assert centroid_clusters.cluster(rows.filter("false"), 8, 1).count() == 0


def test_codes_equal_a_plain_search(spark):
    size = 7
    x = clumps(600, size, 40)
    rows = [(i, v.tolist(), i % 3, "other") for i, v in enumerate(x)] + [(-1, None, 0, "x"), (-2, [1, 2], 0, "x")]
    table = spark.createDataFrame(rows, "id long, vector array<long>, label int, error string")
    found, books = vector_codes.compress(table, parts=4, entries=16, rounds=2)
    found = found.toPandas().sort_values("id")
    x = np.hstack([x, np.zeros((len(x), -size % 4), "i8")])
    wanted = [plain_means(part, part[:16], 2) for part in np.split(x, 4, axis=1)]
    assert np.array(found["codes"].tolist()).T.tolist() == [own.tolist() for own, _, _ in wanted]
    assert found["error"].tolist() == sum(distance for _, distance, _ in wanted).tolist()
    assert books.tolist() == [points.tolist() for _, _, points in wanted]
    assert found["label"].tolist() == [i % 3 for i in range(600)]


def test_codes_of_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [5, 5]), (None, [1, 1]), (2, None)], "id long, vector array<long>")
    found, books = vector_codes.compress(rows, parts=2, entries=16, rounds=1)
    assert sorted(map(tuple, found.select("error", "codes").collect())) == [(0, [0, 0]), (0, [1, 1])] and books.shape == (2, 2, 1)
    assert vector_codes.compress(rows.filter("false"))[0].count() == 0
