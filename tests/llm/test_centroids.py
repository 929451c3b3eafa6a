"""Clusters of vectors against a loop over whole numbers, on vectors that the tests make up."""

import hashlib
import random

import pytest
from hazelake.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"
ODD = [None, [], [1.0] * 3, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]


def by_hand(vectors, k, rounds):
    points = [(i, [int(x * 256 // 1) for x in v]) for i, v in vectors]
    points.sort(key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centres = [p for _, p in points[:k]]

    def place(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, point in points:
            groups.setdefault(place(point)[1], []).append(point)
        centres = [[sum(x) // len(x) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    return sorted((i, place(p)[1], place(p)[0], tuple(centres[place(p)[1]])) for i, p in points)


@pytest.mark.parametrize("n, k", [(200, 7), (3, 7), (1, 1)])
def test_clusters_equal_a_loop(spark, n, k):
    rng = random.Random(n)
    vectors = [(i, [rng.randint(-20, 20) / 8 for _ in range(4)]) for i in range(n)]
    vectors += [(0, vectors[0][1])] * 2 + [(n + i, [0.5] * 4) for i in range(n // 4)]
    rows = [(*v, "x", None) for v in vectors] + [(1000 + i, v, None, "y") for i, v in enumerate(ODD)]
    found = centroids.cluster(spark.createDataFrame(rows, SCHEMA), k=k, size=4).collect()
    expected = by_hand(vectors, k, 5)
    assert sorted((r["vec_id"], r["cluster"], r["distance"], tuple(r["centroid"])) for r in found) == expected
    assert {r["inertia"] for r in found} == {sum(e[2] for e in expected)}
    for row in found:
        assert row["cluster_inertia"] == sum(e[2] for e in expected if e[1] == row["cluster"])


def test_huge_components_and_missing_ids(spark):
    rows = [(None, [3e38, -3e38, 0.0, 1.0], "", ""), (None, [0.0] * 4, "", ""), (1, [1.0] * 4, "", "")]
    found = centroids.cluster(spark.createDataFrame(rows, SCHEMA), k=2, size=4).collect()
    assert len(found) == 3 and all(r["distance"] >= 0 for r in found)


def test_no_vectors(spark):
    assert centroids.cluster(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert centroids.cluster(spark.createDataFrame([(1, None, "", "")], SCHEMA)).isEmpty()
