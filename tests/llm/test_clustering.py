from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from velotrack.llm import clustering
from velotrack.llm.clustering import cluster_vectors


def plain(rows, k, rounds):
    """The same clustering with ordinary integers, one vector at a time."""
    order = sorted(rows, key=lambda r: (r[0] is None, sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c
                     for i, c in enumerate(centroids)]
    assigned = [(i, *reversed(nearest(v))) for i, v in rows]
    inertia = Counter()
    for _, cluster, distance in assigned:
        inertia[cluster] += distance
    return Counter((i, c, d, inertia[c], sum(inertia.values()), tuple(centroids[c])) for i, c, d in assigned)


def found(df):
    return Counter((*row[:5], tuple(row[5])) for row in df.collect())


@pytest.mark.parametrize("width", [5, 8])
def test_equals_plain_clustering(spark, monkeypatch, width):
    monkeypatch.setattr(clustering, "CHUNK_ROWS", 37)
    monkeypatch.setattr(clustering, "TABLE_CELLS", 50)
    rng = np.random.default_rng(3)
    rows = [(i, [int(x) for x in rng.integers(-9, 10, width)]) for i in range(300)]
    rows += [rows[5]] * 90 + [(None, [3] * width), (1000, [2 ** 27 - 1] * width)]
    table = spark.createDataFrame([(*r, "x") for r in rows] + [(7777, None, None)],
                                  "id long, weights array<int>, cluster string").repartition(3)
    assert found(cluster_vectors(table, k=7, rounds=3)) == plain(rows, 7, 3)


def test_few_equal_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [4, 4]), (2, [4, 4]), (3, [0, -1])], "id long, weights array<int>")
    assert found(cluster_vectors(table)) == plain([(r[0], r[1]) for r in table.collect()], 16, 3)
    assert cluster_vectors(table.limit(0)).collect() == []


def test_components_whose_distances_would_overflow_are_an_error(spark):
    table = spark.createDataFrame([(1, [2 ** 27])], "id long, weights array<long>")
    with pytest.raises(Exception, match="not below"):
        cluster_vectors(table).collect()
