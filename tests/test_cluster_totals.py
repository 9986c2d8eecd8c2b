"""Totals of clusters against a plain loop, on points made up for the test."""

from __future__ import annotations

import random

import pytest

from specmart.operators import ml


def test_cluster_totals_of_several_segmentations(spark):
    draw = random.Random(3)
    points = [(draw.choice([0.0, 1.0, draw.gauss(0, 2)]), draw.gauss(0, 1)) for _ in range(300)]
    # The first point is as near to either of the two centroids of 2; one of 3 is far from all.
    points[0] = (0.5, 0.0)
    centroids = {2: [[0.0, 0.0], [1.0, 0.0]], 3: [[-1.0, 0.0], [1.0, 1.0], [99.0, 99.0]]}
    want = {}
    for k, places in centroids.items():
        for x, y in points:
            distances = [(x - a) ** 2 + (y - b) ** 2 for a, b in places]
            total = want.setdefault((k, distances.index(min(distances))), [0, 0.0, 0.0, 0.0])
            for i, add in enumerate((1, min(distances), x, y)):
                total[i] += add
    z = spark.createDataFrame(points, "x double, y double").repartition(3)
    got = {(r[0], r[1]): list(r[2:]) for r in ml.cluster_totals(z, ["x", "y"], centroids).collect()}
    assert got.keys() == want.keys()
    for key, total in want.items():
        assert got[key] == pytest.approx(total)
    sizes = {(r.k, r.cluster): r["size"] for r in ml.cluster_summary(z, ["x", "y"], centroids).collect()}
    assert sizes == {(k, c): want.get((k, c), [0])[0] for k in centroids for c in range(k)}
