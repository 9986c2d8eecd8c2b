"""Nearest neighbours of other groups against all pairs, on points made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from specmart.operators import neighbours
from specmart.operators.neighbours import nearest_of_other_groups

AXES = ["a", "b", "c"]


def all_pairs(items, k):
    z = items[AXES].to_numpy()
    rows = []
    for i, (own, group) in enumerate(zip(items.id, items.group)):
        distance = np.sqrt(((z - z[i]) ** 2).sum(axis=1)).round(6)
        others = [(d, int(n)) for d, n, g in zip(distance, items.id, items.group) if g != group]
        rows += [(int(own), rank, n, d) for rank, (d, n) in enumerate(sorted(others)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_points", [neighbours.BLOCK_POINTS, 60])
def test_equals_all_pairs(spark, monkeypatch, block_points):
    monkeypatch.setattr(neighbours, "BLOCK_POINTS", block_points)
    draw = np.random.default_rng(4)
    z = draw.normal(size=(900, 3)).round(1)
    z[:300] = z[0]  # a third of all items at one place
    z[300:600] *= 0.01  # and a region that one group fills
    z[899] *= 1000
    group = draw.choice(["x", "y", "z", "w"], size=900)
    group[300:600] = "x"
    items = pd.DataFrame(z, columns=AXES).assign(group=group, id=draw.permutation(900))
    got = sorted(tuple(r) for r in nearest_of_other_groups(spark.createDataFrame(items), AXES, 4).collect())
    want = all_pairs(items, 4)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in got], [r[3] for r in want], atol=1.5e-6)


def test_fewer_others_than_asked_for(spark):
    rows = [(1, "x", 0.0, 0.0, 0.0), (2, "x", -0.0, 0.0, 0.0), (3, "y", 0.0, 3.0, 4.0)]
    items = spark.createDataFrame(rows, "id long, group string, a double, b double, c double")
    got = sorted(tuple(r) for r in nearest_of_other_groups(items, AXES, 5).collect())
    assert got == [(1, 1, 3, 5.0), (2, 1, 3, 5.0), (3, 1, 1, 5.0), (3, 2, 2, 5.0)]
    assert nearest_of_other_groups(items.limit(0), AXES, 5).collect() == []
