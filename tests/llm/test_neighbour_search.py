"""Neighbour search against a brute-force ranking."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from specmart.llm.neighbour_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 1500)] + 0.4 * rng.normal(size=(1500, 16))
    vectors[:30] = vectors[0]  # equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype("float32"))]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [])]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    exact = vectors.astype("float32").astype(float)
    hits = 0
    for query, part in found.groupby("query_id"):
        score = exact @ exact[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(1500), -score.round(12)))[:20]
        hits += len(set(best) & set(part.vec_id))
        assert len(part) == 20 and query not in set(part.vec_id)
    assert hits / 20 / found.query_id.nunique() >= 0.9 and found.query_id.nunique() == 75
    first = found[found.query_id == 0].sort_values("rank").vec_id
    equal = [v for v in first if v < 30]
    assert equal == list(range(1, len(equal) + 1)) and len(equal) > 10


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (20, None)], SCHEMA)
    rows = nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 0.5)]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0
