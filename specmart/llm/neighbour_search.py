"""Approximate nearest neighbours through learned partitions.

The neighbour graph of a bounded sample is cut into parts of equal size that keep
neighbours together.  A small classifier learns which part a vector belongs to.
It puts every stored vector in its likeliest part and sends every query to its
several likeliest parts, where all members are ranked by their exact inner product.

Parts are searched in blocks of bounded size, so a part that holds a third of all
rows is spread over many tasks.

Defined results: null or zero vectors, vectors with null or non-finite components
and vectors of another dimension than the sample's take no part; equal scores go to
the smaller ``vec_id``; an empty table has no result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specmart.session import materialize
from specmart.sources.feed import read_table

NEIGHBOURS = 20
# Rows that partitions and classifier are learned from; every row is indexed.
SAMPLE_ROWS = 6_000
PARTS = 16
GRAPH_NEIGHBOURS = 10
# Share of the sample's true neighbours that the visited parts have to hold.
SAMPLE_RECALL = 0.97
BLOCK_ROWS = 4_096
BLOCK_QUERIES = 1_024


@dataclass
class PartModel:
    """Softmax classifier with one hidden layer, and how many parts a query visits."""

    hidden: np.ndarray
    output: np.ndarray
    visits: int

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-_forward(vectors, self.hidden, self.output)[1], axis=1, kind="stable")


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _forward(x: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.maximum(_with_one(x) @ hidden, 0)
    return inner, _with_one(inner) @ output


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """Cut the neighbour graph into equal parts that few edges cross.

    Halving along principal directions gives a balanced start; then vertices move
    to the part that holds most of their neighbours while it has room.
    """
    n = len(vectors)
    label = np.zeros(n, dtype=np.int64)
    for part in range(1, parts):
        largest = np.bincount(label, minlength=parts).argmax()
        members = np.nonzero(label == largest)[0]
        centred = vectors[members] - vectors[members].mean(axis=0)
        direction = np.linalg.svd(centred[:2000], full_matrices=False)[2][0]
        label[members[np.argsort(centred @ direction)[len(members) // 2 :]]] = part
    sizes = np.bincount(label, minlength=parts)
    most = int(1.15 * n / parts) + 1
    # Edges count in both directions.
    edges = [[] for _ in range(n)]
    for a, row in enumerate(near):
        for b in row:
            edges[a].append(b)
            edges[b].append(a)
    for _ in range(12):
        moved = 0
        for v in range(n):
            votes = np.bincount(label[edges[v]], minlength=parts).astype(float)
            votes[(sizes >= most) & (np.arange(parts) != label[v])] = -1
            best = votes.argmax()
            if votes[best] > votes[label[v]]:
                sizes[label[v]] -= 1
                sizes[best] += 1
                label[v] = best
                moved += 1
        if moved < n / 200:
            break
    return label


def _fit_classifier(x: np.ndarray, label: np.ndarray, parts: int, width: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Adam on the cross entropy, in mini batches from a fixed seed."""
    rng = np.random.default_rng(7)
    weights = [
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1] + 1, width)),
        rng.normal(0, np.sqrt(1 / width), (width + 1, parts)),
    ]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    target = np.eye(parts)[label]
    for step in range(1, 1501):
        rows = rng.integers(0, len(x), min(256, len(x)))
        inner, logits = _forward(x[rows], *weights)
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
        back = (error @ weights[1][:-1].T) * (inner > 0)
        for i, g in enumerate((_with_one(x[rows]).T @ back, _with_one(inner).T @ error)):
            g = g + 1e-5 * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            scale = np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8
            weights[i] = weights[i] - 0.003 * first[i] / (1 - 0.9**step) / scale
    return weights[0], weights[1]


def learn_parts(sample: np.ndarray, parts: int = PARTS) -> PartModel:
    """Parts and classifier from distinct sample vectors.

    A query visits as many parts as hold ``SAMPLE_RECALL`` of the true neighbours of
    sample vectors that the classifier did not learn from.
    """
    sample = np.unique(sample, axis=0)
    sample = sample[np.random.default_rng(5).permutation(len(sample))]
    parts = max(1, min(parts, len(sample) // 50))
    dimension = sample.shape[1]
    if parts == 1:
        return PartModel(np.zeros((dimension + 1, 1)), np.zeros((2, 1)), 1)
    held = len(sample) // 5
    learn, ask = sample[held:], sample[:held]
    likeness = learn @ learn.T
    np.fill_diagonal(likeness, -np.inf)
    near = np.argpartition(-likeness, GRAPH_NEIGHBOURS, axis=1)[:, :GRAPH_NEIGHBOURS]
    hidden, output = _fit_classifier(learn, balanced_parts(learn, near, parts), parts)
    model = PartModel(hidden, output, parts)
    home = model.ranked_parts(learn)[:, 0]
    true = np.argpartition(-(ask @ learn.T), NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
    rank_of_part = np.argsort(model.ranked_parts(ask), axis=1)
    needed = np.take_along_axis(rank_of_part, home[true], axis=1)
    share = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    model.visits = int(np.searchsorted(share, SAMPLE_RECALL)) + 1
    return model


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that can take part, components as doubles."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", values.alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def inner_products(queries: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """All inner products, each summed in component order.

    Equal vectors thus get equal scores wherever they are stored, which ties need.
    """
    total = np.zeros((len(queries), len(stored)))
    for d in range(queries.shape[1]):
        total += queries[:, d, None] * stored[None, :, d]
    return total


def _best_in_block(queries: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(stored):
        stored = stored.sort_values("vec_id")
        ids, matrix = stored.vec_id.to_numpy(), np.stack(stored.embedding)
        for at in range(0, len(queries), 128):
            part = queries.iloc[at : at + 128]
            score = inner_products(np.stack(part.embedding), matrix)
            score[part.vec_id.to_numpy()[:, None] == ids[None, :]] = -np.inf
            # A stable sort keeps the smaller id first among equal scores.
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            found.append(
                pd.DataFrame(
                    {
                        "query_id": np.repeat(part.vec_id.to_numpy(), best.shape[1]),
                        "vec_id": ids[best].ravel(),
                        "score": np.take_along_axis(score, best, axis=1).ravel(),
                    }
                )
            )
    out = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return out[out.score > -np.inf]


def nearest_neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS, parts: int = PARTS) -> DataFrame:
    """The ``k`` stored vectors of largest inner product for each query row.

    ``is_query`` is a condition on ``vec_id``; a query never finds its own row.
    """
    usable = usable_vectors(vectors)
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension = sample.embedding.str.len().mode()[0]
    usable = usable.where(F.size("embedding") == int(dimension))
    model = learn_parts(np.stack(sample.embedding[sample.embedding.str.len() == dimension]), parts)

    def route(batches):
        for batch in batches:
            ranked = model.ranked_parts(np.stack(batch.embedding)) if len(batch) else []
            yield batch.assign(parts=[row[: model.visits].astype("int32") for row in ranked])

    routed = materialize(
        usable.mapInPandas(route, "vec_id long, embedding array<double>, parts array<int>"), "routed-vectors"
    )
    stored = routed.select("vec_id", "embedding", F.col("parts")[0].alias("part"))
    asked = routed.where(is_query).select("vec_id", "embedding", F.explode("parts").alias("part"))
    # Blocks per part: one row per part reaches the driver.
    def blocks(rows: DataFrame, size: int):
        counts = {r.part: -(-r.n // size) for r in rows.groupBy("part").agg(F.count("*").alias("n")).collect()}
        pairs = [F.lit(x) for part in range(parts) for x in (part, counts.get(part, 1))]
        return F.create_map(*pairs)[F.col("part")]

    stored_blocks, query_blocks = blocks(stored, BLOCK_ROWS), blocks(asked, BLOCK_QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    stored = stored.withColumn("block", own(stored_blocks)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", own(query_blocks)).withColumn("block", every(stored_blocks))
    keys = ["part", "block", "query_block"]
    found = (
        asked.groupBy(*keys)
        .cogroup(stored.groupBy(*keys))
        .applyInPandas(lambda q, s: _best_in_block(q, s, k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
