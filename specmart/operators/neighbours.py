"""Exact nearest neighbours in a few dimensions, from other groups only.

Space is cut into blocks of about equally many points.  Every point is first looked up in
its own block, which bounds how far its nearest neighbours can be; it then visits only the
blocks that lie within that distance.  Inside a block, leaves of a few hundred points are
visited outward, nearest first, until none can hold anything closer.  Points of one group
at one place have the same neighbours and are looked up once, and of many items at one
place only as many are kept as can ever be an answer, so repeated figures cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specmart.operators.blocks import block_of, cut_space, depth_for, leaves_of
from specmart.session import materialize

# Points that a block aims at.
BLOCK_POINTS = 20_000
# Points that place the cuts.  They only shape the blocks; every point is searched.
CUT_SAMPLE = 100_000
# Distances count to this many decimals, so equal ones are ties.
DIGITS = 6
SLACK = 2 * 10.0**-DIGITS

FOUND = "query long, radius double, ids array<long>, distances array<double>"


def _gap(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance from points to the nearest place of a box."""
    return np.sqrt((np.maximum(np.maximum(low - points, points - high), 0) ** 2).sum(axis=-1))


def search_block(
    points: np.ndarray, groups: np.ndarray, ids: np.ndarray,
    queries: np.ndarray, query_groups: np.ndarray, radius: np.ndarray, k: int,
) -> tuple[np.ndarray, pd.DataFrame]:
    """The ``k`` nearest points of other groups within each query's radius.

    Returns the distance that bounds each query's neighbours from now on, and the
    neighbours as ``query, distance, id`` rows, nearest first, ties by id.
    """
    found, radius = [], radius.copy()
    leaves = leaves_of(points) if len(points) else []
    low = np.array([points[rows].min(axis=0) for rows in leaves])
    high = np.array([points[rows].max(axis=0) for rows in leaves])
    for mine in leaves_of(queries) if leaves else []:
        nearest = np.repeat(radius[mine][:, None], k, axis=1)
        own_low, own_high = queries[mine].min(axis=0), queries[mine].max(axis=0)
        apart = np.sqrt((np.maximum(np.maximum(low - own_high, own_low - high), 0) ** 2).sum(axis=1))
        middle = ((low + high - own_low - own_high) ** 2).sum(axis=1)
        for leaf in np.lexsort((middle, apart)):
            reach = nearest.max(axis=1) + SLACK
            if apart[leaf] > reach.max():
                break
            near = np.flatnonzero(_gap(queries[mine], low[leaf], high[leaf]) <= reach)
            if not len(near):
                continue
            rows = leaves[leaf]
            distance = np.sqrt(((queries[mine[near]][:, None, :] - points[rows][None, :, :]) ** 2).sum(axis=2))
            distance = np.where(query_groups[mine[near]][:, None] == groups[rows][None, :], np.inf, distance)
            nearest[near] = np.partition(np.hstack([nearest[near], distance]), k - 1, axis=1)[:, :k]
            q, p = np.nonzero(distance <= nearest[near].max(axis=1)[:, None] + SLACK)
            found.append((mine[near[q]], distance[q, p].round(DIGITS), ids[rows[p]]))
        radius[mine] = nearest.max(axis=1)
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, int), np.empty(0), np.empty(0, int)]
    rows = pd.DataFrame(dict(zip(("query", "distance", "id"), columns)))
    rows = rows[np.isfinite(rows.distance)].sort_values(["query", "distance", "id"])
    return radius, rows[rows.groupby("query").cumcount() < k]


def _searcher(axes: list[str], k: int):
    """A function of a block's points and of the queries that reach it."""

    def run(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        codes = pd.factorize(pd.concat([points["group"], queries["group"]], ignore_index=True))[0]
        sizes = points["ids"].map(len).to_numpy(dtype=int)
        held = np.repeat(np.arange(len(points)), sizes)
        ids = np.concatenate([np.empty(0, dtype=np.int64), *points["ids"]]).astype(np.int64)
        radius, rows = search_block(
            points[axes].to_numpy(dtype=float)[held], codes[: len(points)][held], ids,
            queries[axes].to_numpy(dtype=float), codes[len(points) :], queries["radius"].to_numpy(dtype=float), k,
        )
        ends = np.bincount(rows["query"], minlength=len(queries)).cumsum()[:-1]
        found = {"query": queries["query"].to_numpy(), "radius": radius}
        for name, column in (("ids", "id"), ("distances", "distance")):
            found[name] = pd.Series(np.split(rows[column].to_numpy(), ends)[: len(queries)], dtype=object)
        return pd.DataFrame(found)

    return run


def _points(items: DataFrame, axes: list[str], k: int) -> DataFrame:
    """One row per place and group: its smallest id, and the ids that can be an answer.

    At one place, a group's ``k`` smallest ids suffice, and over all groups the ``2 * k``
    smallest of these: without the asking group's own, ``k`` or more are left.
    """
    in_group = F.row_number().over(Window.partitionBy(*axes, "group").orderBy("id"))
    at_place = F.row_number().over(Window.partitionBy(*axes).orderBy("id"))
    kept = items.withColumn("_n", in_group).where(F.col("_n") <= k).withColumn("_m", at_place)
    kept = kept.where((F.col("_n") == 1) | (F.col("_m") <= 2 * k))
    answers = F.collect_list(F.when(F.col("_m") <= 2 * k, F.col("id")))
    return kept.groupBy(*axes, "group").agg(F.min("id").alias("query"), answers.alias("ids"))


def nearest_of_other_groups(items: DataFrame, axes: list[str], k: int) -> DataFrame:
    """``id, rank, near_id, distance``: the ``k`` nearest items that have another group.

    ``items`` has a distinct ``id``, a ``group`` and finite doubles in ``axes``.  Distances
    are Euclidean, to six decimals; equal ones rank by id.  Fewer rows than ``k`` come back
    for an item when other groups hold fewer.
    """
    # Adding zero makes -0.0 and 0.0 one place.
    items = materialize(items.select("id", "group", *[(F.col(a) + 0.0).alias(a) for a in axes]), "items")
    points = materialize(_points(items, axes, k), "points")
    n = points.count()
    depth = depth_for(n, BLOCK_POINTS)
    sample = points.select(*axes).sample(min(1.0, CUT_SAMPLE / max(n, 1)), seed=1).toPandas().to_numpy(dtype=float)
    cuts = cut_space(sample.reshape(-1, len(axes)), depth)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(block=block_of(batch[axes].to_numpy(dtype=float), cuts))

    blocked = ", ".join(f"`{a}` double" for a in axes)
    group_type = dict(items.dtypes)["group"]
    points = materialize(
        points.mapInPandas(place, f"{blocked}, group {group_type}, query long, ids array<long>, block long"), "blocks"
    )
    search = _searcher(axes, k)
    asked = points.select("block", "query", "group", *axes, F.lit(float("inf")).alias("radius"))
    own = materialize(
        points.groupBy("block").cogroup(asked.groupBy("block")).applyInPandas(search, FOUND), "own-block"
    )
    found = own
    if depth:
        # One row for each of a bounded number of blocks: its bounds, and how many answers it has for any group.
        per_group = points.where(F.size("ids") > 0).groupBy("block", "group").agg(
            F.sum(F.size("ids")).alias("n"), *[f(a).alias(f"{s}{i}") for i, a in enumerate(axes) for s, f in (("low", F.min), ("high", F.max))]
        )
        bounds = per_group.groupBy("block").agg(
            (F.sum("n") - F.max("n")).alias("spare"),
            *[f(f"{s}{i}").alias(f"{s}{i}") for i in range(len(axes)) for s, f in (("low", F.min), ("high", F.max))],
        ).toPandas()
        low, high = (bounds[[f"{s}{i}" for i in range(len(axes))]].to_numpy(dtype=float) for s in ("low", "high"))
        blocks, full = bounds.block.to_numpy(), (bounds.spare >= k).to_numpy()

        def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Queries once per further block that may hold something closer."""
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    part = batch.iloc[at : at + 1000]
                    z = part[axes].to_numpy(dtype=float)[:, None, :]
                    farthest = np.sqrt((np.maximum(abs(z - low), abs(z - high)) ** 2).sum(axis=2))
                    surest = np.where(full, farthest, np.inf).min(axis=1)
                    radius = np.minimum(part.radius.to_numpy(), surest)
                    q, b = np.nonzero(_gap(z, low, high) <= radius[:, None] + SLACK)
                    rows = part.iloc[q].assign(radius=radius[q], target=blocks[b])
                    yield rows[rows.target != rows.block].drop(columns="block").rename(columns={"target": "block"})

        asked = points.select("query", "group", *axes, "block").join(own.select("query", "radius"), "query")
        further = asked.select("block", "query", "group", *axes, "radius").mapInPandas(
            reach, f"query long, group {group_type}, {blocked}, radius double, block long"
        )
        found = own.unionByName(
            points.groupBy("block").cogroup(further.groupBy("block")).applyInPandas(search, FOUND)
        )
    near = found.select("query", F.inline(F.arrays_zip(F.col("distances").alias("distance"), F.col("ids").alias("near_id"))))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "near_id"))
    best = near.withColumn("rank", rank).where(F.col("rank") <= k)
    return (
        items.join(points.select(*axes, "group", "query"), [*axes, "group"])
        .select("id", "query")
        .join(best, "query")
        .select("id", "rank", "near_id", "distance")
    )
