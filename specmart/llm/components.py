"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specmart.session import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the smallest of ``a`` and all its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (smallest node reachable) for all nodes of ``a, b`` links.

    Alternates large-star and small-star steps: every node hands the smallest
    neighbour it knows to its larger, then to its smaller neighbours, until each
    component is a star around its smallest node.  A step only groups and joins, so
    no component is ever gathered in one place.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _smallest_neighbour(large.distinct())
        links = materialize(
            small.select("a", F.col("least").alias("b"))
            .unionByName(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "component-links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
