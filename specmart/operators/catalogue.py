"""The current catalogue: one sheet per brand and model, latest capture wins.

The merge is a pure function of (existing table, new sheets): winners are
picked with ``max_by`` over ``(scraped_at, row_id)``, which is associative,
commutative and idempotent, so applying the feed in any order or applying a
part twice yields the same table.  Capture counts come from a table of
distinct ``(key, row_id)`` captures, which makes them idempotent as well.
Both aggregations combine map-side, so a brand with a huge share of sheets
is reduced on every executor before the shuffle.

The table lies in buckets by key.  A merge writes new versions of those buckets only that
get new captures, and commits them together by appending to a small ``_versions`` table;
readers only see committed versions, so a failed or repeated write never exposes a
partial table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.functions.text import fold_case, strip_space
from specmart.session import raise_unless_missing

KEYS = ["brand_key", "model_key"]
# Buckets of a new catalogue; an existing one keeps its own number.
BUCKETS = 64
# Tasks that write one bucket's captures, since one model may have very many.
CAPTURE_TASKS = 4


def with_keys(vehicles: DataFrame) -> DataFrame:
    """Adds the catalogue key (trimmed, lower-cased brand and model)."""
    return vehicles.withColumns(
        {"brand_key": fold_case(strip_space("brand")), "model_key": fold_case(strip_space("model"))}
    ).where(F.col("brand").isNotNull() & F.col("model").isNotNull())


def latest_per_key(keyed: DataFrame, value_cols: list[str]) -> DataFrame:
    """The winning sheet per key: greatest ``scraped_at``, then greatest ``row_id``."""
    payload = F.struct(*[F.col(c) for c in value_cols])
    order = F.struct(F.col("scraped_at"), F.col("row_id"))
    return keyed.groupBy(*KEYS).agg(F.max_by(payload, order).alias("_w")).select(
        *KEYS, *[F.col(f"_w.{c}").alias(c) for c in value_cols]
    )


def merge_latest(
    current: DataFrame | None, captures: DataFrame | None, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """New ``(current, captures)`` after merging prepared sheets ``updates``.

    ``current`` holds winners with their keys (``n_captures`` is ignored and
    recomputed); ``captures`` holds distinct ``(brand_key, model_key,
    row_id)``.
    """
    keyed = with_keys(updates)
    value_cols = list(updates.columns)
    new_caps = keyed.select(*KEYS, "row_id")
    if captures is not None:
        new_caps = new_caps.unionByName(captures.select(*KEYS, "row_id"))
    all_caps = new_caps.dropDuplicates([*KEYS, "row_id"])
    rows = keyed.select(*KEYS, *value_cols)
    if current is not None:
        rows = rows.unionByName(current.select(*KEYS, *value_cols))
    winners = latest_per_key(rows, value_cols)
    counts = all_caps.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_captures"))
    merged = winners.join(counts, KEYS).select(*KEYS, "n_captures", *value_cols)
    return merged, all_caps


def _committed(spark: SparkSession, root: str) -> tuple[dict[int, int], int, int] | None:
    """The latest version of each bucket, the number of buckets and the last version."""
    try:
        rows = (
            spark.read.parquet(f"{root}/_versions")
            .groupBy("bucket", "buckets")
            .agg(F.max("version").alias("version"))
            .collect()
        )
    except AnalysisException as error:
        raise_unless_missing(error)
        return None
    if not rows:
        return None
    return {r.bucket: r.version for r in rows}, rows[0].buckets, max(r.version for r in rows)


def _read_buckets(spark: SparkSession, root: str, versions: dict[int, int]) -> tuple[DataFrame, DataFrame]:
    current, captures = (
        spark.read.parquet(*(f"{root}/v{v}/{table}/bucket={b}" for b, v in sorted(versions.items())))
        for table in ("current", "captures")
    )
    return current, captures


def read_catalogue(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame] | None:
    """The latest committed ``(current, captures)`` tables, or None."""
    committed = _committed(spark, root)
    return None if committed is None else _read_buckets(spark, root, committed[0])


def merge_into_catalogue(spark: SparkSession, root: str, updates: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge prepared sheets into the catalogue stored at ``root``.

    Rewrites only buckets with captures that the catalogue does not know yet, so merging
    the same sheets again writes nothing.  Returns the new current table.
    """
    versions, buckets, last = _committed(spark, root) or ({}, buckets, -1)
    bucket = F.pmod(F.xxhash64(*KEYS), F.lit(buckets)).cast("int")
    new = with_keys(updates)
    if versions:
        new = new.join(_read_buckets(spark, root, versions)[1], [*KEYS, "row_id"], "left_anti")
    touched = [r.bucket for r in new.select(bucket.alias("bucket")).distinct().collect()]
    if touched:
        known = {b: versions[b] for b in touched if b in versions}
        current, captures = _read_buckets(spark, root, known) if known else (None, None)
        merged, caps = merge_latest(current, captures, new.select(*updates.columns))
        path = f"{root}/v{last + 1}"
        caps = caps.withColumn("bucket", bucket).repartition("bucket", F.pmod("row_id", F.lit(CAPTURE_TASKS)))
        caps.write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/captures")
        merged = merged.withColumn("bucket", bucket).repartition("bucket")
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/current")
        rows = [(last + 1, b, buckets) for b in touched]
        commit = spark.createDataFrame(rows, "version int, bucket int, buckets int").coalesce(1)
        commit.write.mode("append").parquet(f"{root}/_versions")
    stored = read_catalogue(spark, root)
    return stored[0] if stored else merge_latest(None, None, updates)[0]
