"""Sorting, top-k and record rows.

Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition (no full sort).  A full
ranking with gap-free positions is a range-partitioned sort plus per
partition offsets, so no step funnels all rows through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specmart.operators.aggregate import arg_max_struct, arg_min_struct
from specmart.session import checkpoint_root, materialize


def order_desc(by: str, tie: str = "row_id") -> list[Column]:
    return [F.desc_nulls_last(by), F.asc(tie)]


def order_asc(by: str, tie: str = "row_id") -> list[Column]:
    return [F.asc_nulls_last(by), F.asc(tie)]


def top_k(
    df: DataFrame,
    by: str,
    k: int,
    cols: list[str],
    ascending: bool = False,
    tie: str = "row_id",
) -> DataFrame:
    """The first ``k`` rows by ``by`` (ties by ``tie``) with a 1-based ``rank``.

    Rows with a null sort value come after all values and fill the ranks
    when fewer than ``k`` values exist.
    """
    order = order_asc(by, tie) if ascending else order_desc(by, tie)
    needed = list(dict.fromkeys([*cols, by, tie]))
    top = df.select(*needed).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def head_rows(df: DataFrame, n: int, cols: list[str], id_col: str = "row_id") -> DataFrame:
    """The ``n`` rows with the smallest id, i.e. the first rows of the feed."""
    return df.select(*cols).orderBy(F.asc(id_col)).limit(n)


def extreme_rows(
    df: DataFrame,
    specs: list[tuple[str, str, str]],
    payload: list[str],
    id_col: str = "row_id",
) -> DataFrame:
    """The first row holding each record: ``(record, id, payload..., value)``.

    ``specs`` holds ``(record_name, 'max' | 'min', column)``.  One
    aggregation pass finds each record's value and its holder's ``payload``
    (null values never hold a record; among equal values the smallest id
    wins).  A column without values yields the record with a null holder.
    """
    others = [c for c in payload if c != id_col]
    records = [
        F.struct(
            F.lit(name).alias("record"),
            (arg_max_struct if kind == "max" else arg_min_struct)(col, [id_col, *others], id_col).alias("_holder"),
            (F.max if kind == "max" else F.min)(col).cast("double").alias("value"),
        )
        for name, kind, col in specs
    ]
    held = df.agg(F.array(*records).alias("_records")).select(F.inline("_records"))
    return held.select("record", *[F.col("_holder")[c].alias(c) for c in (id_col, *others)], "value")


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds a gap-free 1-based position in ``order`` to every row.

    The rows are range-partitioned and sorted by Spark; each partition's row
    count gives its offset (a table with one row per partition), and a row's
    position is its partition's offset plus its index inside the partition.
    The sorted rows are checkpointed so the partition layout is fixed for
    both passes.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # One row per partition: small by construction, so it is broadcast.
    placed = sorted_rows.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return placed.withColumn(name, F.col("_off") + local + 1).drop("_pid", "_mid", "_off")


def with_neighbours(df: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``before`` and ``after``: the rows next to each row, as structs, in ascending ``order``.

    Neighbours are found inside range partitions.  Where two partitions meet, they come
    from a table of each partition's first and last row, so no task sees all rows and a
    key holding many of them is split.  The first row has no ``before``, the last no ``after``.
    """
    row, place = F.struct(*df.columns), F.struct(*order)
    parts = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ordered")
    ends = parts.groupBy("_part").agg(F.min_by(row, place).alias("_first"), F.max_by(row, place).alias("_last"))
    along = Window.orderBy("_part")
    ends = ends.select("_part", F.lag("_last").over(along).alias("_before"), F.lead("_first").over(along).alias("_after"))
    inside = Window.partitionBy("_part").orderBy(*order)
    near = parts.withColumns({"before": F.lag(row).over(inside), "after": F.lead(row).over(inside)})
    # One row per partition: small by construction, so it is broadcast.
    return near.join(F.broadcast(ends), "_part").select(
        *df.columns, F.coalesce("before", "_before").alias("before"), F.coalesce("after", "_after").alias("after")
    )


def sort_rows(df: DataFrame, by: str, descending: bool = True, tie: str = "row_id") -> DataFrame:
    """Full sort by one column (nulls last), ties by the earlier row."""
    return df.orderBy(*(order_desc(by, tie) if descending else order_asc(by, tie)))


def bottom_k(df: DataFrame, by: str, k: int, cols: list[str], tie: str = "row_id") -> DataFrame:
    """The ``k`` rows with the smallest values of ``by``, with a 1-based rank."""
    return top_k(df, by, k, cols, ascending=True, tie=tie)
