"""Export and catalogue-maintenance jobs.

Writing jobs take their output folder from the caller; the ``(spark,
data_dir)`` entry points write under a fresh folder of the session's
``spark.checkpoint.dir`` and return the rows they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.operators import catalogue as cat
from specmart.operators import distribution as dist
from specmart.operators import ml
from specmart.plans.common import load_vehicles, with_vehicles
from specmart.plans.explore import faceted_matches
from specmart.schema import CLUSTER_FEATURES, SUMMARY_COLUMNS, WHITESPACE_CLASS
from specmart.session import materialize, run_folder
from specmart.sources.sinks import export_summary, write_csv


def export_enriched_to(vehicles: DataFrame, path: str) -> DataFrame:
    """Write every vehicle with original and cleaned columns (no row id)."""
    rows = vehicles.drop("row_id")
    write_csv(rows, path)
    return rows


def export_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched vehicles table as headed CSV; returns the rows written."""
    return export_enriched_to(load_vehicles(spark, data_dir), run_folder(spark, "export_enriched"))


EXPORT_ENRICHED_SQL = with_vehicles("SELECT * EXCLUDE (row_id) FROM vehicles")


def export_filtered_to(
    vehicles: DataFrame,
    path: str,
    brands: list[str] | None = None,
    segments: list[str] | None = None,
    body_types: list[str] | None = None,
    range_bounds: tuple[float, float] | None = None,
    speed_bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Write the explorer's matches with all columns; nothing for no match."""
    matches = faceted_matches(vehicles, brands, segments, body_types, range_bounds, speed_bounds)
    if not matches.isEmpty():
        write_csv(matches, path)
    return matches


def export_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all explorer matches (no facets, default bounds) as headed CSV."""
    return export_filtered_to(load_vehicles(spark, data_dir), run_folder(spark, "export_filtered"))


EXPORT_FILTERED_SQL = with_vehicles(
    "SELECT * FROM vehicles WHERE range_km IS NOT NULL AND top_speed_kmh IS NOT NULL"
)

SUMMARY_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def summary_table(vehicles: DataFrame, cols: list[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Eight statistics (rows) of each value column (columns)."""
    d = dist.describe(vehicles, cols)
    stats = {"count": "n", "mean": "mean", "std": "std", "min": "min", "25%": "q25", "50%": "q50", "75%": "q75", "max": "max"}
    long = d.select(
        "column_name",
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(c).cast("double").alias("value")) for s, c in stats.items()])
        ),
    )
    wide = long.groupBy("statistic").pivot("column_name", cols).agg(F.first("value"))
    order = F.array_position(F.array(*[F.lit(s) for s in SUMMARY_STATISTICS]), F.col("statistic"))
    return wide.orderBy(order).select("statistic", *cols)


def notebook_analysis_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch analysis: clean, write the enriched table and a one-file summary."""
    root = run_folder(spark, "notebook_analysis")
    # The feed is cleaned once for both outputs, and the summary is worked out once.
    v = materialize(load_vehicles(spark, data_dir), "vehicles")
    export_enriched_to(v, f"{root}/enriched")
    summary = materialize(summary_table(v).coalesce(1), "summary")
    export_summary(summary, f"{root}/summary")
    return summary


NOTEBOOK_ANALYSIS_EXPORT_SQL = with_vehicles(
    " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS statistic, "
        + ", ".join(f"CAST({fn.format(c=chr(34) + c + chr(34))} AS DOUBLE) AS \"{c}\"" for c in SUMMARY_COLUMNS)
        + " FROM vehicles"
        for name, fn in [
            ("count", "count({c})"),
            ("mean", "avg({c})"),
            ("std", "stddev_samp({c})"),
            ("min", "min({c})"),
            ("25%", "quantile_cont({c}, 0.25)"),
            ("50%", "quantile_cont({c}, 0.5)"),
            ("75%", "quantile_cont({c}, 0.75)"),
            ("max", "max({c})"),
        ]
    )
    + ")"
)


def catalogue_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a fresh catalogue table: latest capture per brand and model."""
    root = run_folder(spark, "catalogue")
    current = cat.merge_into_catalogue(spark, root, load_vehicles(spark, data_dir))
    return current


CATALOGUE_UPSERT_LATEST_SQL = with_vehicles(
    """, kk AS (SELECT lower(regexp_replace(brand, '^{ws}+|{ws}+$', '', 'g')) AS brand_key,
              lower(regexp_replace(model, '^{ws}+|{ws}+$', '', 'g')) AS model_key, *
       FROM vehicles WHERE brand IS NOT NULL AND model IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY brand_key, model_key ORDER BY scraped_at DESC, row_id DESC) AS rn,
             count(*) OVER (PARTITION BY brand_key, model_key) AS n_captures FROM kk)
SELECT brand_key, model_key, n_captures, * EXCLUDE (brand_key, model_key, n_captures, rn) FROM r WHERE rn = 1
""".replace("{ws}", WHITESPACE_CLASS)
)


def kmeans_score_latest(spark: SparkSession, data_dir: str, segmentation: str | None = None) -> DataFrame:
    """Assign each current catalogue sheet to a stored segmentation.

    ``segmentation`` is the path of a stored one, which is used as it is.  Without it,
    the repeatable segmentation of all vehicles is fitted and stored first.
    """
    v = load_vehicles(spark, data_dir)
    if segmentation is None:
        segmentation = f"{run_folder(spark, 'segmentation')}/model"
        ml.save_segmentation(spark, ml.kmeans_repeatable(v, CLUSTER_FEATURES, 4, 10)[1], segmentation)
    winners = cat.merge_into_catalogue(spark, run_folder(spark, "catalogue"), v)
    scored = ml.assign(winners, ml.load_segmentation(spark, segmentation), keep=["brand_key", "model_key", "row_id"])
    return scored.select("brand_key", "model_key", "row_id", "cluster")
