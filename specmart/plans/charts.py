"""Values behind the dashboards' charts: densities, point series and panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.operators import aggregate as agg
from specmart.operators import distribution as dist
from specmart.operators import ml
from specmart.plans.common import load_vehicles, with_vehicles
from specmart.plans.distributions import NICE_TARGETS
from specmart.plans.explore import sidebar_stage_one
from specmart.plans.models import cluster_profile_of
from specmart.schema import ACCELERATION, BATTERY, CHARGING, CLUSTER_FEATURES, EFFICIENCY, RANGE, SPEED, TORQUE
from specmart.session import materialize

SCATTER_CHARTS = {
    "range_speed": (RANGE, SPEED),
    "torque_acceleration": (TORQUE, ACCELERATION),
    "battery_range": (BATTERY, RANGE),
    "efficiency_ratio": (EFFICIENCY, "range_per_kwh"),
}
CELL_WIDTHS = {
    RANGE: 10.0, SPEED: 10.0, TORQUE: 50.0, ACCELERATION: 0.5, BATTERY: 5.0, EFFICIENCY: 10.0, "range_per_kwh": 0.5
}


def cell_start(column: str, width: float) -> Column:
    """The largest whole multiple of ``width`` that is not above the value, however large that is."""
    rest = F.col(column) % F.lit(width)
    # Adding zero makes -0.0 and 0.0 one cell.
    return F.col(column) - rest - F.when(rest < 0, F.lit(width)).otherwise(F.lit(0.0)) + F.lit(0.0)


def scatter_density_of(v: DataFrame, widths: dict[str, float] = CELL_WIDTHS) -> DataFrame:
    """Vehicles per two-dimensional cell of each scatter chart; one lacking an axis is not in the chart."""
    cells = [
        F.struct(
            F.lit(chart).alias("chart"), cell_start(x, widths[x]).alias("x_start"), cell_start(y, widths[y]).alias("y_start")
        )
        for chart, (x, y) in SCATTER_CHARTS.items()
    ]
    found = v.select(F.inline(F.array(*cells))).dropna()
    return found.groupBy("chart", "x_start", "y_start").agg(F.count(F.lit(1)).alias("n"))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scatter charts as counts, for catalogues too large to draw point by point."""
    return scatter_density_of(load_vehicles(spark, data_dir))


SCATTER_DENSITY_SQL = with_vehicles(
    " UNION ALL ".join(
        f"SELECT '{chart}' AS chart, floor({x} / {CELL_WIDTHS[x]}) * {CELL_WIDTHS[x]}::DOUBLE + 0.0 AS x_start, "
        f"floor({y} / {CELL_WIDTHS[y]}) * {CELL_WIDTHS[y]}::DOUBLE + 0.0 AS y_start, count(*) AS n "
        f"FROM vehicles WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY ALL"
        for chart, (x, y) in SCATTER_CHARTS.items()
    )
)


def point_series_3d(
    spark: SparkSession,
    data_dir: str,
    x: str = BATTERY,
    y: str = RANGE,
    z: str = SPEED,
    color: str = "segment_category",
    size: str = EFFICIENCY,
    hover: tuple[str, ...] = ("brand", "model"),
) -> DataFrame:
    """Per vehicle: three axes, colour, size and the columns shown on hover."""
    return load_vehicles(spark, data_dir).select(
        "row_id",
        F.col(x).alias("x"),
        F.col(y).alias("y"),
        F.col(z).alias("z"),
        F.col(color).cast("string").alias("color"),
        F.col(size).alias("size"),
        *[F.col(c).alias(f"hover_{c}") for c in hover],
    )


POINT_SERIES_3D_SQL = with_vehicles("""
SELECT row_id, battery_capacity_kWh AS x, range_km AS y, top_speed_kmh AS z, segment_category AS color,
       efficiency_wh_per_km AS size, brand AS hover_brand, model AS hover_model FROM vehicles
""")


def _panel(rows: DataFrame, dashboard: str, panel: str, series: Column, measures: list[str]) -> DataFrame:
    values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    return rows.select(
        F.lit(dashboard).alias("dashboard"), F.lit(panel).alias("panel"), series.cast("string").alias("series"),
        F.inline(F.array(*values)),
    )


def panel_values_of(v: DataFrame) -> DataFrame:
    """Shares, charging box plots and histogram, and cluster means, as long rows.

    The sidebar's panels cover what its first filter keeps, the others all vehicles.
    """
    v = materialize(v.select("row_id", "brand", "segment_category", CHARGING, *CLUSTER_FEATURES), "vehicles")
    chosen = materialize(sidebar_stage_one(v).select("brand", CHARGING), "chosen-vehicles")
    boxes = dist.box_stats(chosen, "brand", CHARGING, "hazen")
    bins = dist.nice_histogram(v, {CHARGING: NICE_TARGETS[CHARGING]})
    number = F.rint(F.col("bin_start") / (F.col("bin_end") - F.col("bin_start"))).cast("long")
    means = ["avg_range_km", "avg_top_speed_kmh", "avg_battery_kwh", "avg_efficiency_wh_per_km"]
    profile = cluster_profile_of(ml.kmeans_repeatable(v, CLUSTER_FEATURES, 4, 10)[0])
    profile = materialize(profile.select("cluster", *[F.col(m).alias(c) for m, c in zip(means, CLUSTER_FEATURES)]))
    radar = profile.withColumn("axis_max", profile.agg(F.max(F.greatest(*CLUSTER_FEATURES))).scalar())
    return (
        _panel(agg.category_share(chosen, ["brand"]), "sidebar", "brand_share", F.col("value"), ["pct"])
        .unionByName(
            _panel(
                boxes, "sidebar", "charging_by_brand", F.col("brand"),
                ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker"],
            )
        )
        .unionByName(
            _panel(agg.category_share(v, ["segment_category"]), "classic", "segment_share", F.col("value"), ["pct"])
        )
        .unionByName(_panel(bins, "classic", "charging_histogram", number, ["bin_start", "bin_end", "n"]))
        .unionByName(_panel(radar, "models", "cluster_radar", F.col("cluster"), [*CLUSTER_FEATURES, "axis_max"]))
    )


def dashboard_panel_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values that the dashboards draw as shares, box plots, histogram and radar."""
    return panel_values_of(load_vehicles(spark, data_dir))
