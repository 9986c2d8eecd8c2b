"""Model jobs: standardization, k-means segmentation, the linear range model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.operators import catalogue as cat
from specmart.operators import distribution as dist
from specmart.operators import ml
from specmart.operators.neighbours import nearest_of_other_groups
from specmart.plans.common import load_vehicles, with_vehicles
from specmart.plans.exports import CATALOGUE_UPSERT_LATEST_SQL
from specmart.schema import BATTERY, CLUSTER_FEATURES, EFFICIENCY, RANGE
from specmart.session import materialize
from specmart.sources.feed import read_range_requests

Z_COLUMNS = [ml.z_name(f) for f in CLUSTER_FEATURES]


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of range, speed, battery and efficiency over complete cases."""
    v = load_vehicles(spark, data_dir)
    return ml.standardize(v, ml.fit_scaler(v, CLUSTER_FEATURES))


def _z_sql() -> str:
    feats = CLUSTER_FEATURES
    stats = ", ".join(
        f"avg(\"{f}\") AS m{i}, CASE WHEN stddev_pop(\"{f}\") = 0 THEN 1.0 ELSE stddev_pop(\"{f}\") END AS s{i}"
        for i, f in enumerate(feats)
    )
    zs = ", ".join(f"(\"{f}\" - m{i}) / s{i} AS {ml.z_name(f)}" for i, f in enumerate(feats))
    cc = " AND ".join(f"\"{f}\" IS NOT NULL" for f in feats)
    return (
        f", cc AS (SELECT * FROM vehicles WHERE {cc}), st AS (SELECT {stats} FROM cc),"
        f" z AS (SELECT row_id, {zs} FROM cc, st)"
    )


STANDARDIZE_FEATURES_SQL = with_vehicles(_z_sql() + " SELECT * FROM z")


def _kmeans_ctes(k: int, prefix: str, rounds: int = 10) -> str:
    """Repeatable k-means as unrolled SQL rounds over ``z`` (for the tests).

    Defines ``{prefix}fin (row_id, cid, d)``, the final assignment with its
    squared distance, and ``{prefix}num (cid, cluster)``, the renumbering.
    """
    zc = Z_COLUMNS
    cols = ", ".join(zc)
    dist = " + ".join(f"(z.{c} - c.{c}) * (z.{c} - c.{c})" for c in zc)

    def assign(name: str, cents: str) -> str:
        return (
            f", {name} AS MATERIALIZED (SELECT row_id, cid, d FROM (SELECT z.row_id, c.cid, {dist} AS d, "
            f"row_number() OVER (PARTITION BY z.row_id ORDER BY {dist}, c.cid) AS rn FROM z, {cents} c) WHERE rn = 1)"
        )

    p = prefix
    out = [
        f", {p}firsts AS MATERIALIZED (SELECT {cols}, min(row_id) AS fr FROM z GROUP BY ALL),"
        f" {p}c0 AS MATERIALIZED (SELECT CAST(row_number() OVER (ORDER BY fr) - 1 AS INTEGER) AS cid, {cols}"
        f" FROM {p}firsts ORDER BY fr LIMIT {k})"
    ]
    for r in range(1, rounds + 1):
        out.append(assign(f"{p}a{r}", f"{p}c{r - 1}"))
        means = ", ".join(f"round_even(avg(z.{c}) * 1e9, 0) / 1e9 AS {c}" for c in zc)
        keep = ", ".join(f"coalesce(m.{c}, o.{c}) AS {c}" for c in zc)
        out.append(
            f", {p}m{r} AS MATERIALIZED (SELECT a.cid, {means} FROM {p}a{r} a JOIN z USING (row_id) GROUP BY a.cid),"
            f" {p}c{r} AS MATERIALIZED (SELECT o.cid, {keep} FROM {p}c{r - 1} o LEFT JOIN {p}m{r} m USING (cid))"
        )
    out.append(assign(f"{p}fin", f"{p}c{rounds}"))
    out.append(
        f", {p}num AS MATERIALIZED (SELECT cid, CAST(row_number() OVER (ORDER BY {cols}, cid) - 1 AS INTEGER)"
        f" AS cluster FROM {p}c{rounds})"
    )
    return "".join(out)


KMEANS_REPEATABLE_SQL = with_vehicles(
    _z_sql() + _kmeans_ctes(4, "k4_") + " SELECT f.row_id, n.cluster FROM k4_fin f JOIN k4_num n USING (cid)"
)

CLUSTER_PROFILE_SQL = with_vehicles(
    _z_sql()
    + _kmeans_ctes(4, "k4_")
    + """ SELECT n.cluster, count(*) AS size, avg(v.range_km) AS avg_range_km, avg(v.top_speed_kmh) AS avg_top_speed_kmh,
       avg(v.battery_capacity_kWh) AS avg_battery_kwh, avg(v.efficiency_wh_per_km) AS avg_efficiency_wh_per_km
FROM k4_fin f JOIN k4_num n USING (cid) JOIN vehicles v USING (row_id) GROUP BY n.cluster"""
)

KMEANS_K_SWEEP_SQL = with_vehicles(
    _z_sql()
    + "".join(_kmeans_ctes(k, f"k{k}_") for k in (2, 3, 4, 5, 6))
    + " SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT {k} AS k, n.cluster, count(f.row_id) AS size, coalesce(sum(f.d), 0.0) AS wcss "
        f"FROM k{k}_num n LEFT JOIN k{k}_fin f USING (cid) GROUP BY n.cluster"
        for k in (2, 3, 4, 5, 6)
    )
    + ")"
)


def kmeans_repeatable(spark: SparkSession, data_dir: str, k: int = 4, rounds: int = 10) -> DataFrame:
    """Repeatable k-means: fixed start, ten rounds, clusters by centroid order."""
    assigned, _ = ml.kmeans_repeatable(load_vehicles(spark, data_dir), CLUSTER_FEATURES, k, rounds)
    return assigned.select("row_id", "cluster")


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Default k-means (k-means|| start, seed 42, up to 300 iterations) on z-scores."""
    assigned, model = ml.kmeans_mllib(load_vehicles(spark, data_dir), CLUSTER_FEATURES, k, 300, 42)
    centroids = ml.centroid_table(spark, model)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return centroids.join(sizes, "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"),
        *[F.col("c_" + f.lower()) for f in CLUSTER_FEATURES],
    )


def cluster_profile_of(assigned: DataFrame) -> DataFrame:
    """Per cluster: size and unscaled feature means."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg(RANGE).alias("avg_range_km"),
        F.avg("top_speed_kmh").alias("avg_top_speed_kmh"),
        F.avg(BATTERY).alias("avg_battery_kwh"),
        F.avg(EFFICIENCY).alias("avg_efficiency_wh_per_km"),
    )


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Size and mean figures of each repeatable k-means cluster."""
    assigned, _ = ml.kmeans_repeatable(load_vehicles(spark, data_dir), CLUSTER_FEATURES, k, 10)
    return cluster_profile_of(assigned)


def kmeans_k_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (2, 3, 4, 5, 6)) -> DataFrame:
    """Repeatable segmentations for k = 2..6: cluster sizes and spread (WCSS)."""
    cc = ml.cache_table(ml.complete_cases(load_vehicles(spark, data_dir), CLUSTER_FEATURES).select("row_id", *CLUSTER_FEATURES))
    scaler = ml.fit_scaler(cc, CLUSTER_FEATURES)
    z = ml.cache_table(ml.standardize(cc, scaler))
    first = ml.first_distinct_vectors(z, Z_COLUMNS, max(ks))
    starts = {k: first[:k] for k in ks}
    finals = ml.lloyd_rounds_many(z, Z_COLUMNS, starts, 10)
    return ml.cluster_summary(z, Z_COLUMNS, finals)


def fit_range_model(v: DataFrame) -> ml.LinearModel:
    return ml.ols_fit(v, [BATTERY, EFFICIENCY], RANGE)


def range_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares range model on battery and efficiency: coefficients and R squared."""
    m = fit_range_model(load_vehicles(spark, data_dir))
    return spark.createDataFrame(
        [(m.intercept, m.coefficients[0], m.coefficients[1], m.r2, m.n_rows)],
        "intercept double, coef_battery double, coef_efficiency double, r2 double, n_rows bigint",
    )


_OLS_CTE = """
, cc AS (SELECT battery_capacity_kWh AS x1, efficiency_wh_per_km AS x2, range_km AS y FROM vehicles
         WHERE battery_capacity_kWh IS NOT NULL AND efficiency_wh_per_km IS NOT NULL AND range_km IS NOT NULL),
mo AS (SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, var_pop(x1) AS v11, var_pop(x2) AS v22,
              covar_pop(x1, x2) AS v12, covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2, var_pop(y) AS vy FROM cc),
co AS (SELECT n, (c1 * v22 - c2 * v12) / (v11 * v22 - v12 * v12) AS b1,
              (c2 * v11 - c1 * v12) / (v11 * v22 - v12 * v12) AS b2, m1, m2, my, c1, c2, vy FROM mo),
model AS (SELECT my - b1 * m1 - b2 * m2 AS intercept, b1, b2, (b1 * c1 + b2 * c2) / vy AS r2, n FROM co)
"""

RANGE_REGRESSION_FIT_SQL = with_vehicles(
    _OLS_CTE + "SELECT intercept, b1 AS coef_battery, b2 AS coef_efficiency, r2, n AS n_rows FROM model"
)


def suspect_ranges_of(v: DataFrame) -> DataFrame:
    """Vehicles whose range lies beyond the box-plot fences of the range model's residuals."""
    features = [BATTERY, EFFICIENCY]
    v = materialize(ml.complete_cases(v, [RANGE, *features]).select("row_id", "brand", "model", RANGE, *features))
    residuals = ml.predict(v, fit_range_model(v)).withColumn("residual", F.col(RANGE) - F.col("predicted_range_km"))
    residuals = materialize(residuals, "residuals")
    # Two numbers: the quartiles of all residuals.
    found = dist.exact_quantiles(residuals.withColumn("_all", F.lit(0)), "_all", "residual", [0.25, 0.75])
    quartile = {r.p: r.q for r in found.collect()}
    reach = 1.5 * (quartile[0.75] - quartile[0.25])
    side = F.when(F.col("residual") < quartile[0.25] - reach, "low").when(
        F.col("residual") > quartile[0.75] + reach, "high"
    )
    return residuals.select(
        "row_id", "brand", "model", RANGE, "predicted_range_km", "residual", side.alias("side")
    ).where("side IS NOT NULL")


def suspect_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose stated range is far from what battery and efficiency predict."""
    return suspect_ranges_of(load_vehicles(spark, data_dir))


SUSPECT_RANGES_SQL = with_vehicles(
    _OLS_CTE
    + """, p AS (SELECT row_id, brand, vehicles.model, range_km,
         m.intercept + m.b1 * battery_capacity_kWh + m.b2 * efficiency_wh_per_km AS predicted_range_km
       FROM vehicles, model m
       WHERE battery_capacity_kWh IS NOT NULL AND efficiency_wh_per_km IS NOT NULL AND range_km IS NOT NULL),
e AS (SELECT *, range_km - predicted_range_km AS residual FROM p),
q AS (SELECT quantile_cont(residual, 0.25) AS q1, quantile_cont(residual, 0.75) AS q3 FROM e)
SELECT e.*, CASE WHEN residual < q1 THEN 'low' ELSE 'high' END AS side FROM e, q
WHERE residual < q1 - 1.5 * (q3 - q1) OR residual > q3 + 1.5 * (q3 - q1)"""
)


def range_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted range for every requested battery and efficiency pair."""
    m = fit_range_model(load_vehicles(spark, data_dir))
    req = read_range_requests(spark, data_dir).select("request_id", BATTERY, EFFICIENCY)
    return ml.predict(req, m)


RANGE_PREDICTIONS_SQL = with_vehicles(
    _OLS_CTE
    + """SELECT r.request_id, r.battery_capacity_kWh, r.efficiency_wh_per_km,
       CASE WHEN r.battery_capacity_kWh IS NULL OR r.efficiency_wh_per_km IS NULL
              OR isnan(r.battery_capacity_kWh) OR isnan(r.efficiency_wh_per_km) THEN NULL
            ELSE model.intercept + model.b1 * r.battery_capacity_kWh + model.b2 * r.efficiency_wh_per_km END
         AS predicted_range_km
FROM range_requests r, model"""
)


def prediction_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted range over a 20 x 20 grid (battery 30-150, efficiency 100-300)."""
    m = fit_range_model(load_vehicles(spark, data_dir))
    grid = ml.grid_points(spark, BATTERY, (30.0, 150.0), EFFICIENCY, (100.0, 300.0), 20)
    return ml.predict(grid, m)


PREDICTION_SURFACE_SQL = with_vehicles(
    _OLS_CTE
    + """, g AS (SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
              30.0 + i * 120.0 / 19.0 AS battery_capacity_kWh, 100.0 + j * 200.0 / 19.0 AS efficiency_wh_per_km
       FROM range(20) t1(i), range(20) t2(j))
SELECT g.i, g.j, g.battery_capacity_kWh, g.efficiency_wh_per_km,
       model.intercept + model.b1 * g.battery_capacity_kWh + model.b2 * g.efficiency_wh_per_km AS predicted_range_km
FROM g, model"""
)


# Alternatives that a model is given.
ALTERNATIVES = 5


def alternatives_of(vehicles: DataFrame, k: int = ALTERNATIVES) -> DataFrame:
    """For every current model, the ``k`` models of other brands that are most like it.

    Likeness is the distance in standardized range, speed, battery and efficiency, and
    each answer is exact: no pair of models is compared that can't be close.
    """
    columns = ["row_id", "brand", "model", "scraped_at", *CLUSTER_FEATURES]
    current = cat.latest_per_key(cat.with_keys(vehicles.select(*columns)), columns)
    current = materialize(ml.complete_cases(current, CLUSTER_FEATURES), "current-models")
    names = current.select(F.col("row_id").alias("alt_row_id"), F.col("brand").alias("alt_brand"), F.col("model").alias("alt_model"))
    if current.isEmpty():
        near = current.select("row_id", F.lit(1).alias("rank"), F.col("row_id").alias("alt_row_id"), F.lit(0.0).alias("distance"))
    else:
        z = ml.standardize(current, ml.fit_scaler(current, CLUSTER_FEATURES), keep=["row_id", "brand_key"])
        items = z.withColumnsRenamed({"row_id": "id", "brand_key": "group"})
        near = nearest_of_other_groups(items, Z_COLUMNS, k).withColumnsRenamed({"id": "row_id", "near_id": "alt_row_id"})
    return near.join(names, "alt_row_id").select("row_id", "rank", "alt_row_id", "alt_brand", "alt_model", "distance")


def model_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar models of other brands, for every current model."""
    return alternatives_of(load_vehicles(spark, data_dir))


# Compares all pairs of models, so it suits small tables only.
MODEL_ALTERNATIVES_SQL = (
    "WITH vehicles AS (SELECT * FROM ("
    + CATALOGUE_UPSERT_LATEST_SQL
    + "))"
    + _z_sql().replace("SELECT row_id,", "SELECT row_id, brand_key, brand, model,")
    + ", near AS (SELECT a.row_id, unnest(arg_min(p, p, 5)) AS p, generate_subscripts(arg_min(p, p, 5), 1) AS rank FROM ("
    + "SELECT a.row_id, {'distance': round(sqrt("
    + " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in Z_COLUMNS)
    + "), 6), 'id': b.row_id} AS p FROM z a JOIN z b ON a.brand_key <> b.brand_key) a GROUP BY a.row_id)"
    + " SELECT near.row_id, CAST(rank AS INTEGER) AS rank, p.id AS alt_row_id, z.brand AS alt_brand,"
    + " z.model AS alt_model, p.distance FROM near JOIN z ON z.row_id = p.id"
)
