"""Market segmentation (k-means) and the linear range model.

Only model parameters reach the Spark driver: feature means and deviations,
k centroids, regression moments.  Rows stay on the executors; each k-means
round is one distributed aggregation over the standardized table, which is
checkpointed once so every round reads it without recomputing the cleaning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specmart.functions.numeric import round_half_even
from specmart.session import materialize


def z_name(feature: str) -> str:
    return "z_" + feature.lower()


# --- standardization --------------------------------------------------------

@dataclass
class Scaler:
    """Per-feature mean and population standard deviation (1 when 0)."""

    features: list[str]
    means: list[float]
    scales: list[float]

    def columns(self) -> list[Column]:
        return [
            ((F.col(f) - F.lit(m)) / F.lit(s)).alias(z_name(f))
            for f, m, s in zip(self.features, self.means, self.scales)
        ]


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)


def fit_scaler(df: DataFrame, features: list[str]) -> Scaler:
    """Means and population deviations over complete cases, in one pass."""
    cc = complete_cases(df, features)
    row = cc.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    if row["n"] == 0:
        raise ValueError("no complete rows to standardize")
    means = [float(row[f"m{i}"]) for i in range(len(features))]
    scales = [float(row[f"s{i}"]) or 1.0 for i in range(len(features))]
    return Scaler(list(features), means, scales)


def standardize(df: DataFrame, scaler: Scaler, keep: list[str] = ("row_id",)) -> DataFrame:
    """Complete-case rows with their z-scores (``z_<feature>`` columns)."""
    cc = complete_cases(df, scaler.features)
    return cc.select(*keep, *scaler.columns())


# --- k-means ----------------------------------------------------------------

@dataclass
class KMeansResult:
    """A fitted segmentation: scaler, centroids (in cluster-id order)."""

    scaler: Scaler
    centroids: list[list[float]]
    sizes: list[int] = field(default_factory=list)


def _num(x: float) -> str:
    """A double as exact SQL text (shortest round-trip form)."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _sq_distance_sql(zcols: list[str], c: list[float]) -> str:
    return " + ".join(f"(`{n}` - {_num(v)}) * (`{n}` - {_num(v)})" for n, v in zip(zcols, c))


def _sq_distance(zcols: list[str], c: list[float]) -> Column:
    """Squared Euclidean distance to a centroid."""
    return F.expr(_sq_distance_sql(zcols, c))


def _nearest_sql(zcols: list[str], centroids: list[list[float]]) -> str:
    """Nearest-centroid index as SQL text."""
    arr = "array(" + ", ".join(_sq_distance_sql(zcols, c) for c in centroids) + ")"
    return f"CAST(array_position({arr}, array_min({arr})) - 1 AS INT)"


def nearest_centroid(zcols: list[str], centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid; an exact tie goes to the lower index.

    The expression is built as one SQL text, so its size stays linear in
    the number of centroids; common subexpressions are evaluated once.
    """
    return F.expr(_nearest_sql(zcols, centroids))


def cluster_totals(z: DataFrame, zcols: list[str], centroids: dict[int, list[list[float]]]) -> DataFrame:
    """Per segmentation and cluster that has rows: their number, spread and sum of each column.

    Returns ``_k``, the segmentation's key in ``centroids``; ``_c``, the cluster; ``_n``;
    ``_spread``, the squared distances to the centroid; and the sums.  Rows are assigned to
    all segmentations in one pass, in batches, and each task sends only its totals.
    """
    places = {k: np.array(c, dtype=float) for k, c in centroids.items()}

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {k: np.zeros((len(c), 2 + len(zcols))) for k, c in places.items()}
        for batch in batches:
            points = batch.to_numpy(dtype=float)
            for k, c in places.items():
                distance = sum((points[:, i, None] - c[:, i]) ** 2 for i in range(len(zcols)))
                # An exact tie goes to the lower index.
                nearest = np.where(np.isnan(distance), np.inf, distance).argmin(axis=1)
                own = distance[np.arange(len(points)), nearest]
                for i, weights in enumerate([None, own, *points.T]):
                    sums[k][:, i] += np.bincount(nearest, weights, minlength=len(c))
        for k, found in sums.items():
            rows = pd.DataFrame(found, columns=["_n", "_spread", *zcols]).astype({"_n": int})
            rows.insert(0, "_k", k)
            rows.insert(1, "_c", range(len(rows)))
            yield rows[rows["_n"] > 0]

    schema = "_k int, _c int, _n long, _spread double, " + ", ".join(f"`{c}` double" for c in zcols)
    parts = z.select(*zcols).mapInPandas(total, schema)
    return parts.groupBy("_k", "_c").agg(*[F.sum(c).alias(c) for c in ["_n", "_spread", *zcols]])


def first_distinct_vectors(z: DataFrame, zcols: list[str], k: int, id_col: str = "row_id") -> list[list[float]]:
    """The first ``k`` distinct vectors in id order (a repeatable start)."""
    found: list[list[float]] = []
    while len(found) < k:
        known = [" AND ".join(f"`{c}` = {_num(x)}" for c, x in zip(zcols, vector)) for vector in found]
        others = z.where(" AND ".join(f"NOT ({same})" for same in known)) if known else z
        first = others.agg(F.min_by(F.struct(*zcols), id_col).alias("vector")).first()["vector"]
        if first is None:
            raise ValueError(f"only {len(found)} distinct vectors for k = {k}")
        found.append([float(x) for x in first])
    return found


def lloyd_rounds(z: DataFrame, zcols: list[str], start: list[list[float]], rounds: int, digits: int = 9) -> list[list[float]]:
    """Fixed number of Lloyd rounds; centroids rounded half to even.

    A cluster that receives no rows keeps its centroid.
    """
    return lloyd_rounds_many(z, zcols, {len(start): start}, rounds, digits)[len(start)]


def lloyd_rounds_many(
    z: DataFrame, zcols: list[str], starts: dict[int, list[list[float]]], rounds: int, digits: int = 9
) -> dict[int, list[list[float]]]:
    """Lloyd rounds for several cluster counts at once: one job per round.

    Every row is assigned under each segmentation in the same pass.  A cluster
    that receives no rows keeps its centroid.
    """
    cents = {k: [list(c) for c in v] for k, v in starts.items()}
    for _ in range(rounds):
        totals = cluster_totals(z, zcols, cents)
        means = totals.select("_k", "_c", *[round_half_even(F.col(c) / F.col("_n"), digits).alias(c) for c in zcols])
        for r in means.collect():
            cents[r["_k"]][r["_c"]] = [float(r[c]) for c in zcols]
    return cents


def renumber(centroids: list[list[float]]) -> tuple[list[list[float]], list[int]]:
    """Centroids sorted lexicographically and the old-to-new id map."""
    order = sorted(range(len(centroids)), key=lambda i: (centroids[i], i))
    mapping = [0] * len(centroids)
    for new, old in enumerate(order):
        mapping[old] = new
    return [centroids[i] for i in order], mapping


def cache_table(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that many jobs re-read."""
    return materialize(df)


def kmeans_repeatable(
    df: DataFrame,
    features: list[str],
    k: int = 4,
    rounds: int = 10,
    id_col: str = "row_id",
) -> tuple[DataFrame, KMeansResult]:
    """Repeatable k-means: fixed start, fixed rounds, stable numbering.

    Returns the assignment ``(row_id, cluster, features..., z...)`` and the model.
    """
    # The complete cases are parsed once; the scaler and the z table read them.
    cc = cache_table(complete_cases(df, features).select(id_col, *features))
    scaler = fit_scaler(cc, features)
    zcols = [z_name(f) for f in features]
    z = cache_table(standardize(cc, scaler, keep=[id_col, *features]))
    start = first_distinct_vectors(z, zcols, k, id_col)
    final = lloyd_rounds(z, zcols, start, rounds)
    # Final assignment uses the working ids (ties to the lower one), then
    # clusters are renumbered by centroid order.
    ordered, mapping = renumber(final)
    working = nearest_centroid(zcols, final)
    remap = F.element_at(F.array(*[F.lit(m) for m in mapping]), working + 1)
    assigned = z.select(id_col, remap.cast("int").alias("cluster"), *features, *zcols)
    return assigned, KMeansResult(scaler, ordered)


def save_segmentation(spark: SparkSession, model: KMeansResult, path: str) -> None:
    """Store scaler and centroids as a small table, one row per feature."""
    scaler = model.scaler
    rows = [
        (i, *figures, [c[i] for c in model.centroids])
        for i, figures in enumerate(zip(scaler.features, scaler.means, scaler.scales))
    ]
    schema = "position int, feature string, mean double, scale double, centroids array<double>"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def load_segmentation(spark: SparkSession, path: str) -> KMeansResult:
    rows = spark.read.parquet(path).orderBy("position").collect()
    scaler = Scaler([r.feature for r in rows], [r["mean"] for r in rows], [r.scale for r in rows])
    return KMeansResult(scaler, [list(c) for c in zip(*(r.centroids for r in rows))])


def assign(df: DataFrame, model: KMeansResult, keep: list[str] = ("row_id",)) -> DataFrame:
    """Score rows with a stored segmentation, without refitting."""
    zcols = [z_name(f) for f in model.scaler.features]
    z = standardize(df, model.scaler, keep=list(keep))
    return z.select(*keep, nearest_centroid(zcols, model.centroids).alias("cluster"), *zcols)


def kmeans_mllib(
    df: DataFrame,
    features: list[str],
    k: int = 4,
    max_iter: int = 300,
    seed: int = 42,
    id_col: str = "row_id",
    polish_rounds: int = 50,
) -> tuple[DataFrame, KMeansResult]:
    """k-means with MLlib's k-means|| start, then exact Lloyd polishing.

    MLlib stops at a distance tolerance; the polishing rounds (exact means,
    no rounding) continue until no row changes cluster, so the reported
    centroids are the means of their members and nearest-centroid
    assignment reproduces the sizes.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cc = cache_table(complete_cases(df, features).select(id_col, *features))
    scaler = fit_scaler(cc, features)
    zcols = [z_name(f) for f in features]
    z = cache_table(standardize(cc, scaler, keep=[id_col]))
    vec = VectorAssembler(inputCols=zcols, outputCol="features").transform(z)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(vec)
    centroids = [[float(v) for v in c] for c in model.clusterCenters()]
    sizes: list[int] = []
    for _ in range(polish_rounds):
        assigned = z.select(nearest_centroid(zcols, centroids).alias("_c"), *zcols)
        stats = assigned.groupBy("_c").agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in zcols]).collect()
        new = [list(c) for c in centroids]
        new_sizes = [0] * k
        for r in stats:
            new[r["_c"]] = [float(r[c]) for c in zcols]
            new_sizes[r["_c"]] = int(r["_n"])
        if new == centroids and new_sizes == sizes:
            break
        centroids, sizes = new, new_sizes
    else:
        raise RuntimeError(f"k-means still moves rows after {polish_rounds} rounds; allow more polish_rounds")
    ordered, mapping = renumber(centroids)
    working = nearest_centroid(zcols, centroids)
    remap = F.element_at(F.array(*[F.lit(m) for m in mapping]), working + 1)
    assigned = z.select(id_col, remap.cast("int").alias("cluster"), *zcols)
    return assigned, KMeansResult(scaler, ordered, [sizes[mapping.index(i)] for i in range(k)] if sizes else [])


def cluster_summary(z: DataFrame, zcols: list[str], centroids: dict[int, list[list[float]]]) -> DataFrame:
    """Per segmentation ``k`` and cluster id: size and within-cluster squared distance sum."""
    ids = [(k, old, new) for k, c in centroids.items() for old, new in enumerate(renumber(c)[1])]
    numbered = z.sparkSession.createDataFrame(ids, "_k int, _c int, cluster int")
    return numbered.join(cluster_totals(z, zcols, centroids), ["_k", "_c"], "left").select(
        F.col("_k").alias("k"),
        "cluster",
        F.coalesce("_n", F.lit(0)).cast("long").alias("size"),
        F.coalesce("_spread", F.lit(0.0)).alias("wcss"),
    )


def centroid_table(spark: SparkSession, model: KMeansResult, sizes: DataFrame | None = None) -> DataFrame:
    """The model's centroids as rows ``(cluster, c_<feature>...)``."""
    names = ["c_" + f.lower() for f in model.scaler.features]
    rows = [(i, *c) for i, c in enumerate(model.centroids)]
    schema = "cluster int, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


# --- linear range model -----------------------------------------------------

@dataclass
class LinearModel:
    intercept: float
    coefficients: list[float]
    features: list[str]
    r2: float
    n_rows: int


def ols_fit(df: DataFrame, features: list[str], label: str) -> LinearModel:
    """Least squares with intercept over complete rows, from centred moments.

    One aggregation gives the means, population (co)variances and count; the
    normal equations of the centred problem are solved on the driver (a
    matrix of the feature count's size).  R squared on the training rows is
    ``b' cov(X, y) / var(y)``, which equals ``1 - SSE / SST``.
    """
    cc = df.dropna(subset=[*features, label])
    p = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop(label).alias("vy"), F.avg(label).alias("my")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.covar_pop(f, label).alias(f"cy{i}")]
        for j in range(i, p):
            aggs.append(F.covar_pop(f, features[j]).alias(f"c{i}_{j}"))
    row = cc.agg(*aggs).first()
    n = int(row["n"])
    if n < p + 1:
        raise ValueError(f"linear model needs at least {p + 1} complete rows, found {n}")
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"])
    cxy = np.array([float(row[f"cy{i}"]) for i in range(p)])
    scale = np.sqrt(np.clip(np.diag(cov), 0, None))
    if np.any(scale == 0) or np.linalg.cond(cov / np.outer(scale, scale)) > 1e12:
        raise ValueError("features are collinear or constant; the linear model is not identifiable")
    beta = np.linalg.solve(cov, cxy)
    means = np.array([float(row[f"m{i}"]) for i in range(p)])
    intercept = float(row["my"]) - float(beta @ means)
    vy = float(row["vy"])
    r2 = float(beta @ cxy / vy) if vy > 0 else float("nan")
    return LinearModel(intercept, [float(b) for b in beta], list(features), r2, n)


def predict(df: DataFrame, model: LinearModel, out: str = "predicted_range_km") -> DataFrame:
    """Unclamped prediction; null when any input is null or NaN."""
    expr = F.lit(model.intercept)
    ok = F.lit(True)
    for f, b in zip(model.features, model.coefficients):
        expr = expr + F.lit(b) * F.col(f)
        ok = ok & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return df.withColumn(out, F.when(ok, expr))


def grid_points(spark: SparkSession, x: str, x_range: tuple[float, float], y: str, y_range: tuple[float, float], steps: int = 20) -> DataFrame:
    """A ``steps`` x ``steps`` grid, ends included: ``(i, j, x, y)``."""
    (x0, x1), (y0, y1) = x_range, y_range
    ids = spark.range(steps * steps)
    i = (F.col("id") / steps).cast("int")
    j = (F.col("id") % steps).cast("int")
    return ids.select(
        i.alias("i"),
        j.alias("j"),
        (F.lit(float(x0)) + i * F.lit(float(x1 - x0)) / F.lit(float(steps - 1))).alias(x),
        (F.lit(float(y0)) + j * F.lit(float(y1 - y0)) / F.lit(float(steps - 1))).alias(y),
    )
