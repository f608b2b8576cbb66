"""Bank cohorts: cleaning, imputation, features, PCA, k-means and cluster statistics.

The input is the wide bank profile (one row per bank).  Banks are a small,
fixed dimension, so these steps are light; they still run as Spark jobs (Spark
ML for PCA and k-means) so that the profile never leaves the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbank.functions.features import abslog, finite_or_null, log10_1p, sqrt_abs

# The twelve indicators the cohort analysis looks at, in its order.
ANALYSIS_VARIABLES = ["n_members", "n_active_members", "avg_delay", "n_transf_tot",
                      "ntransf_per_member", "amount_per_member", "pc_active", "avg_seniority",
                      "density", "median_centrality", "pc_inert", "npost_per_member"]
# Columns of the imputed profile.
IMPUTED_COLUMNS = ["n_members", "n_active_members", "avg_delay", "n_transf_tot", "amount_tot",
                   "ntransf_per_member", "amount_per_member", "pc_active", "avg_seniority", "density",
                   "median_centrality", "pc_inert", "npost_per_member", "avg_age"]
# Averages imputed with their mean over the functional banks; the rest with 0.
MEAN_IMPUTED = ["avg_delay", "avg_seniority", "avg_age"]
# Feature groups of the clustering.
LOG_FEATURES = ["n_members", "n_active_members", "n_transf_tot", "amount_tot", "ntransf_per_member",
                "amount_per_member", "avg_seniority"]
SQRT_FEATURES = ["avg_delay", "pc_active", "pc_inert", "npost_per_member"]
RAW_FEATURES = ["density", "median_centrality"]
FEATURE_COLUMNS = ([f"sqrt_{c}" for c in SQRT_FEATURES] + [f"abslog_{c}" for c in LOG_FEATURES]
                   + RAW_FEATURES)
# Indicators scaled through log10(1 + x) before min-max normalisation.
LOG_NORMALISED = ["n_members", "n_active_members", "n_transf_tot", "ntransf_per_member",
                  "amount_per_member", "avg_seniority", "avg_delay"]
# Profile indicators whose time unit is seconds.
SECONDS_COLUMNS = ["amount_tot", "amount_per_member"]


def _hours(col: str) -> Column:
    return -F.col(col).cast("double") / 3600.0


def profiles_in_hours(profile_rows: DataFrame) -> DataFrame:
    """Exchanged time of each bank as positive hours."""
    return profile_rows.select("bank_id", _hours("amount_tot").alias("amount_tot_hours"),
                               _hours("amount_per_member").alias("amount_per_member_hours"))


def in_hours(profile_rows: DataFrame) -> DataFrame:
    """The profile with ``amount_tot`` and ``amount_per_member`` in positive hours."""
    out = profile_rows
    for c in SECONDS_COLUMNS:
        out = out.withColumn(c, _hours(c))
    return out


def functional_banks(profile_rows: DataFrame, min_members: int = 2) -> DataFrame:
    """Banks with exchanges in the window and at least ``min_members`` members.

    ``min_members=0`` gives the exploratory form with no member rule; otherwise
    an unknown member count fails.
    """
    out = profile_rows.where(F.col("n_transf_tot") > 0)
    if min_members:
        out = out.where(F.col("n_members") >= min_members)
    return out


def active_banks(profile_rows: DataFrame, min_members: int = 2) -> DataFrame:
    """Functional banks with a positive share of active members."""
    return functional_banks(profile_rows, min_members).where(F.col("pc_active") > 0)


def impute_profiles(functional: DataFrame) -> DataFrame:
    """Fill missing indicators: means for the three averages, 0 for everything else.

    NaN and infinite values count as missing.  An average without any value is 0.
    The means come from one aggregate row, read as a scalar subquery.
    """
    clean = functional.select("bank_id", *[finite_or_null(F.col(c)).alias(c) for c in IMPUTED_COLUMNS])
    clean = clean.withColumn("_means", clean.agg(F.struct(*[F.avg(c).alias(c) for c in MEAN_IMPUTED])).scalar())
    means = F.col("_means")
    cols = [F.col("bank_id")]
    for c in IMPUTED_COLUMNS:
        fill = F.coalesce(means.getField(c), F.lit(0.0)) if c in MEAN_IMPUTED else F.lit(0.0)
        cols.append(F.coalesce(F.col(c), fill).alias(c))
    return clean.select(*cols)


def transform_features(imputed: DataFrame) -> DataFrame:
    """The thirteen clustering features: square roots, signed logarithms, two raw measures."""
    return imputed.select(
        "bank_id",
        *[sqrt_abs(F.col(c)).alias(f"sqrt_{c}") for c in SQRT_FEATURES],
        *[abslog(F.col(c)).alias(f"abslog_{c}") for c in LOG_FEATURES],
        *[F.col(c).cast("double").alias(c) for c in RAW_FEATURES])


def pca_scores(features: DataFrame, k: int = 3, columns: list[str] | None = None) -> DataFrame:
    """Scores on the first ``k`` principal components of the mean-centred features.

    Features are centred, not scaled; ``pc_j = (x - mean) . v_j`` for the unit
    eigenvectors of the sample covariance, largest eigenvalue first.
    """
    columns = columns or FEATURE_COLUMNS
    assembled = VectorAssembler(inputCols=columns, outputCol="_x").transform(features)
    centred = (StandardScaler(inputCol="_x", outputCol="_xc", withMean=True, withStd=False)
               .fit(assembled).transform(assembled))
    projected = PCA(k=k, inputCol="_xc", outputCol="_pc").fit(centred).transform(centred)
    scores = projected.select("bank_id", vector_to_array("_pc").alias("_a"))
    return scores.select("bank_id", *[F.col("_a")[i].alias(f"pc{i + 1}") for i in range(k)])


def _squared_distance(point: list[str], center: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [(F.col(c) - F.lit(v)) ** 2 for c, v in zip(point, center)])


def _nearest(point: list[str], centers: dict[int, list[float]]) -> Column:
    labels = sorted(centers)
    dist = {lab: _squared_distance(point, centers[lab]) for lab in labels}
    expr = F.lit(labels[-1])
    for lab in reversed(labels[:-1]):
        closest = reduce(lambda a, b: a & b, [dist[lab] <= dist[o] for o in labels if o != lab])
        expr = F.when(closest, F.lit(lab)).otherwise(expr)
    return expr.cast("int")


def kmeans_labels(points: DataFrame, k: int, columns: list[str] | None = None, seed: int = 42,
                  max_refinements: int = 1000) -> DataFrame:
    """k-means cluster of every row (``bank_id``, ``cluster`` in 0..k-1).

    Spark ML fits the model; Lloyd steps then run to a fixed point, so that every
    row is at least as close to the mean of its own cluster as to any other
    cluster's mean.  A cluster that empties is re-seeded with the row farthest
    from its current centre while distinct rows remain.  Only the k centres
    travel to the driver.  If ``max_refinements`` steps do not reach a fixed point, an error is raised.  ``points`` should be a written table: it is scanned
    once per step.
    """
    columns = columns or ["pc1", "pc2", "pc3"]
    base = points.select("bank_id", *[F.col(c).cast("double").alias(c) for c in columns])
    assembled = VectorAssembler(inputCols=columns, outputCol="_v").transform(base)
    model = KMeans(k=k, seed=seed, featuresCol="_v", predictionCol="cluster", maxIter=300,
                   tol=0.0).fit(assembled)
    centers = {i: [float(x) for x in c] for i, c in enumerate(model.clusterCenters())}
    n_distinct = base.select(*columns).distinct().count()
    nearest = _nearest(columns, centers)
    for _ in range(max_refinements):
        labelled = base.withColumn("cluster", nearest)
        stats = labelled.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in columns]).collect()
        means = {int(r["cluster"]): [float(r[c]) for c in columns] for r in stats}
        missing = [lab for lab in range(k) if lab not in means]
        if missing and n_distinct >= k:
            far = (labelled.withColumn("_d", _own_distance(columns, means))
                   .orderBy(F.col("_d").desc()).select(*columns).first())
            means[missing[0]] = [float(far[c]) for c in columns]
        before, nearest = nearest, _nearest(columns, means)
        if len(means) == min(k, max(n_distinct, 1)) and base.where(before != nearest).isEmpty():
            return base.select("bank_id", nearest.alias("cluster"))
    raise RuntimeError(f"no fixed point after {max_refinements} steps")


def _own_distance(columns: list[str], means: dict[int, list[float]]) -> Column:
    expr = F.lit(0.0)
    for lab, center in means.items():
        expr = F.when(F.col("cluster") == lab, _squared_distance(columns, center)).otherwise(expr)
    return expr


def kmeans_clusters(scores: DataFrame, seed: int = 42) -> DataFrame:
    """Four-cluster and three-cluster k-means labels of every bank."""
    k4 = kmeans_labels(scores, 4, seed=seed).withColumnRenamed("cluster", "cluster_k4")
    k3 = kmeans_labels(scores, 3, seed=seed).withColumnRenamed("cluster", "cluster_k3")
    return k4.join(k3, "bank_id").select("bank_id", "cluster_k4", "cluster_k3")


def scored_banks(imputed: DataFrame, labels: DataFrame, label_column: str = "cluster_k3") -> DataFrame:
    """Imputed profiles of the functional banks with their cluster label."""
    return imputed.join(labels.select("bank_id", F.col(label_column).cast("int").alias("cluster")),
                        "bank_id")


def _long(df: DataFrame, variables: list[str]) -> DataFrame:
    return df.select("bank_id", *[F.col(v).cast("double").alias(v) for v in variables]) \
        .unpivot(["bank_id"], variables, "variable", "value")


def cluster_summary(imputed: DataFrame, labels: DataFrame,
                    variables: list[str] | None = None) -> DataFrame:
    """Per (variable, cluster): banks, mean, median and sample standard deviation."""
    variables = variables or ANALYSIS_VARIABLES
    rows = _long(imputed, variables).join(labels.select("bank_id", "cluster"), "bank_id")
    return (rows.groupBy("variable", "cluster")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                 F.median("value").alias("median"), F.stddev_samp("value").alias("std"))
            .select("variable", F.col("cluster").cast("int"), "n", "mean", "median", "std"))


def min_max_normalise(imputed: DataFrame, variables: list[str] | None = None,
                      log_variables: list[str] | None = None) -> DataFrame:
    """Scale each variable to 0..1 over all rows, after log10(1 + x) for skewed ones.

    The value is null when the variable's range is 0 (or the logarithm is undefined).
    """
    variables = variables or ANALYSIS_VARIABLES
    log_variables = LOG_NORMALISED if log_variables is None else log_variables
    y = imputed.select("bank_id", *[(log10_1p(F.col(v)) if v in log_variables
                                     else F.col(v).cast("double")).alias(v) for v in variables])
    # one aggregate row of bounds, read as a scalar subquery
    y = y.withColumn("_bounds", y.agg(F.struct(*[F.min(v).alias(f"lo_{v}") for v in variables],
                                              *[F.max(v).alias(f"hi_{v}") for v in variables])).scalar())
    bounds = F.col("_bounds")

    def scaled(v: str) -> Column:
        lo, hi = bounds.getField(f"lo_{v}"), bounds.getField(f"hi_{v}")
        return F.when(hi != lo, (F.col(v) - lo) / (hi - lo))

    return y.select("bank_id", *[scaled(v).alias(v) for v in variables])


def cluster_profile(normalised: DataFrame, labels: DataFrame,
                    variables: list[str] | None = None, stat: str = "median") -> DataFrame:
    """Per cluster, the median (or, with ``stat='mean'``, the mean) of each normalised variable.

    Nulls are ignored.
    """
    if stat not in ("median", "mean"):
        raise ValueError("stat must be 'median' or 'mean'")
    variables = variables or ANALYSIS_VARIABLES
    agg = F.median if stat == "median" else F.avg
    rows = normalised.join(labels.select("bank_id", "cluster"), "bank_id")
    return (rows.groupBy(F.col("cluster").cast("int").alias("cluster"))
            .agg(*[agg(v).alias(v) for v in variables]))


def typical_banks(raw: DataFrame, imputed: DataFrame, labels: DataFrame,
                  variables: list[str] | None = None,
                  imputed_stats: tuple[str, ...] = ("avg_delay", "avg_seniority")) -> DataFrame:
    """Per cluster, the banks left after trimming to mean +- one sample std, variable by variable.

    At each step the mean and std are taken over the surviving banks (imputed
    values for ``imputed_stats``, raw values otherwise, nulls ignored) and a bank
    survives when its raw value lies within them; a null value or a null std
    removes it.  The statistics are window aggregates per cluster, so every step
    adds one window to the plan.
    """
    variables = variables or ANALYSIS_VARIABLES
    imp = imputed.select("bank_id", *[F.col(v).alias(f"_imp_{v}") for v in imputed_stats])
    s = (raw.select("bank_id", *[F.col(v).cast("double").alias(v) for v in variables])
         .join(imp, "bank_id").join(labels.select("bank_id", "cluster"), "bank_id"))
    by_cluster = Window.partitionBy("cluster")
    for v in variables:
        stat = F.col(f"_imp_{v}") if v in imputed_stats else F.col(v)
        mean, std = F.avg(stat).over(by_cluster), F.stddev_samp(stat).over(by_cluster)
        s = (s.withColumn("_m", mean).withColumn("_s", std)
             .where(F.col(v).between(F.col("_m") - F.col("_s"), F.col("_m") + F.col("_s")))
             .drop("_m", "_s"))
    return s.select(F.col("cluster").cast("int"), "bank_id")


ATYPICAL_RULES = {
    "small_inactive": lambda extra: ((F.col("cluster") == 2) & (F.col("n_members") <= 10)
                                     & (F.col("pc_active") == 0) & (F.col("n_transf_tot") < 5)),
    "active": lambda extra: ((F.col("cluster") == 1)
                             & ((F.col("pc_active") != 0) | (F.col("bank_id") == F.lit(extra)))),
    "low_inert": lambda extra: (F.col("cluster") == 0) & (F.col("pc_inert") <= 10),
    "large": lambda extra: (F.col("cluster") == 0) & (F.col("n_members") > 200),
}


def atypical_banks(raw: DataFrame, labels: DataFrame, extra_id: int = 148) -> DataFrame:
    """Banks of given clusters meeting explicit outlier rules; one row per rule and bank."""
    rows = raw.join(labels.select("bank_id", "cluster"), "bank_id")
    parts = [rows.where(rule(extra_id)).select(F.lit(name).alias("rule"), "bank_id",
                                               F.col("cluster").cast("int"))
             for name, rule in ATYPICAL_RULES.items()]
    return reduce(DataFrame.unionByName, parts).distinct()
