"""Clustering jobs over the ``points`` and ``probe_points`` tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import clustering as C
from rivulet.session import work_path
from rivulet.sources.tables import read_table


def point_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status per distinct point; written once partitioned by status
    (``status=ok`` passes on, the rest is the quarantine)."""
    root = quarantine_points(spark, read_table(spark, base_dir, "points"))
    return spark.read.parquet(root).select("point_id", "status")


def quarantine_points(spark: SparkSession, points: DataFrame) -> str:
    root = work_path(spark, "point_validation")
    C.validate_points(points).write.partitionBy("status").parquet(root)
    return root


def valid_points(spark: SparkSession, points: DataFrame) -> DataFrame:
    """Valid points read back from the written ``status=ok`` partition, so every
    fit in a run sees the same rows in the same partitions."""
    root = quarantine_points(spark, points)
    return spark.read.parquet(f"{root}/status=ok")


@dataclass
class ClusterRun:
    valid: DataFrame
    clustering: C.Clustering
    model_path: str


def fit_points(spark: SparkSession, base_dir: str) -> ClusterRun:
    """Validate the points, fit k-means with the source's settings (k=2,
    seed 1, 20 iterations, tolerance 1e-4, Euclidean) and save the model."""
    valid = valid_points(spark, read_table(spark, base_dir, "points"))
    clustering = C.fit_clustering(valid, C.kmeans_estimator())
    path = work_path(spark, "kmeans_model")
    clustering.save(path)
    return ClusterRun(valid, clustering, path)


def _centers_df(spark: SparkSession, centers) -> DataFrame:
    return spark.createDataFrame([(i, c) for i, c in enumerate(centers)],
                                 "cluster int, center array<double>")


def kmeans_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fit_points(spark, base_dir)
    return _centers_df(spark, run.clustering.centers)


def kmeans_assign(spark: SparkSession, base_dir: str, prediction_col: str = "newPrediction") -> DataFrame:
    run = fit_points(spark, base_dir)
    return run.clustering.assign(run.valid, prediction_col).select("point_id", "features", prediction_col)


def kmeans_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fit_points(spark, base_dir)
    report = C.cluster_report(run.clustering.assign(run.valid), run.clustering.centers)
    k = len(run.clustering.centers)
    return report.agg(
        F.lit(k).cast("int").alias("k"),
        F.transform(F.array_sort(F.collect_list(F.struct("cluster", "size"))), lambda s: s["size"])
        .alias("cluster_sizes"),
        F.sum("cost").alias("training_cost"))


def kmeans_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fit_points(spark, base_dir)
    rows = [(c, d, float(v)) for c, center in enumerate(run.clustering.centers) for d, v in enumerate(center)]
    return spark.createDataFrame(rows, "cluster int, dim int, value double")


def kmeans_predict_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fit_points(spark, base_dir)
    probes = read_table(spark, base_dir, "probe_points")
    return run.clustering.assign(probes, "prediction").select("probe_id", "prediction")


def probe_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probe points that lie farther from their centre than 99 in 100 of its known points."""
    run = fit_points(spark, base_dir)
    probes = read_table(spark, base_dir, "probe_points")
    return C.outliers(probes, run.clustering, C.usual_distances(run.valid, run.clustering, 0.99)).select(
        "probe_id", "center", "distance", "max_distance", "outlier")


def kmeans_config_refit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the settings, reload them and fit; the centres must equal those of
    the original settings on the same input."""
    valid = valid_points(spark, read_table(spark, base_dir, "points"))
    estimator = C.kmeans_estimator()
    path = work_path(spark, "kmeans_settings")
    estimator.write().overwrite().save(path)
    reloaded = KMeans.load(path)
    if any(reloaded.getOrDefault(reloaded.getParam(p.name)) != estimator.getOrDefault(p) for p in estimator.params
           if estimator.isDefined(p)):
        raise RuntimeError("reloaded settings differ from the saved ones")
    refit = C.fit_clustering(valid, reloaded)
    original = C.fit_clustering(valid, estimator)
    if not C.same_centers(refit.centers, original.centers):
        raise RuntimeError("reloaded settings trained a different model")
    return _centers_df(spark, refit.centers)


def kmeans_model_rescore(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fit_points(spark, base_dir)
    loaded = C.Clustering.load(run.model_path)
    if loaded.centers != run.clustering.centers:
        raise RuntimeError("loaded centres differ from the fitted ones")
    both = loaded.assign(run.clustering.assign(run.valid, "original"), "reloaded")
    return both.select("point_id", "original", "reloaded")


def kmeans_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fit_points(spark, base_dir)
    return C.silhouette(run.clustering.assign(run.valid))


def weighted_kmeans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clustering job end to end.

    Quarantine invalid points; save the unfitted settings and reload them;
    fit; save the model and reload it; check that the reloaded model has the
    same centres and assigns every point the same cluster; write the
    assignments with the prediction column ``newPrediction``; report per
    cluster its centre, size and weighted cost.
    """
    root = work_path(spark, "weighted_kmeans_job")
    valid = valid_points(spark, read_table(spark, base_dir, "points"))
    C.kmeans_estimator().write().overwrite().save(f"{root}/settings")
    clustering = C.fit_clustering(valid, KMeans.load(f"{root}/settings"))
    clustering.save(f"{root}/model")
    loaded = C.Clustering.load(f"{root}/model")
    if loaded.centers != clustering.centers:
        raise RuntimeError("reloaded model has different centres")
    assigned = clustering.assign(valid, "newPrediction")
    assigned.write.parquet(f"{root}/assignments")
    assigned = spark.read.parquet(f"{root}/assignments")
    disagree = loaded.assign(assigned, "_again").filter(
        ~F.col("_again").eqNullSafe(F.col("newPrediction"))).limit(1).count()
    if disagree:
        raise RuntimeError("reloaded model assigns some points differently")
    return C.cluster_report(assigned, clustering.centers, prediction_col="newPrediction")


def kmeans_k_selection(spark: SparkSession, base_dir: str, ks: range = range(2, 9), distance: str = "euclidean",
                       solver: str = "auto", block_mb: float = 0.0, model_path: str | None = None) -> DataFrame:
    """Fit the points with each number of clusters, compare them, and save the one with the best silhouette for scoring."""
    valid = valid_points(spark, read_table(spark, base_dir, "points"))
    fitted = {k: C.fit_clustering(valid, C.kmeans_estimator(k, distance=distance, solver=solver, block_mb=block_mb)) for k in ks}
    rows = C.score_clusterings(valid, fitted)
    chosen = max(rows, key=lambda row: (row[3], -row[0]))[0]
    fitted[chosen].save(model_path or work_path(spark, "chosen_kmeans_model"))
    return spark.createDataFrame([(*row, row[0] == chosen) for row in rows],
                                 "k int, centers array<array<double>>, training_cost double, silhouette double, chosen boolean")
