"""Point validation, weighted k-means and its reports."""

from __future__ import annotations

import numpy as np
import pytest
from rivulet.plans import clustering
from rivulet.plans.clustering_sql import POINT_VALIDATION_SQL
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module")
def run(spark, sf001):
    return clustering.fit_points(spark, sf001)


@pytest.fixture(scope="module")
def valid_np(run):
    rows = run.valid.select("point_id", "features", "weighCol").collect()
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows])
    w = np.array([r[2] for r in rows])
    return ids, x, w


def test_point_validation(spark, sf001):
    assert_same_rows(clustering.point_validation(spark, sf001), duck(sf001), POINT_VALIDATION_SQL)


def test_kmeans_laws(run, valid_np):
    ids, x, w = valid_np
    centers = np.array(run.clustering.centers)
    assert centers.shape == (2, 2) and not np.allclose(centers[0], centers[1])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    nearest = d.argmin(1)
    assert nearest[ids.argmin()] == 0
    got = {r.point_id: r.prediction for r in run.clustering.assign(run.valid).collect()}
    assert all(got[i] == n for i, n in zip(ids, nearest))
    for c in range(2):
        m = nearest == c
        mean = (x[m] * w[m, None]).sum(0) / w[m].sum()
        assert np.allclose(centers[c], mean, rtol=1e-3)


def test_summary_and_centers(spark, sf001, run, valid_np):
    ids, x, w = valid_np
    row = clustering.kmeans_summary(spark, sf001).first()
    assert row.k == 2 and sum(row.cluster_sizes) == len(ids)
    centers = np.array(run.clustering.centers)
    cost = (w * ((x[:, None, :] - centers[None]) ** 2).sum(-1).min(1)).sum()
    assert row.training_cost == pytest.approx(cost, rel=1e-9)
    cells = clustering.kmeans_centers(spark, sf001).collect()
    assert len(cells) == 4


def test_probe_invalid_rows_get_null(spark, run):
    probes = spark.createDataFrame([(1, None), (2, [1.0]), (3, [float("nan"), 1.0]), (4, [9.0, 9.0]),
                                    (5, [1.0, 0.0])], "probe_id long, features array<double>")
    got = {r.probe_id: r.prediction for r in run.clustering.assign(probes).collect()}
    assert got[1] is None and got[2] is None and got[3] is None
    assert got[4] == 0 and got[5] == 1


def test_rescore_and_refit_agree(spark, sf001):
    rows = clustering.kmeans_model_rescore(spark, sf001).collect()
    assert rows and all(r.original == r.reloaded for r in rows)
    a = clustering.kmeans_config_refit(spark, sf001).orderBy("cluster").collect()
    assert len(a) == 2


def test_job_report(spark, sf001, valid_np):
    ids, x, w = valid_np
    rep = clustering.weighted_kmeans_job(spark, sf001).orderBy("cluster").collect()
    assert [r.cluster for r in rep] == [0, 1]
    assert sum(r["size"] for r in rep) == len(ids)
