"""Edge preparation, frequency indexing, the direction classifier and
edge vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from rivulet.operators import classification, edges as E, embeddings
from rivulet.operators.indexing import FrequencyIndexer, FrequencyIndexerModel
from rivulet.plans import graph
from rivulet.plans import graph_sql as Q
from tests.helpers import assert_same_rows, duck, rows_of

ORACLES = [
    ("distinct_edges", Q.DISTINCT_EDGES_SQL),
    ("edge_validation", Q.EDGE_VALIDATION_SQL),
    ("edge_direction_labels", Q.EDGE_DIRECTION_LABELS_SQL),
    ("edge_sentences", Q.EDGE_SENTENCES_SQL),
    ("train_test_split", Q.TRAIN_TEST_SPLIT_SQL),
    ("id_index_map", Q.ID_INDEX_MAP_SQL),
    ("index_ids", Q.INDEX_IDS_SQL),
    ("edge_embeddings", Q.EDGE_EMBEDDINGS_SQL),
    ("edge_vector_sort", Q.EDGE_VECTOR_SORT_SQL),
    ("edge_vector_top_k", Q.EDGE_VECTOR_TOP_K_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,sql", ORACLES)
def test_against_duckdb(spark, sf001, con, name, sql):
    assert_same_rows(getattr(graph, name)(spark, sf001), con, sql)


@pytest.mark.parametrize("name,sql", ORACLES)
def test_odd_rows_against_duckdb(spark, data_dir, name, sql):
    """The same checks on the small copy with nulls, repeated rows and keys."""
    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    assert_same_rows(getattr(graph, name)(spark, odd), duck(odd), sql)


def test_labels_small_case(spark):
    edges = spark.createDataFrame([(4, 8), (4, 8), (8, 4), (5, 5), (None, 5)], "src long, dst long")
    assert rows_of(E.labelled_pairs(edges)) == sorted(
        [(4, 8, 1), (8, 4, 0), (5, 5, 0), (None, 5, 0)], key=repr)


def test_indexer_ties_and_unseen(spark, scratch):
    fit = spark.createDataFrame([(7,), (7,), (10,), (9,)], "src long")
    model = FrequencyIndexer(inputCols=["src"], outputCols=["i"]).fit(fit)
    apply = spark.createDataFrame([(7,), (10,), (9,), (5,), (None,)], "src long")
    got = {r.src: r.i for r in model.transform(apply).collect()}
    assert got == {7: 0.0, 10: 1.0, 9: 2.0, 5: 3.0, None: 3.0}
    model.write().overwrite().save(f"{scratch}/m")
    again = FrequencyIndexerModel.load(f"{scratch}/m")
    assert {r.src: r.i for r in again.transform(apply).collect()} == got


def test_split_ignores_partitioning(spark, sf001):
    a = graph.train_test_split(spark, sf001)
    b = E.train_test_split(E.labelled_pairs(
        spark.read.parquet(f"{sf001}/edges.parquet").repartition(13)))
    assert rows_of(a) == rows_of(b)


def _newton(x, y, iters=50):
    X = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ w))
        g = X.T @ (y - p)
        H = X.T @ (X * (p * (1 - p))[:, None])
        w = w + np.linalg.solve(H, g)
    return w


def test_logistic_fit_is_the_optimum(spark, sf001):
    run = graph.run_direction_classifier(spark, spark.read.parquet(f"{sf001}/edges.parquet"))
    train = run.model.transform(run.train.withColumn("label", run.train.label.cast("double")))
    rows = train.select("src_indexed", "dst_indexed", "label").collect()
    x = np.array([[r[0], r[1]] for r in rows])
    y = np.array([r[2] for r in rows])
    w = _newton(x, y)
    got = classification.coefficients(run.model, run.train_rows)
    assert np.allclose(got[:3], w, rtol=1e-4, atol=1e-7)
    assert got[3] == len(rows)


def test_exact_auc_small_cases(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "raw_score double, label int")
    row = classification.exact_auc(df).first()
    assert row.auc == pytest.approx(0.875) and row.positives == 2 and row.negatives == 2
    one = spark.createDataFrame([(0.9, 1), (0.5, 1)], "raw_score double, label int")
    assert classification.exact_auc(one).first().auc is None
    empty = spark.createDataFrame([], "raw_score double, label int")
    assert classification.exact_auc(empty).first().auc is None


def test_auc_matches_brute_force(spark, sf001):
    scored = graph.link_score(spark, sf001).select("raw_score", "label").collect()
    pos = np.array([r[0] for r in scored if r[1] == 1])
    neg = np.array([r[0] for r in scored if r[1] == 0])
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    want = wins / (len(pos) * len(neg))
    got = graph.roc_auc(spark, sf001).first()
    assert got.auc == pytest.approx(want, abs=1e-12)
    binned = graph.roc_auc_binned(spark, sf001).first().auc
    assert abs(binned - want) <= 0.01


def test_link_score_columns(spark, sf001):
    rows = graph.link_score(spark, sf001).collect()
    for r in rows[:200]:
        assert r.probability == pytest.approx(1 / (1 + np.exp(-r.raw_score)))
        assert r.prediction == (1 if r.probability > 0.5 else 0)


def test_node_embeddings_invariants(spark, sf001):
    nodes = graph.node_embeddings(spark, sf001)
    ends = {str(r[0]) for r in spark.read.parquet(f"{sf001}/edges.parquet").dropna().collect()} | \
           {str(r[1]) for r in spark.read.parquet(f"{sf001}/edges.parquet").dropna().collect()}
    got = {r.node: r.vector for r in nodes.collect()}
    assert set(got) == ends
    assert all(len(v) == 5 and all(np.isfinite(v)) for v in got.values())


def test_edge_mean_with_missing_end(spark):
    edges = spark.createDataFrame([(1, 2), (1, 1), (3, 4), (None, 1)], "src long, dst long")
    nv = spark.createDataFrame([(1, [2.0, 4.0, 0.0, 0.0, 2.0]), (4, None)], "node_id long, vector array<double>")
    got = {(r.src, r.dst): r.result for r in embeddings.edge_vectors(edges, nv).collect()}
    assert got == {(1, 2): [1.0, 2.0, 0.0, 0.0, 1.0], (1, 1): [2.0, 4.0, 0.0, 0.0, 2.0],
                   (3, 4): [0.0] * 5}


def test_vector_order_small_case(spark):
    df = spark.createDataFrame([(1, 1, [1.0, 5.0]), (2, 2, [2.0, 0.0]), (3, 3, [1.0, 7.0]), (4, 4, [9.0, 0.0])],
                               "src long, dst long, result array<double>")
    got = [r.src for r in embeddings.rank_by_vector(df).orderBy("rank").collect()]
    assert got == [4, 2, 3, 1]


def test_edge_vectors_are_means_of_learned_nodes(spark, sf0001):
    from pyspark.sql import functions as F

    from rivulet.operators import edges, embeddings
    from rivulet.plans import graph
    from rivulet.sources.tables import read_table

    links = read_table(spark, sf0001, "edges")
    nodes = graph.learn_node_vectors(spark, links)
    vectors = {int(r.node): r.vector for r in nodes.collect()}
    usable = edges.usable_edges(links)
    ends = {r[0] for c in ("src", "dst") for r in usable.select(c).distinct().collect()}
    assert set(vectors) == ends and all(abs(x) < 1e6 for v in vectors.values() for x in v)
    table = nodes.select(F.col("node").cast("bigint").alias("node_id"), "vector")
    for r in embeddings.top_by_vector(embeddings.edge_vectors(links, table), 20).collect():
        assert r.result == [(a + b) / 2 for a, b in zip(vectors[r.src], vectors[r.dst])]
