"""Node vectors learned by joins: whole node sets, repeatable values, and vectors that tell communities apart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rivulet.operators.skip_gram import CENTRE, CONTEXT, _pulls, _start_vectors, node_vectors


def learned(edges, **settings) -> dict[str, list[float]]:
    return {r.node: r.vector for r in node_vectors(edges, **settings).collect()}


def test_same_vectors_in_any_order_and_partitioning(spark):
    rows = [(i % 17, i * 7 % 23) for i in range(120)] + [(1, 1), (1, 2), (1, 2), (None, 3), (99, None), (-1, 5)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    first = learned(edges)
    assert first == learned(spark.createDataFrame(rows[::-1], "src long, dst long").repartition(5))
    assert set(first) == {str(n) for a, b in rows if a is not None and b is not None for n in (a, b)}
    assert first != learned(edges, seed=7)


def test_no_edges_give_no_vectors(spark):
    assert learned(spark.createDataFrame([(None, 1)], "src long, dst long")) == {}


def test_first_and_last_turn_leave_out_what_cannot_matter(spark):
    """Pulls on one role are the same without the other, and zero contexts pull no centre."""
    links = spark.createDataFrame([(i % 7, i * 3 % 11, 1 + i % 2) for i in range(30)], "a long, b long, copies long")
    zeros = _start_vectors(spark.range(11).withColumnRenamed("id", "number"), 3, 1)
    moved = zeros.withColumn("vector", F.transform("vector", lambda x: x + F.col("number") / 8))
    draws = [F.pmod(F.xxhash64("centre", "friend", F.lit(i)), F.lit(11)) for i in range(2)]

    def pulls(vectors, *moving):
        return {(r.number, r.role): (r.pairs, r.pull) for r in _pulls(links, vectors, draws, 3, moving).collect()}
    both = pulls(zeros, CENTRE, CONTEXT)
    assert all(pull == [0, 0, 0] for (_, role), (_, pull) in both.items() if role == CENTRE)
    assert pulls(zeros, CONTEXT) == {k: v for k, v in both.items() if k[1] == CONTEXT}
    both = pulls(moved, CENTRE, CONTEXT)
    assert any(any(pull) for (_, role), (_, pull) in both.items() if role == CENTRE)
    assert pulls(moved, CENTRE) == {k: v for k, v in both.items() if k[1] == CENTRE}


def test_communities_and_a_hub(spark):
    """Three groups of 20 nodes linked among themselves, and a hub that is linked with all nodes many times."""
    groups = spark.range(60).select(F.col("id").alias("src"))
    edges = (groups.select("src", F.explode(F.sequence(F.lit(0), F.lit(19))).alias("i"))
             .select("src", (F.floor(F.col("src") / 20) * 20 + F.col("i")).alias("dst")).where("src <> dst"))
    hub = groups.select("src", F.explode(F.array_repeat(F.lit(1000).cast("long"), 50)).alias("dst"))
    found = learned(edges.union(hub), passes=15, step_size=0.5, batches=2, noise=3)
    assert all(np.isfinite(v).all() and np.abs(v).max() < 100 for v in found.values())
    vectors = np.array([found[str(i)] for i in range(60)])
    vectors -= vectors.mean(axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    likeness = vectors @ vectors.T
    same = np.equal.outer(np.arange(60) // 20, np.arange(60) // 20)
    assert likeness[same].mean() > likeness[~same].mean() + 0.5
