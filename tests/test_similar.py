"""Neighbours by cosine against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from rivulet.operators.similar import similar_rows
from rivulet.plans import graph
from rivulet.sources.tables import read_table


def share_of_hits(rows, vectors: dict[int, list[float]], k: int) -> float:
    """How many rows are as near as the true k-th neighbour; everything else must be exact."""
    ids = np.array(sorted(vectors))
    units = np.array([vectors[i] for i in ids])
    units = units / np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T
    np.fill_diagonal(near, -2)
    k = min(k, len(ids) - 1)
    last = dict(zip(ids.tolist(), -np.sort(-near, axis=1)[:, k - 1], strict=True))
    at = {i: n for n, i in enumerate(ids.tolist())}
    found: dict[int, list] = {i: [] for i in at}
    for node, rank, other, cosine in rows:
        assert node != other and cosine == pytest.approx(near[at[node], at[other]], abs=1e-12)
        found[node].append((rank, -cosine, other))
    for near_ones in found.values():
        near_ones.sort()
        assert [r for r, _, _ in near_ones] == list(range(1, k + 1)) and len({o for _, _, o in near_ones}) == k
        assert [x[1:] for x in near_ones] == sorted(x[1:] for x in near_ones)
    return float(np.mean([cosine >= last[node] - 1e-9 for node, _, _, cosine in rows]))


def test_small_blocks_with_copies(spark):
    draw = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(size=(1500, 5)) * draw.choice([0.1, 10], (1500, 1)))}
    vectors |= {i: [1.0, 2.0, 3.0, 4.0, 5.0] for i in range(1500, 2000)}  # a third of all rows is alike
    odd = [(5000, None), (5001, [0.0] * 5), (5002, [1.0]), (5003, [float("nan")] * 5), (5004, [None] * 5)]
    table = spark.createDataFrame([*vectors.items(), *odd], "node long, v array<double>")
    rows = [tuple(r) for r in similar_rows(table, "node", "v", 5, block=100).collect()]
    assert share_of_hits(rows, vectors, 5) > 0.95


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "node long, v array<double>")
    got = {(r.node, r["rank"]): r.neighbor_id for r in similar_rows(table, "node", "v", 2).collect()}
    assert got == {(1, 1): 3, (1, 2): 2, (2, 1): 3, (2, 2): 1, (3, 1): 1, (3, 2): 2}
    assert similar_rows(table.limit(1), "node", "v", 2).count() == similar_rows(table.limit(0), "node", "v", 2).count() == 0


def test_similar_users(spark, sf001):
    stored = {r.node_id: r.vector for r in read_table(spark, sf001, "node_vectors").collect() if r.node_id != -1 and r.vector and any(r.vector)}
    assert share_of_hits([tuple(r) for r in graph.similar_users(spark, sf001).collect()], stored, 5) > 0.95
