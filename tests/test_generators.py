"""Seeded generators: repeatable, partition-independent and in range."""

from __future__ import annotations

from rivulet.sources import generators as G
from tests.helpers import rows_of


def test_words_repeatable(spark):
    a = G.random_words(spark, 500, seed=3)
    b = G.random_words(spark, 500, seed=3).repartition(7)
    assert rows_of(a) == rows_of(b)
    vals = [r.value for r in a.collect()]
    assert all(len(v) == 5 and v.isalpha() and v.isupper() for v in vals)
    assert len(set(vals)) > 450


def test_messages_schema(spark):
    m = G.word_messages(spark, 10, "wordstream", partitions=3)
    assert m.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    keys = {(r.partition, r.offset) for r in m.collect()}
    assert len(keys) == 10


def test_points_edges_graph(spark):
    pts = G.demo_points(spark, 100).collect()
    assert len(pts) == 108 and all(0 <= v < 10 for r in pts for v in r.features)
    assert [tuple(r.features) for r in pts[:8]] == G.DEMO_POINTS
    edges = G.random_edges(spark, 100).collect()
    assert len(edges) == 200
    assert all(0 <= r.src <= 199 for r in edges[0::2]) and all(-1 <= r.src <= 198 for r in edges[1::2])
    users, friends = G.social_graph(spark, 10, 50)
    assert users.count() == 10 and all(0 <= r.src < 10 and 0 <= r.dst < 10 for r in friends.collect())
