"""Influence of users, outlying probes and trending words against plain Python."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import numpy as np
import pytest
from rivulet.operators import influence as influence_module
from rivulet.operators.influence import influence
from rivulet.operators.words import trending_words
from rivulet.plans import clustering, graph, messages
from rivulet.sources.tables import read_table


def solved(ids: list[int], links: set[tuple[int, int]]) -> dict[int, float]:
    """The scores as the solution of their linear equations."""
    place, n = {v: i for i, v in enumerate(ids)}, len(ids)
    follow = np.zeros((n, n))
    for a, b in links:
        follow[place[b], place[a]] = 1
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n)), strict=True))


def test_influence_solves_its_equations(spark, sf001):
    users = sorted({r.id for r in read_table(spark, sf001, "users").collect()})
    known = set(users)
    links = {(r.src, r.dst) for r in read_table(spark, sf001, "edges").collect()
             if r.src != r.dst and r.src in known and r.dst in known}
    got = {r.id: r.score for r in graph.user_rank(spark, sf001).collect()}
    want = solved(users, links)
    assert set(got) == known and sum(got.values()) == pytest.approx(1)
    assert max(abs(got[v] / want[v] - 1) for v in users) < 1e-3


def test_influence_on_chains_pairs_and_loose_users(spark):
    """A chain into a closed pair converges slowest; user 50 has no links."""
    ids = [*range(1, 31), 50]
    links = {(i, i + 1) for i in range(1, 30)} | {(30, 29)}
    users = spark.createDataFrame([(i,) for i in ids + ids[:3]], "id long")
    got = {r.id: r.score for r in influence(users, spark.createDataFrame(sorted(links), "src long, dst long")).collect()}
    want = solved(ids, links)
    assert max(abs(got[v] / want[v] - 1) for v in ids) < 1e-3
    assert influence(users.limit(0), spark.createDataFrame([], "src long, dst long")).count() == 0


def test_influence_needs_few_jobs(spark, tmp_path, monkeypatch):
    """Closed circles of friends lose nothing, so plain steps take longest there. Everybody has one follower or more."""
    ids = list(range(200))
    links = {(i, (i * k + k) % 200) for i in ids for k in (1, 3, 7)} - {(i, i) for i in ids}
    monkeypatch.setattr(influence_module, "work_path", lambda spark, name: f"{tmp_path}/{name}")
    users = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: r.score for r in influence(users, spark.createDataFrame(sorted(links), "src long, dst long")).collect()}
    want = solved(ids, links)
    assert max(abs(got[v] / want[v] - 1) for v in ids) < 1e-3 and sum(got.values()) == pytest.approx(1)
    assert min(got.values()) > 0.15 / 200 * (1 - 1e-9)
    assert len(list(tmp_path.glob("influence/scores*"))) <= 7


def brute_trends(rows: list[tuple[datetime.date, str]], k: int) -> list[tuple]:
    counts = Counter(rows)
    out = []
    for day in sorted({d for d, _ in counts})[1:]:
        grown = [(counts[day, w] - counts[day - datetime.timedelta(1), w], w) for d, w in counts if d == day]
        best = sorted((-g, w) for g, w in grown if g > 0)[:k]
        out += [(day, i, w, counts[day, w], -g) for i, (g, w) in enumerate(best, 1)]
    return out


def test_trending_words_match_brute_force(spark, sf001):
    seen = {(r.partition, r.offset): r for r in read_table(spark, sf001, "topic_records").where("topic = 'wordstream'").collect()}
    rows = [(r.timestamp.astimezone(datetime.timezone.utc).date(), w) for r in seen.values() if r.value is not None
            for w in bytes(r.value).decode("utf-8", "replace").split(" ")]
    got = sorted(map(tuple, messages.trending_words(spark, sf001).collect()))
    assert got == brute_trends(rows, 20)


def test_trending_words_after_a_day_without_records(spark):
    rows = [(b"a a b", "2026-01-01 23:59:59"), (b"a", "2026-01-03 00:00:00"), (None, "2026-01-03 01:00:00"), (b"", "2026-01-04 00:00:00")]
    records = spark.createDataFrame([(v, datetime.datetime.fromisoformat(t + "+00:00")) for v, t in rows], "value binary, timestamp timestamp")
    got = sorted(map(tuple, trending_words(records).collect()))
    assert got == [(datetime.date(2026, 1, 3), 1, "a", 1, 1), (datetime.date(2026, 1, 4), 1, "", 1, 1)]
