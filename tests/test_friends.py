"""Friendships: counts, groups and link prediction against SQL and brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rivulet.operators import friends as friend_ops
from rivulet.plans import graph, graph_sql
from tests.helpers import assert_same_rows, duck, rows_of


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    """Users and edges with nulls, repeats, loops, unknown ends and a long chain of mutual friends."""
    folder = str(tmp_path_factory.mktemp("friends"))
    users = [(i, f"Member{i}") for i in range(1, 61)] + [(3, None), (4, "A"), (4, "a "), (70, None)]
    chain = [(i, i + 1) for i in range(10, 50)]
    edges = chain + [(b, a) for a, b in chain] + [(1, 2), (2, 1), (1, 2), (3, 3), (None, 1), (1, None), (-1, 1), (1, -1), (5, 999), (999, 5), (7, 8)]
    spark.createDataFrame(users, "id long, name string").write.parquet(f"{folder}/users.parquet")
    spark.createDataFrame(edges, "src long, dst long").write.parquet(f"{folder}/edges.parquet")
    return folder


def duck_folder(folder):
    con = duck(folder)
    for t in ("users", "edges"):
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    return con


@pytest.mark.parametrize("job, sql", [(graph.user_friend_counts, graph_sql.USER_FRIEND_COUNTS_SQL), (graph.friend_groups, graph_sql.FRIEND_GROUPS_SQL)])
def test_friend_tables_match_sql(spark, sf001, odd_tables, job, sql):
    assert_same_rows(job(spark, odd_tables), duck_folder(odd_tables), sql)
    if job is graph.user_friend_counts:
        assert_same_rows(job(spark, sf001), duck(sf001), sql)


def hashed(seed: str, src: int, dst: int) -> int:
    return int(hashlib.md5(f"{seed}:{src}:{dst}".encode()).hexdigest()[:8], 16)


def test_strangers_are_drawn_by_hash(spark, sf0001):
    con = duck(sf0001)
    ids = [r[0] for r in con.execute("SELECT DISTINCT id FROM users ORDER BY id").fetchall()]
    known = set(ids)
    pairs = {(a, b) for a, b in con.execute("SELECT DISTINCT src, dst FROM edges").fetchall() if a != b and a in known and b in known}
    drawn = {(a, ids[hashed("non", a, b) % len(ids)]) for a, b in pairs}
    others = {(a, b) for a, b in drawn if a != b and (a, b) not in pairs and (b, a) not in pairs}
    row = graph.link_prediction_job(spark, sf0001, show=False).first()
    train = sum(hashed("12345", a, b) % 100 < 80 for a, b in pairs | others)
    assert tuple(row)[:4] == (len(pairs), len(others), train, len(pairs) + len(others) - train)
    assert 0.5 < row.auc <= 1


def test_suggestions_keep_their_error_bound(spark, sf001, odd_tables):
    for folder in (sf001, odd_tables):
        con = duck_folder(odd_tables) if folder == odd_tables else duck(folder)
        ids = {r[0] for r in con.execute("SELECT id FROM users").fetchall()}
        edges = set(con.execute("SELECT DISTINCT src, dst FROM edges").fetchall())
        known = defaultdict(set)
        for a, b in edges:
            if a != b and (b, a) in edges and a in ids and b in ids:
                known[a].add(b)
        got = defaultdict(list)
        for r in graph.friend_suggestions(spark, folder).orderBy("id", "rank").collect():
            got[r.id].append(r)
        for user, near in known.items():
            exact = defaultdict(float)
            for friend in near:
                for other in known[friend] - near - {user}:
                    exact[other] += 1 / len(known[friend])
            rows = got.pop(user, [])
            assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5
            assert rows == sorted(rows, key=lambda r: (-r.score, r.suggested_id))
            assert all(exact[r.suggested_id] - 0.01 <= r.score <= exact[r.suggested_id] + 1e-12 for r in rows)
            least = rows[-1].score if len(rows) == 5 else 0
            assert max((s for o, s in exact.items() if o not in {r.suggested_id for r in rows}), default=0) <= least + 0.01
        assert not got


def test_suggestions_pass_over_a_hub(spark):
    star = [(0, i) for i in range(1, 301)] + [(1, 400), (400, 2)]
    friends = spark.createDataFrame(star + [(b, a) for a, b in star], "src long, dst long")
    got = {(r.id, r.suggested_id): r.score for r in friend_ops.suggestions(friends).collect()}
    assert got == {(1, 2): 0.5, (2, 1): 0.5, (0, 400): 1.0, (400, 0): 1.0}


def test_no_friends(spark):
    users, edges = spark.createDataFrame([], "id long, name string"), spark.createDataFrame([(1, 2)], "src long, dst long")
    none = friend_ops.friendships(edges, users)
    assert rows_of(friend_ops.friend_groups(users, none)) == rows_of(friend_ops.friend_counts(users, none)) == []
    assert friend_ops.suggestions(none).count() == 0
    assert friend_ops.labelled_friends(users, none).where(F.lit(True)).count() == 0
