"""Small hand-built topic dumps for the audits: gaps, copies, null keys,
late records at block edges and dense renumbering."""

from __future__ import annotations

import datetime

from rivulet.operators import consumers, topic_audit
from rivulet.sources import topics
from rivulet.sources.topics import log_records
from rivulet.streaming.topics import mirror_records
from tests.helpers import rows_of

RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
T0 = datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc)


def ts(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


def dump(spark, rows):
    return spark.createDataFrame(rows, RECORD)


def test_offset_audit_gaps_and_copies(spark):
    rows = [(None, b"a", "t", 0, 5, ts(0), 0), (None, b"a", "t", 0, 5, ts(0), 0),
            (None, b"b", "t", 0, 8, ts(1), 0), (None, None, "t", 1, 0, ts(2), 0)]
    got = rows_of(topic_audit.offset_audit(dump(spark, rows)))
    assert got == [("t", 0, 2, 3, 5, 8, 2, 1), ("t", 1, 1, 1, 0, 0, 0, 0)]
    assert rows_of(topic_audit.duplicate_captures(dump(spark, rows))) == [("t", 0, 5, 2)]


def test_retries_match_null_keys_and_values(spark):
    rows = [(None, b"x", "t", 0, 1, ts(0), 0), (None, b"x", "t", 0, 2, ts(0), 0),
            (None, b"x", "t", 0, 3, ts(0), 0), (b"k", b"x", "t", 0, 4, ts(0), 0),
            (None, None, "t", 0, 5, ts(1), 0), (None, None, "t", 0, 6, ts(1), 0),
            (None, b"x", "t", 0, 7, ts(5), 0), (None, b"x", "t", 1, 8, ts(0), 0),
            (None, b"x", "t", 0, 2, ts(0), 0)]
    got = rows_of(topic_audit.producer_retries(dump(spark, rows)))
    assert got == [("t", 0, 2, 1), ("t", 0, 3, 1), ("t", 0, 6, 5)]


def test_late_records_across_blocks(spark):
    minutes = [0, 30, 5, 31, 60, 45, 49, 61, 0]
    rows = [(None, b"v", "wordstream", 0, i, ts(m), 0) for i, m in enumerate(minutes)]
    recs = log_records(dump(spark, rows), ["timestamp"])
    want = [(0, 2, 25 * 60_000_000), (0, 5, 15 * 60_000_000), (0, 6, 11 * 60_000_000), (0, 8, 61 * 60_000_000)]
    for block in (1, 2, 3, 1 << 20):
        got = [(p, o, lat) for p, o, _, lat in rows_of(topic_audit.late_records(recs, block_size=block))]
        assert got == want, block


def test_mirror_numbering_across_blocks(spark):
    rows = [(b"k", bytes([i]), "t", p, o, ts(i), 1)
            for i, (p, o) in enumerate([(0, 10), (0, 11), (0, 15), (0, 40), (1, 3), (1, 9)])]
    recs = log_records(dump(spark, rows), ["value", "timestamp"])
    for block in (1, 4, 1 << 20):
        got = sorted((r.partition, r.offset, r.value[0]) for r in mirror_records(recs, "copy", block).collect())
        assert got == [(0, 0, 0), (0, 1, 1), (0, 2, 2), (0, 3, 3), (1, 0, 4), (1, 1, 5)]


def test_positions_ties_and_resets(spark):
    commits = spark.createDataFrame(
        [("g", "t", 0, 50, ts(10), None), ("g", "t", 0, 70, ts(10), None), ("g", "t", 0, 5, ts(20), "reset"),
         ("g", "t", 1, 9, ts(1), None), ("g", "t", 1, 9, ts(1), None)],
        "group_id string, topic string, partition int, offset bigint, committed_at timestamp, metadata string")
    got = {(r.partition): r.offset for r in consumers.committed_positions(commits).collect()}
    assert got == {0: 5, 1: 9}
    tie = commits.filter("metadata is null")
    assert {(r.partition): r.offset for r in consumers.committed_positions(tie).collect()} == {0: 70, 1: 9}


def test_first_records_when_copies_crowd_the_head(spark):
    rows = [(None, b"a", "t", 0, 0, ts(0), 0)] * 50 + [(None, b"b", "t", 0, 1, ts(0), 0)] * 3 \
        + [(None, b"c", "t", 1, 0, ts(0), 0)]
    d = dump(spark, rows)
    got = [tuple(r) for r in topic_audit.first_records(d, 2).orderBy("partition", "offset").collect()]
    assert got == [(0, 0, "a"), (0, 1, "b")]
    assert topic_audit.first_records(dump(spark, []), 2).count() == 0


def test_tasks_follow_the_size_of_a_dump(spark, scratch, monkeypatch):
    """A larger dump is deduplicated by more tasks, so that each holds as much as before."""
    rows = [(None, b"%d" % (i % 500), "t", 0, i % 500, ts(0), 0) for i in range(1000)]
    dump(spark, rows).coalesce(1).write.parquet(f"{scratch}/dump")
    stored = spark.read.parquet(f"{scratch}/dump")
    monkeypatch.setattr(topics, "PIECE_BYTES", 100)
    found = log_records(stored, ["value"])
    assert found.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    assert found.count() == 500


def test_audits_of_a_larger_dump_use_more_tasks(spark, scratch, monkeypatch):
    """Late records and retries are looked for by tasks that each hold as much as before."""
    rows = [(None, b"%d" % (i // 2), "t", 0, i, ts(0 if i % 100 == 99 else i // 2), 0) for i in range(1000)]
    dump(spark, rows).coalesce(1).write.parquet(f"{scratch}/dump")
    stored = spark.read.parquet(f"{scratch}/dump")
    monkeypatch.setattr(topics, "PIECE_BYTES", 100)
    more = topics.dump_tasks(stored)
    assert more > spark.sparkContext.defaultParallelism
    monkeypatch.setattr(topic_audit, "log_records", lambda records, columns: records)
    for found, n in ((topic_audit.late_records(stored, block_size=8), 10), (topic_audit.producer_retries(stored), 490)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert f", {more}" in plan and found.count() == n
