"""Offset intervals: merging, and streams whose repeated captures arrive late."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from rivulet.sources.storage import BatchTable
from rivulet.sources.tables import TOPIC_RECORD_SCHEMA
from rivulet.sources.topics import stream_topic
from rivulet.streaming import words as W
from rivulet.streaming.offsets import merge_intervals, within


def test_intervals_cover_the_same_numbers():
    draw = random.Random(1)
    for _ in range(200):
        pairs = [(a, a + draw.randint(0, 4)) for a in (draw.randint(0, 40) for _ in range(draw.randint(0, 12)))]
        starts, ends = merge_intervals(np.array([a for a, _ in pairs], np.int64), np.array([b for _, b in pairs], np.int64))
        covered = {x for a, b in pairs for x in range(a, b + 1)}
        assert {x for a, b in zip(starts, ends, strict=True) for x in range(a, b + 1)} == covered
        assert all(b + 1 < a for a, b in zip(starts[1:], ends[:-1], strict=True))
        assert within(np.arange(50), starts, ends).tolist() == [x in covered for x in range(50)]


def _capture(spark, folder, records):
    rows = [(None, w.encode(), "t", p, o, None, 0) for p, o, w in records]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_copies_count_once_and_state_follows_gaps(spark, scratch):
    topic, table = f"{scratch}/topic", BatchTable(spark, f"{scratch}/updates")
    first = [(p, o, f"w{o % 7}") for p in range(2) for o in range(0, 20_000) if o % 5_000]
    batches = [first, [(0, o, "new") for o in (5_000, 20_000)] + first[:300] + [(1, 7, "w0")] * 2, first]
    expected = {}
    for batch in batches:
        _capture(spark, topic, batch)
        stream = stream_topic(spark, topic, "t", columns=("value",))
        W.count_updates(stream, table, f"{scratch}/checkpoint")
        for p, o, w in batch:
            expected.setdefault((p, o), w)
    counts = {r.word: r["count"] for r in W.current_totals(table).collect()}
    words = list(expected.values())
    assert counts == {w: words.count(w) for w in set(words)}
    state = (spark.read.format("statestore").option("operatorId", 1).load(f"{scratch}/checkpoint")
             .select(F.length("value.groupState.seen").alias("bytes")))
    sizes = [r.bytes for r in state.collect()]
    # Two numbers per interval: one interval per stripe, and one more for each of the five gaps left.
    assert 0 < sum(sizes) <= 16 * (len(sizes) + 8)


def test_micro_batches_are_bounded(spark, scratch):
    """Files beyond the bound wait for the next batch; the totals stay the same, copies in other files included."""
    topic, table = f"{scratch}/topic", BatchTable(spark, f"{scratch}/updates")
    for records in ([(0, 1, "a b"), (0, 2, "a")], [(0, 2, "a"), (0, 3, "b")], [(1, 1, "c")]):
        _capture(spark, topic, records)
    W.count_updates(stream_topic(spark, topic, "t", columns=("value",), max_bytes_per_trigger=1), table, f"{scratch}/checkpoint")
    assert len(table.finished_batches()) >= 3
    assert {r.word: r["count"] for r in W.current_totals(table).collect()} == {"a": 2, "b": 2, "c": 1}


def test_batches_are_read_back_in_place(spark, scratch):
    """Rows are not dealt out by batch, which would put a large batch into one task."""
    table = BatchTable(spark, f"{scratch}/table")
    table.write_batch(spark.range(100), 0)
    read = table.read()
    assert read.count() == 100
    assert "hashpartitioning(batch_id" not in read._jdf.queryExecution().toString()
