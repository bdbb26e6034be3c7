"""The word-count application after its checkpoint is lost."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from rivulet.plans import streams, word_count_app
from rivulet.sources.tables import TOPIC_RECORD_SCHEMA, read_table
from rivulet.sources.topics import stream_topic
from rivulet.streaming.topics import COMMIT_SCHEMA


def expected(spark, folder) -> dict[str, int]:
    """The collection by plain Python."""
    commits = {}
    for r in read_table(spark, folder, "group_offsets").where("group_id = 'wc-app' and topic = 'wordstream'").collect():
        commits[r.partition] = max(commits.get(r.partition, (r.committed_at, r.offset)), (r.committed_at, r.offset))
    counts = Counter()
    for r in read_table(spark, folder, "stored_counts").where("word is not null").collect():
        counts[r.word] += r["count"] or 0
    records = {(r.partition, r.offset): r.value for r in read_table(spark, folder, "topic_records").where("topic = 'wordstream'").collect()}
    for (partition, offset), value in records.items():
        if value is not None and partition in commits and offset >= commits[partition][1]:
            counts.update(bytes(value).decode("utf-8", "replace").split(" "))
    return dict(counts)


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_collection_is_right_after_recovery(spark, sf0001, scratch, file_format):
    want = expected(spark, sf0001)
    for _ in range(2):  # the second run finds nothing new
        got = streams.word_count_app_recovery(spark, sf0001, file_format=file_format, state=f"{scratch}/sink")
        assert {r.word: r["count"] for r in got.collect()} == want


def test_recovery_goes_on_with_new_records(spark, scratch):
    def append(offsets):
        rows = [(None, b"a b", "t", 0, o, None, 0) for o in offsets]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")

    now = datetime.datetime(2026, 5, 5, tzinfo=datetime.timezone.utc)
    commits = spark.createDataFrame([("g", "t", 0, 3, now, None)], COMMIT_SCHEMA)
    stored = spark.createDataFrame([("1", "a", 10, now), ("2", "c", None, now)], "_id string, word string, count bigint, updated_at timestamp")
    totals = []
    append([1, 2, 3, 4])
    for start, sink in (("committed", "x"), ("earliest", "y"), ("latest", "z"), ("committed", "x"), ("latest", "z")):
        if len(totals) == 3:
            append([5, 4])
        snapshot = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{scratch}/topic")
        got = word_count_app.recover(spark, stream_topic(spark, f"{scratch}/topic", "t", dedupe_captures=False), snapshot, commits, stored,
                                     f"{scratch}/{sink}", "g", "t", start)
        totals.append({r.word: r["count"] for r in got.collect()})
    assert totals == [{"a": 12, "b": 2, "c": 0}, {"a": 14, "b": 4, "c": 0}, {"a": 10, "c": 0}, {"a": 13, "b": 3, "c": 0}, {"a": 11, "b": 1, "c": 0}]
