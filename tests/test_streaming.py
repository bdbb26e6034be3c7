"""Streaming jobs: batching laws, restarts, replays and exactly-once sinks."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.operators import counters
from rivulet.plans import clustering, graph, messages, streams
from rivulet.sources.storage import BatchTable, VersionedTable
from rivulet.sources.tables import TOPIC_RECORD_SCHEMA, read_table
from rivulet.sources.topics import stream_topic
from rivulet.streaming import topics as T
from rivulet.streaming import words as W
from tests.helpers import rows_of

RECORD = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def stage(spark, folder, messages_, partition=0, start=0, topic="wordstream"):
    """Append one file of records holding ``messages_`` at consecutive offsets."""
    import datetime
    ts = datetime.datetime(2026, 5, 4, tzinfo=datetime.timezone.utc)
    rows = [(None, None if m is None else m.encode(), topic, partition, start + i, ts, 0)
            for i, m in enumerate(messages_)]
    spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(folder)


def file_stream(spark, folder):
    return stream_topic(spark, folder, topic="wordstream", max_files_per_trigger=1)


def test_running_totals_small_case(spark, scratch):
    topic = f"{scratch}/topic"
    stage(spark, topic, ["red blue red"], start=0)
    stage(spark, topic, ["red green"], start=1)
    stage(spark, topic, ["blue red"], start=2)
    table = BatchTable(spark, f"{scratch}/updates", owner="q")
    W.count_updates(file_stream(spark, topic), table, f"{scratch}/ck")
    got = sorted((r.batch_id, r.word, r["count"]) for r in W.updates(table).collect())
    assert got == [(0, "blue", 1), (0, "red", 2), (1, "green", 1), (1, "red", 3), (2, "blue", 2), (2, "red", 4)]
    assert dict(rows_of(W.current_totals(table))) == {"red": 4, "blue": 2, "green": 1}
    # Restart on the same checkpoint with one new record: only it is counted.
    stage(spark, topic, ["green"], start=3)
    W.count_updates(file_stream(spark, topic), table, f"{scratch}/ck")
    assert [(r.batch_id, r.word, r["count"]) for r in W.updates(table).filter("batch_id = 3").collect()] == \
        [(3, "green", 2)]


def test_crash_after_sink_write_is_replayed_exactly(spark, scratch):
    topic = f"{scratch}/topic"
    for i, m in enumerate(["a b", "a", "b c", "a a"]):
        stage(spark, topic, [m], start=i)
    table = BatchTable(spark, f"{scratch}/updates", owner="q")
    fail = {"left": 1}

    def flaky(batch, batch_id):
        table.write_batch(batch, batch_id)
        if batch_id == 2 and fail["left"]:
            fail["left"] -= 1
            raise RuntimeError("made-up crash between the sink write and the checkpoint commit")

    writer = W.running_counts(file_stream(spark, topic)).writeStream.outputMode("update").foreachBatch(flaky)
    from rivulet.streaming.runner import run_to_end
    with pytest.raises(Exception):
        run_to_end(writer, f"{scratch}/ck")
    writer = W.running_counts(file_stream(spark, topic)).writeStream.outputMode("update").foreachBatch(flaky)
    run_to_end(writer, f"{scratch}/ck")
    assert dict(rows_of(W.current_totals(table))) == {"a": 4, "b": 2, "c": 1}


def test_batch_table_refuses_other_owner(spark, scratch):
    t1 = BatchTable(spark, f"{scratch}/t", owner="one")
    t1.write_batch(spark.createDataFrame([("x", 1)], "word string, count long"), 0)
    t2 = BatchTable(spark, f"{scratch}/t", owner="two")
    with pytest.raises(RuntimeError):
        t2.write_batch(spark.createDataFrame([("x", 1)], "word string, count long"), 0)


def test_full_topic_in_several_batches(spark, sf001, scratch):
    """The dump staged as three files (copies may fall in later files)."""
    dump = read_table(spark, sf001, "topic_records").withColumn(
        "_f", F.pmod(F.xxhash64("topic", "partition", "offset", "value"), F.lit(3)))
    for f in range(3):
        dump.filter(F.col("_f") == f).drop("_f").coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    table = BatchTable(spark, f"{scratch}/updates", owner="q")
    W.count_updates(file_stream(spark, f"{scratch}/topic"), table, f"{scratch}/ck")
    ups = W.updates(table).collect()
    assert len({r.batch_id for r in ups}) == 3
    want = dict(rows_of(messages.word_count(spark, sf001)))
    assert dict(rows_of(W.current_totals(table))) == want
    last = {}
    for r in sorted(ups, key=lambda r: r.batch_id):
        assert r["count"] > last.get(r.word, 0)
        last[r.word] = r["count"]


def test_increments_small_case_with_replay(spark, scratch):
    topic = f"{scratch}/topic"
    stage(spark, topic, ["red blue red"], start=0)
    stage(spark, topic, ["red green"], start=1)
    stage(spark, topic, ["red green"], start=1)  # a repeated capture in a later file
    stage(spark, topic, ["blue red"], start=2)
    table = BatchTable(spark, f"{scratch}/inc", owner="q")
    W.count_increments(file_stream(spark, topic), table, f"{scratch}/ck")
    assert dict(rows_of(W.increment_totals(table))) == {"red": 4, "blue": 2, "green": 1}
    # Drop the commit of the last batch: Spark replays it, and it overwrites itself.
    commits = sorted(int(n) for n in os.listdir(f"{scratch}/ck/commits") if n.isdigit())
    os.remove(f"{scratch}/ck/commits/{commits[-1]}")
    crc = f"{scratch}/ck/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    W.count_increments(file_stream(spark, topic), table, f"{scratch}/ck")
    assert dict(rows_of(W.increment_totals(table))) == {"red": 4, "blue": 2, "green": 1}


def test_stream_word_count_matches_batch(spark, sf001):
    want = dict(rows_of(messages.word_count(spark, sf001)))
    assert dict(rows_of(streams.stream_word_count_increments(spark, sf001))) == want
    assert dict(rows_of(streams.stream_word_count(spark, sf001))) == want
    assert dict(rows_of(streams.topic_replay_word_count(spark, sf001))) == want


def test_upsert_collection(spark, sf001):
    base = Counter(dict((w, c) for w, c, _ in rows_of(messages.counter_read(spark, sf001))))
    base.update(dict(rows_of(messages.word_count(spark, sf001))))
    assert dict(rows_of(streams.word_count_stream_upsert(spark, sf001))) == dict(base)


def test_subscribe_and_archive_hold_each_record_once(spark, sf001):
    want = {(r.partition, r.offset) for r in messages.word_records(spark, sf001, columns=()).collect()}
    sub = streams.topic_subscribe_from_start(spark, sf001).collect()
    assert len(sub) == len(want) and {(r.partition, r.offset) for r in sub} == want
    arch = streams.topic_archive_batches(spark, sf001).collect()
    assert len(arch) == len(want) and {(r.partition, r.offset) for r in arch} == want


def test_latest_start_sees_only_new_records(spark, scratch):
    topic = f"{scratch}/topic"
    stage(spark, topic, ["old"], start=0)
    snapshot = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(topic)
    first = T.start_after_end(spark, file_stream(spark, topic), snapshot, f"{scratch}/start")
    table = BatchTable(spark, f"{scratch}/out")
    T.subscribe_to_table(first, table, f"{scratch}/ck")
    stage(spark, topic, ["new"], start=1)
    again = T.start_after_end(spark, file_stream(spark, topic), snapshot, f"{scratch}/start")
    T.subscribe_to_table(again, table, f"{scratch}/ck")
    got = [bytes(r.value).decode() for r in table.read().collect()]
    assert got == ["new"]


def test_resume_from_group_commits_exactly_once(spark, scratch):
    import datetime
    topic = f"{scratch}/topic"
    stage(spark, topic, ["m0", "m1", "m2", "m3"], partition=0, start=10)
    stage(spark, topic, ["n0", "n1"], partition=1, start=0)
    now = datetime.datetime(2026, 5, 5, tzinfo=datetime.timezone.utc)
    commits = spark.createDataFrame(
        [("g", "wordstream", 0, 12, now, None), ("g", "wordstream", 0, 11, now - datetime.timedelta(1), None),
         ("other", "wordstream", 1, 1, now, None)],
        "group_id string, topic string, partition int, offset bigint, committed_at timestamp, metadata string")
    sink = BatchTable(spark, f"{scratch}/sink")
    log = BatchTable(spark, f"{scratch}/log")
    T.consume_as_group(spark, file_stream(spark, topic), commits, "g", "wordstream", sink, log,
                       f"{scratch}/ck", without_commit="earliest")
    stage(spark, topic, ["m4"], partition=0, start=14)
    T.consume_as_group(spark, file_stream(spark, topic), commits, "g", "wordstream", sink, log,
                       f"{scratch}/ck", without_commit="earliest")
    got = sorted((r.partition, r.offset) for r in sink.read().collect())
    assert got == [(0, 12), (0, 13), (0, 14), (1, 0), (1, 1)]
    latest = {r.partition: r.offset for r in log.read().groupBy("partition").agg(F.max("offset").alias("offset")).collect()}
    assert latest == {0: 15, 1: 2}
    # A new consumer of the same group (fresh checkpoint) resumes after the commits.
    sink2 = BatchTable(spark, f"{scratch}/sink2")
    T.consume_as_group(spark, file_stream(spark, topic), commits, "g", "wordstream", sink2, log,
                       f"{scratch}/ck2", without_commit="latest")
    assert sink2.read("partition int, offset bigint, value binary, timestamp timestamp, line string").count() == 0


def test_tail_from_commits(spark, sf001):
    con_rows = read_table(spark, sf001, "group_offsets").filter(
        "group_id = 'console-tail' and topic = 'wordstream'").collect()
    latest = {}
    for r in con_rows:
        key = (r.committed_at, r.offset)
        if r.partition not in latest or key > latest[r.partition]:
            latest[r.partition] = key
    recs = messages.word_records(spark, sf001, columns=()).collect()
    want = sorted((r.partition, r.offset) for r in recs
                  if r.partition in latest and r.offset >= latest[r.partition][1])
    got = streams.consumer_group_tail(spark, sf001).collect()
    assert sorted((r.partition, r.offset) for r in got) == want
    assert all(r.line is None or r.line.startswith("Received message: ") for r in got)


def test_mirror_offsets_are_dense_and_ordered(spark, sf001):
    src = messages.word_records(spark, sf001, columns=None).collect()
    out = streams.topic_mirror(spark, sf001).collect()
    assert len(out) == len(src)
    by_part = {}
    for r in out:
        by_part.setdefault(r.partition, []).append(r)
    srcs = {}
    for r in src:
        srcs.setdefault(r.partition, []).append(r)
    for p, rows in by_part.items():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == list(range(len(rows)))
        ordered = sorted(srcs[p], key=lambda r: r.offset)
        assert [(r.value, r.timestamp) for r in rows] == [(r.value, r.timestamp) for r in ordered]
        assert all(r.key is None and r.timestampType == 0 and r.topic == "wordstream-copy" for r in rows)


def test_stream_scoring_matches_batch(spark, sf001):
    got = {r.probe_id: r.prediction for r in streams.kmeans_stream_scoring(spark, sf001).collect()}
    want = {r.probe_id: r.prediction for r in clustering.kmeans_predict_probes(spark, sf001).collect()}
    assert got == want
    edges = streams.stream_edge_scoring(spark, sf001)
    assert edges.count() == read_table(spark, sf001, "edges").count()
    bad = edges.filter((F.col("prediction") != F.when(F.col("probability") > 0.5, 1).otherwise(0))).count()
    assert bad == 0


def test_callback_sees_every_record(spark, sf001):
    row = streams.message_callback_sink(spark, sf001).first()
    assert row.deliveries == row.records


def test_windowed_counts_bounded(spark, sf001):
    rows = streams.windowed_word_count_watermark(spark, sf001).collect()
    hourly = {(r.window_start, r.word): r["count"] for r in messages.hourly_word_count(spark, sf001).collect()}
    assert rows
    for r in rows:
        assert (r.window_end - r.window_start).total_seconds() == 3600
        assert r["count"] <= hourly[(r.window_start, r.word)]


def test_word_count_app_resumes(spark, scratch):
    from rivulet.plans import word_count_app as app
    topic = f"{scratch}/topic"
    stage(spark, topic, ["red blue red"], start=0)
    stored = f"{scratch}/stored"
    spark.createDataFrame([("1", "red", 10, None), ("2", "red", None, None), ("3", "gold", 1, None)],
                          "_id string, word string, count long, updated_at timestamp").write.parquet(stored)
    q = app.run(spark, "wordstream", f"{scratch}/sink", folder=topic, stored=stored)
    q.awaitTermination()
    stage(spark, topic, ["red green"], start=1)
    q = app.run(spark, "wordstream", f"{scratch}/sink", folder=topic, stored=stored)
    q.awaitTermination()
    got = dict(rows_of(app.current_collection(spark, f"{scratch}/sink")))
    assert got == {"red": 13, "blue": 1, "green": 1, "gold": 1}


def test_word_count_app_increment_mode(spark, scratch):
    from rivulet.plans import word_count_app as app
    topic = f"{scratch}/topic"
    stage(spark, topic, ["red blue red"], start=0)
    app.run(spark, "wordstream", f"{scratch}/sink", folder=topic, mode="increment").awaitTermination()
    stage(spark, topic, ["red green"], start=1)
    app.run(spark, "wordstream", f"{scratch}/sink", folder=topic, mode="increment").awaitTermination()
    assert dict(rows_of(app.current_collection(spark, f"{scratch}/sink"))) == {"red": 3, "blue": 1, "green": 1}
    with pytest.raises(ValueError):
        app.run(spark, "wordstream", f"{scratch}/sink", folder=topic, mode="replace")


@pytest.mark.parametrize("mode", ["replace", "increment"])
def test_compaction_keeps_the_collection(spark, scratch, mode):
    from rivulet.plans import word_count_app as app
    topic, sink = f"{scratch}/topic", f"{scratch}/sink"
    stage(spark, topic, ["red blue red"], start=0)
    stage(spark, topic, ["red green"], start=1)
    q = app.run(spark, "wordstream", sink, folder=topic, mode=mode)
    q.awaitTermination()
    last = app.compact(spark, sink)
    assert last is not None and app.compact(spark, sink) == last
    assert dict(rows_of(app.current_collection(spark, sink))) == {"red": 3, "blue": 1, "green": 1}
    stage(spark, topic, ["blue red"], start=2)
    app.run(spark, "wordstream", sink, folder=topic, mode=mode).awaitTermination()
    assert dict(rows_of(app.current_collection(spark, sink))) == {"red": 4, "blue": 2, "green": 1}
    app.compact(spark, sink)
    assert dict(rows_of(app.current_collection(spark, sink))) == {"red": 4, "blue": 2, "green": 1}


def test_counter_compaction_matches_upsert(spark, sf001):
    assert rows_of(streams.counter_compaction(spark, sf001)) == rows_of(streams.word_count_stream_upsert(spark, sf001))


FOLDER_JOBS = ["topic_subscribe_from_start", "topic_replay_earliest", "stream_word_count", "stream_word_count_increments",
               "topic_replay_word_count", "word_count_stream_upsert", "counter_compaction", "topic_publish_stream",
               "consumer_group_tail", "topic_resume_ingest", "message_callback_sink", "kmeans_stream_scoring",
               "stream_edge_scoring"]


@pytest.fixture(scope="module")
def split_tables(spark, sf0001):
    """The smallest tables, each as a folder of several part files."""
    folder = tempfile.mkdtemp(prefix="rivulet-test-")
    for name in ("topic_records", "group_offsets", "stored_counts", "points", "probe_points", "edges"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", FOLDER_JOBS)
def test_tables_as_folders_of_files(spark, sf0001, split_tables, name):
    job = getattr(streams, name)
    one, many = rows_of(job(spark, sf0001)), rows_of(job(spark, split_tables))
    assert one and len(one) == len(many)
    if name != "stream_edge_scoring":  # the order of sums moves a fit's last digits
        assert one == many


def test_restart_between_files_with_mixed_offsets(spark, scratch):
    topic = f"{scratch}/topic"
    commits = spark.createDataFrame([], "group_id string, topic string, partition int, offset bigint, "
                                        "committed_at timestamp, metadata string")
    sink, log = BatchTable(spark, f"{scratch}/sink"), BatchTable(spark, f"{scratch}/log")
    for offsets in ([0, 2, 4], [1, 3, 5, 4]):
        for o in offsets:
            stage(spark, topic, [f"m{o}"], start=o)
        T.consume_as_group(spark, file_stream(spark, topic), commits, "g", "wordstream", sink, log,
                           f"{scratch}/ck", without_commit="earliest")
    assert sorted(r.offset for r in sink.read().collect()) == [0, 1, 2, 3, 4, 5]


def test_commits_wait_at_gaps_and_never_fall(spark, scratch):
    topic = f"{scratch}/topic"
    commits = spark.createDataFrame([], T.COMMIT_SCHEMA)
    log, stored, positions = BatchTable(spark, f"{scratch}/log"), [], []
    for run, offsets in enumerate(([0, 2, 4], [1], [3, 7, 4])):
        for o in offsets:
            stage(spark, topic, [f"m{o}"], start=o)
        # Every run has a new checkpoint, sink and log: only the commits tell what was read.
        sink = BatchTable(spark, f"{scratch}/sink{run}")
        log = BatchTable(spark, f"{scratch}/log{run}")
        T.consume_as_group(spark, file_stream(spark, topic), commits, "g", "wordstream", sink, log, f"{scratch}/ck{run}",
                           without_commit="earliest")
        stored += [r.offset for r in sink.read().collect()]
        commits = commits.unionByName(log.read().select(*commits.columns))
        positions.append(max((r.committed_at, r.offset, r.metadata) for r in log.read().collect())[1:])
    assert sorted(stored) == [0, 1, 2, 3, 4, 7]
    assert positions == [(1, "ahead=2-2,4-4"), (3, "ahead=4-4"), (5, "ahead=7-7")]


def test_published_offsets_continue(spark, scratch):
    topic, table = f"{scratch}/topic", BatchTable(spark, f"{scratch}/live")
    for first, texts in ((3, ["a", "b"]), (4, ["b"]), (9, ["c"])):  # a later copy of offset 4, then a gap
        stage(spark, topic, texts, start=first)
        T.publish_stream(file_stream(spark, topic), "live", table, f"{scratch}/ck")
    got = sorted((r.offset, bytes(r.value).decode()) for r in table.read().collect())
    assert got == [(0, "a"), (1, "b"), (2, "c")]


def test_append_to_any_format(spark, scratch):
    stage(spark, f"{scratch}/topic", ["a", "b"], start=0)
    T.append_to_format(file_stream(spark, f"{scratch}/topic").selectExpr("cast(value as string) value"), f"{scratch}/ck",
                       "json", path=f"{scratch}/out")
    assert rows_of(spark.read.json(f"{scratch}/out")) == [("a",), ("b",)]


def test_late_record_is_dropped(spark, scratch):
    """A record far behind the watermark, two batches after it moved, is not counted."""
    import datetime

    topic, table = f"{scratch}/topic", BatchTable(spark, f"{scratch}/windows")
    noon = datetime.datetime(2026, 5, 5, 12, tzinfo=datetime.timezone.utc)
    for i, (hours, word) in enumerate([(0, "old"), (5, "new"), (6, "new"), (0, "old"), (12, "end"), (13, "end")]):
        rows = [(None, bytearray(word.encode()), "wordstream", 0, i, noon + datetime.timedelta(hours=hours), 0)]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        stream = spark.readStream.schema(TOPIC_RECORD_SCHEMA).parquet(topic)
        W.windowed_counts(stream, table, f"{scratch}/ck")
    assert {r["word"]: r["count"] for r in table.read().where("word = 'old'").collect()} == {"old": 1}


def test_second_writer_of_a_version_fails(spark, scratch):
    from rivulet.sources.storage import VersionedTable

    table = VersionedTable(spark, f"{scratch}/versions")
    rows = spark.createDataFrame([(1,)], "n int")
    table.write(rows)
    table._claim(1)  # another writer has begun the next version
    with pytest.raises(RuntimeError, match="being written"):
        table.write(rows)
