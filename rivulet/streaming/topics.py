"""Streaming topic jobs: subscribe, replay, consume as a group, archive,
mirror and forward.

Sinks are ``foreachBatch`` functions writing into ``BatchTable``s: a batch is
stored under its batch id and replaced when Spark replays it after a failure,
so output is exactly-once even though the callback may run more than once.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.ranking import blocked_prefix
from rivulet.functions.text import decode_utf8
from rivulet.operators.offset_ranges import merge_ranges, outside_ranges
from rivulet.sources.storage import BatchTable, path_exists
from rivulet.sources.topics import RECORD_COLUMNS, dump_tasks
from rivulet.streaming.runner import run_to_end

PUBLISHED_SCHEMA = ("topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, "
                    "timestampType int, source_offset bigint")
#: Begins the metadata of a commit that waits at a gap.
AHEAD = "ahead="
COMMIT_SCHEMA = ("group_id string, topic string, partition int, offset bigint, "
                 "committed_at timestamp, metadata string")


def start_after_end(spark: SparkSession, stream: DataFrame, snapshot: DataFrame,
                    marker_path: str) -> DataFrame:
    """The ``latest`` starting position for a file topic.

    At the first start the end offset of every partition is captured from
    ``snapshot`` (the topic as it is now) and stored beside the checkpoint;
    later starts reuse it. Only records after those offsets pass.
    """
    if not path_exists(spark, marker_path):
        (snapshot.groupBy("topic", "partition").agg(F.max("offset").alias("_end"))
         .write.parquet(marker_path))
    ends = spark.read.parquet(marker_path)
    joined = stream.join(ends, ["topic", "partition"], "left")
    return joined.filter(F.col("_end").isNull() | (F.col("offset") > F.col("_end"))).drop("_end")


def echo_in_offset_order(batch: DataFrame, line: str = "line") -> None:
    """Print ``line`` of every row on the executors, in offset order within
    each range of a topic partition's offsets; tasks share a large partition."""
    # Defined here so that it is shipped to executors by value.
    def print_lines(rows) -> None:
        for row in rows:
            print(row[0])

    (batch.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
     .select(line).foreachPartition(print_lines))


def subscribe_to_table(stream: DataFrame, table: BatchTable, checkpoint: str):
    """Store every record of the stream, in the record schema, exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_records(table.new_records(batch.select(*RECORD_COLUMNS), batch_id), batch_id)
    return run_to_end(stream.writeStream.foreachBatch(write), checkpoint)


def replay_text(stream: DataFrame, table: BatchTable, checkpoint: str, echo: bool = True):
    """Emit every record's text (partition, offset, value); no watermark, so
    nothing is late. With ``echo`` each value is printed untruncated."""
    texts = stream.select("partition", "offset", decode_utf8("value").alias("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = table.new_records(batch, batch_id).persist()
        if echo:
            echo_in_offset_order(batch.withColumn("line", F.coalesce(F.col("value"), F.lit("null"))))
        table.write_records(batch, batch_id)
        batch.unpersist()
    return run_to_end(texts.writeStream.foreachBatch(write), checkpoint)


def archive_batches(stream: DataFrame, table: BatchTable, checkpoint: str):
    """Append each micro-batch under its batch id (replays overwrite)."""
    rows = stream.select("partition", "offset", "value", "timestamp")

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_records(table.new_records(batch, batch_id), batch_id)
    return run_to_end(rows.writeStream.foreachBatch(write), checkpoint)


def append_to_format(stream: DataFrame, checkpoint: str, format_name: str, mode: str = "append", **options: str):
    """Append every micro-batch to any store that Spark has a batch writer for.

    The store may see a batch again if a run fails between its write and its checkpoint, so
    it needs a key by which it replaces rows, or readers that drop repeated ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(format_name).options(**options).mode(mode).save()
    return run_to_end(stream.writeStream.foreachBatch(write), checkpoint)


def publish_stream(stream: DataFrame, target_topic: str, table: BatchTable, checkpoint: str):
    """Publish a stream to a target topic, batch by batch, with gap-free offsets.

    Each batch's records are numbered in source order after those published before it.
    ``source_offset`` is stored too: it tells new records from copies that arrive later.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("partition", F.col("offset").alias("source_offset"), "value", "timestamp")
        fresh = table.new_records(rows, batch_id, "source_offset")
        numbered = blocked_prefix(fresh, ["partition"], "source_offset", F.lit(1), "sum", "_new")
        before = table.held_ranges(batch_id).groupBy("partition").agg(F.sum(F.expr("last - first + 1")).alias("_before"))
        table.write_records(numbered.join(before, "partition", "left").select(
            F.lit(target_topic).alias("topic"), "partition",
            (F.col("_new") + F.coalesce("_before", F.lit(0))).cast("bigint").alias("offset"),
            F.lit(None).cast("binary").alias("key"), "value", "timestamp", F.lit(0).cast("int").alias("timestampType"),
            "source_offset"), batch_id, "source_offset")
    return run_to_end(stream.writeStream.foreachBatch(write), checkpoint)


def group_commits(commits: DataFrame, commit_log: BatchTable | None) -> DataFrame:
    """Commit history of all groups: the stored commits plus our own."""
    if commit_log is None or not path_exists(commits.sparkSession, commit_log.commits_path):
        return commits
    return commits.unionByName(commit_log.read(COMMIT_SCHEMA).select(*commits.columns))


def _start_positions(history: DataFrame, snapshot: DataFrame | None, without_commit: str) -> DataFrame:
    """partition, start, ahead: where a group starts, and the offsets behind the start that it has read already.

    The latest commit counts, the larger offset of two at the same time.
    """
    commits = history.groupBy("partition").agg(F.max(F.struct("committed_at", "offset", "metadata")).alias("c"))
    starts = commits.select("partition", F.col("c.offset").alias("start"),
                            F.when(F.startswith("c.metadata", F.lit(AHEAD)), F.substring("c.metadata", len(AHEAD) + 1, 1 << 30)).alias("ahead"))
    if snapshot is None:
        return starts
    edge = F.max("offset") + 1 if without_commit == "latest" else F.min("offset")
    return (starts.join(snapshot.groupBy("partition").agg(edge.alias("edge")), "partition", "full")
            .select("partition", F.coalesce("start", "edge").alias("start"), "ahead"))


def _read_ahead(starts: DataFrame) -> DataFrame:
    """The ranges of offsets that a group read beyond its start."""
    ranges = starts.select("partition", F.explode(F.split("ahead", ",")).alias("range"))
    first, last = (F.split_part("range", F.lit("-"), F.lit(i)).cast("bigint") for i in (1, 2))
    return ranges.select("partition", first.alias("first"), last.alias("last"))


def _next_positions(starts: DataFrame, held: DataFrame, in_order: bool) -> DataFrame:
    """partition, offset, metadata: the first offset not read, and the ranges read beyond it."""
    read = merge_ranges(held.unionByName(_read_ahead(starts))).join(starts.select("partition", "start"), "partition", "left")
    begin = F.coalesce("start", F.lit(0))
    reached = F.max("last") if in_order else F.max(F.when(F.col("first") <= begin, F.col("last")))
    ends = read.groupBy("partition").agg(F.greatest(F.max(begin), reached + 1).alias("offset"),
                                         F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
    beyond = F.transform(F.filter("ranges", lambda r: r["first"] > F.col("offset")), lambda r: F.concat_ws("-", r["first"], r["last"]))
    return ends.select("partition", "offset", F.when(F.size(beyond) > 0, F.concat(F.lit(AHEAD), F.array_join(beyond, ","))).alias("metadata"))


def consume_as_group(spark: SparkSession, stream: DataFrame, commits: DataFrame, group_id: str,
                     topic: str, sink: BatchTable, commit_log: BatchTable, checkpoint: str,
                     without_commit: str = "latest", echo: bool = False,
                     line_prefix: str = "Received message: ", snapshot: DataFrame | None = None, in_order: bool = False,
                     result: Callable[[DataFrame], DataFrame] | None = None):
    """Consume ``topic`` as member of ``group_id`` from its committed position.

    Start offsets are the group's latest commit per partition (from the stored history and this job's own commit
    log). ``snapshot``, the topic as it is now, gives partitions without a commit their start: its
    first record or its end, as ``without_commit`` says. Without a snapshot they start at offset 0 or are left out.

    After each batch the group commits, per partition, the first offset that it hasn't read. Files of a topic may
    bring records out of order, so a commit waits at a gap, and its metadata names the ranges read beyond it: a later
    run, even with a new checkpoint, reads the gap's records when they come and nothing twice. A broker keeps
    each partition in order; with ``in_order`` its gaps are final and commits pass them. ``result`` makes what is
    stored of a batch's records, for example their word counts; by default the records are.
    """
    history = group_commits(commits, commit_log).filter(
        (F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(topic)))
    # Written once beside the checkpoint: a restart must not move them past records that
    # lie before the last commit but arrive later.
    starts_path = f"{checkpoint}-starts"
    if not path_exists(spark, f"{starts_path}/_SUCCESS"):
        _start_positions(history, snapshot, without_commit).write.mode("overwrite").parquet(starts_path)
    starts = spark.read.schema("partition int, start bigint, ahead string").parquet(starts_path)
    left_out = without_commit == "latest" and snapshot is None
    selected = stream.join(starts.select("partition", "start"), "partition", "inner" if left_out else "left")
    out = selected.where(F.col("offset") >= F.coalesce("start", F.lit(0))).select(
        "partition", "offset", "value", "timestamp", F.concat(F.lit(line_prefix), decode_utf8("value")).alias("line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = outside_ranges(sink.new_records(batch, batch_id), _read_ahead(starts)).persist()
        if echo:
            echo_in_offset_order(batch.withColumn("line", F.coalesce(F.col("line"), F.lit("null"))))
        sink.write_records(batch, batch_id, result=result and result(batch))
        now = datetime.datetime.now(datetime.timezone.utc)
        commit_log.write_batch(_next_positions(starts, sink.held_ranges(), in_order).select(
            F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition", "offset",
            F.lit(now).cast("timestamp").alias("committed_at"), "metadata"), batch_id)
        batch.unpersist()
    return run_to_end(out.writeStream.foreachBatch(write), checkpoint)


def forward(stream: DataFrame, table: BatchTable, checkpoint: str, columns: list[str]):
    """Stateless pass-through with no watermark: every row is kept as is."""
    return run_to_end(stream.select(*columns).writeStream.foreachBatch(table.write_batch), checkpoint)


def foreach_message(stream: DataFrame, callback: Callable, checkpoint: str):
    """Call ``callback(row)`` once per message on the executors.

    Uses ``writeStream.foreach`` (at-least-once if a task is retried). Returns
    the finished query and an accumulator holding the number of calls.
    """
    calls = stream.sparkSession.sparkContext.accumulator(0)

    # Defined here so that it is shipped to executors by value.
    class Deliver:
        def open(self, partition_id, epoch_id):
            return True

        def process(self, row):
            callback(row)
            calls.add(1)

        def close(self, error):
            if error:
                raise error

    query = run_to_end(stream.writeStream.foreach(Deliver()), checkpoint)
    return query, calls


def mirror_records(records: DataFrame, target_topic: str, block_size: int = 1 << 17) -> DataFrame:
    """Records re-addressed for a target topic: keyless, timestampType 0,
    partition kept, offsets renumbered 0, 1, 2, ... per partition in source
    order (a blocked prefix count, so a hot partition is numbered in parallel).
    """
    numbered = blocked_prefix(records.select("partition", "offset", "value", "timestamp"),
                              ["partition"], "offset", F.lit(1), "sum", "_new", block_size=block_size, tasks=dump_tasks(records))
    return numbered.select(
        F.lit(target_topic).alias("topic"), "partition", F.col("_new").cast("bigint").alias("offset"),
        F.lit(None).cast("binary").alias("key"), "value", "timestamp",
        F.lit(0).cast("int").alias("timestampType"))
