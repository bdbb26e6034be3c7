"""The streaming word-count application, submitted with ``spark-submit``.

It reads a topic in the Kafka record schema (from brokers, or from a folder of
parquet files in that schema), decodes values as UTF-8, counts words in
checkpointed state and keeps a stored counter collection exactly right:

    spark-submit --py-files rivulet.zip rivulet/plans/word_count_app.py \\
        --brokers kafka:9092 --topic wordstream --sink /shared/word_counts

The collection lives under ``--sink``: ``base/`` is a snapshot of counts the
collection started from (optional ``--stored`` documents), ``updates/`` holds
each micro-batch's changed words with their running totals under the batch
id, and ``checkpoint/`` is the streaming checkpoint bound to that table. A
stop, restart or replayed batch never adds an occurrence twice.

``--mode increment`` stores each batch's own counts instead of running
totals and keeps no per-word streaming state (for vocabularies too large for
a state store); readers then sum the batches. A sink keeps the mode it was
created with. Read the collection with ``current_collection``; ``--compact``
(or ``compact``) folds finished batches into a snapshot so reads stay cheap.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.counters import counter_read, merge_counts
from rivulet.session import build_session
from rivulet.sources.storage import BatchTable, VersionedTable, path_exists
from rivulet.sources.topics import read_topic, stream_topic
from rivulet.streaming import words as W
from rivulet.streaming.runner import start
from rivulet.streaming.topics import consume_as_group, start_after_end


def open_collection(spark: SparkSession, sink: str, stored: str | None = None) -> tuple[VersionedTable, BatchTable]:
    base = VersionedTable(spark, f"{sink}/base")
    if base.current_version() is None:
        if stored:
            seed = counter_read(spark.read.parquet(stored)).select("word", "count")
        else:
            seed = spark.createDataFrame([], "word string, count bigint")
        base.write(seed)
    return base, BatchTable(spark, f"{sink}/updates", owner=f"{sink}/checkpoint")


def sink_mode(spark: SparkSession, sink: str, mode: str | None = None) -> str:
    """The sink's mode ('replace' or 'increment'), recorded at creation."""
    path = f"{sink}/mode"
    if not path_exists(spark, path):
        spark.createDataFrame([(mode or "replace",)], "mode string").coalesce(1).write.parquet(path)
    found = spark.read.parquet(path).first()[0]
    if mode is not None and mode != found:
        raise ValueError(f"{sink} was created in {found} mode")
    return found


def _stream_counts(spark: SparkSession, sink: str, upto: int | None = None) -> DataFrame:
    """word, count contributed by the stream: the compacted snapshot plus the
    finished batches after it (only up to ``upto`` when given)."""
    _, table = open_collection(spark, sink)
    mode = sink_mode(spark, sink)
    snapshot = VersionedTable(spark, f"{sink}/snapshot")
    folded = -1
    parts = []
    if snapshot.current_version() is not None:
        folded = int(next(iter(snapshot.merged_batches())))
        parts.append(snapshot.read().withColumn("batch_id", F.lit(folded).cast("bigint")))
    later = table.read("word string, count bigint").filter(F.col("batch_id") > F.lit(folded))
    if upto is not None:
        later = later.filter(F.col("batch_id") <= F.lit(upto))
    parts.append(later.select("word", "count", "batch_id"))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if mode == "increment":
        return rows.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
    return rows.groupBy("word").agg(F.max_by("count", "batch_id").cast("bigint").alias("count"))


def current_collection(spark: SparkSession, sink: str) -> DataFrame:
    """word, count of the stored collection as of the last finished batch."""
    base, table = open_collection(spark, sink)
    if not table.finished_batches():
        return base.read()
    return merge_counts(base.read(), _stream_counts(spark, sink))


def compact(spark: SparkSession, sink: str) -> int | None:
    """Fold all finished batches into a new snapshot version.

    The snapshot records the last batch it covers; readers then read it plus
    the batches after it, pruned by the ``batch_id`` partition, so the rows they
    read stop growing with the age of the stream. Folded batches stay in place for
    readers that began before; expire their folders by age in the storage. Safe to run while the stream
    writes: batches finished after the listing stay outside the snapshot.
    Returns the last folded batch id (None when nothing is finished).
    """
    _, table = open_collection(spark, sink)
    done = table.finished_batches()
    if not done:
        return None
    last = done[-1]
    snapshot = VersionedTable(spark, f"{sink}/snapshot")
    if snapshot.current_version() is not None and int(next(iter(snapshot.merged_batches()))) >= last:
        return last
    snapshot.write(_stream_counts(spark, sink, upto=last), {str(last)})
    return last


def run(spark: SparkSession, topic: str, sink: str, brokers: str | None = None,
        folder: str | None = None, stored: str | None = None,
        processing_time: str | None = None, dedupe_captures: bool = False,
        mode: str = "replace", start_at: str = "earliest"):
    """Start (or resume) the application; returns the streaming query.

    ``start_at`` is ``earliest`` or ``latest`` and holds for the first start of a sink only.
    """
    if mode not in ("replace", "increment"):
        raise ValueError("mode is 'replace' or 'increment'")
    sink_mode(spark, sink, mode)
    _, table = open_collection(spark, sink, stored)
    stream = stream_topic(spark, folder or topic, topic=topic, brokers=brokers,
                          starting_offsets=start_at if brokers else "earliest", dedupe_captures=dedupe_captures, columns=("value",))
    if start_at == "latest" and not brokers:
        stream = start_after_end(spark, stream, read_topic(spark, folder, topic, []), f"{sink}/start")
    if mode == "replace":
        writer = W.running_counts(stream).writeStream.outputMode("update").foreachBatch(table.write_batch)
    else:
        def write(batch: DataFrame, batch_id: int) -> None:
            counts = W.stream_tokens(batch).groupBy("word").count()
            table.write_batch(counts.select("word", F.col("count").cast("bigint")), batch_id)
        writer = stream.writeStream.foreachBatch(write)
    return start(writer, f"{sink}/checkpoint", processing_time, name=f"word-count-{topic}")


def recover(spark: SparkSession, stream: DataFrame, snapshot: DataFrame, commits: DataFrame, stored: DataFrame, sink: str,
            group: str, topic: str, start_at: str = "committed", file_format: str = "orc",
            options: dict[str, str] | None = None) -> DataFrame:
    """Bring a stored collection up to date after the application's checkpoint was lost; returns word, count.

    The group's committed positions tell which records the stored counts hold already; ``start_at`` may
    also be ``earliest`` or ``latest``. ``snapshot`` is the topic as it is now. The collection is kept under
    ``sink`` in ``file_format``: the stored counts, and each batch's counts under its batch id, so a replayed batch
    adds nothing. A run with the same ``sink`` goes on after the last one and commits the group's next offsets there.
    """
    if start_at not in ("committed", "earliest", "latest"):
        raise ValueError("start_at is 'committed', 'earliest' or 'latest'")
    options = options or {}
    if not path_exists(spark, f"{sink}/base/_SUCCESS"):
        counter_read(stored).select("word", "count").write.format(file_format).options(**options).mode("overwrite").save(f"{sink}/base")
    base = spark.read.format(file_format).options(**options).schema("word string, count bigint").load(f"{sink}/base")
    checkpoint = f"{sink}/checkpoint"
    table = BatchTable(spark, f"{sink}/counts", checkpoint, file_format, options)
    consume_as_group(spark, stream, commits if start_at == "committed" else commits.where("false"), group, topic, table,
                     BatchTable(spark, f"{sink}/commits", checkpoint), checkpoint,
                     without_commit="earliest" if start_at == "earliest" else "latest", snapshot=snapshot,
                     result=lambda records: W.stream_tokens(records).groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return merge_counts(base, table.read("word string, count bigint"))


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--topic", required=True)
    p.add_argument("--sink", required=True, help="shared folder of the counter collection")
    p.add_argument("--brokers", help="Kafka bootstrap servers")
    p.add_argument("--folder", help="folder topic in the Kafka record schema (instead of brokers)")
    p.add_argument("--stored", help="parquet documents {word, count} to start the collection from")
    p.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '10 seconds'; "
                                                    "default: process what is available and stop")
    p.add_argument("--mode", choices=["replace", "increment"], default="replace",
                   help="store running totals per batch, or per-batch counts without word state")
    p.add_argument("--start", choices=["earliest", "latest"], default="earliest",
                   help="position of a new sink's first start")
    p.add_argument("--compact", action="store_true",
                   help="fold finished batches into the snapshot and exit")
    p.add_argument("--dedupe-captures", action="store_true",
                   help="drop repeated captures of one log record (for topic dumps)")
    args = p.parse_args(argv)
    if not (args.brokers or args.folder):
        p.error("give --brokers or --folder")
    spark = build_session("rivulet-word-count")
    if args.compact:
        compact(spark, args.sink)
        return
    query = run(spark, args.topic, args.sink, args.brokers, args.folder, args.stored,
                args.trigger, args.dedupe_captures, args.mode, args.start)
    query.awaitTermination()


if __name__ == "__main__":
    main()
