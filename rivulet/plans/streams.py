"""Streaming jobs over the topic dump and the model tables.

Each job reads its input as a stream with Spark's file source (a Kafka
broker works the same way through ``rivulet.sources.topics.stream_topic``),
runs until all available input is processed, and returns the stored result
read back as a batch DataFrame. Checkpoints and sinks live in a fresh folder
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import counters
from rivulet.operators.clustering import Clustering
from rivulet.operators.edges import direction_label
from rivulet.plans import clustering as clustering_plans
from rivulet.plans import graph as graph_plans
from rivulet.plans.messages import WORD_TOPIC, word_records
from rivulet.session import work_path
from rivulet.sources.storage import BatchTable, VersionedTable
from rivulet.sources.tables import SCHEMAS, read_table, stream_path
from rivulet.sources.topics import BATCH_BYTES, RECORD_COLUMNS, of_topic, publish_topic, stream_topic
from rivulet.streaming import topics as T
from rivulet.streaming import words as W
from rivulet.streaming.runner import run_to_end

def topic_stream(spark: SparkSession, base_dir: str, topic: str | None = WORD_TOPIC,
                 dedupe_captures: bool = True, columns: tuple[str, ...] | None = None,
                 batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """The topic dump as a stream from the earliest record.

    Jobs that keep what they have stored compare with it instead of ``dedupe_captures``.
    """
    return stream_topic(spark, stream_path(base_dir, "topic_records"), topic=topic, dedupe_captures=dedupe_captures,
                        columns=columns, max_bytes_per_trigger=batch_bytes)


def _table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[name]).parquet(stream_path(base_dir, name))


def topic_subscribe(spark: SparkSession, base_dir: str, starting_offsets: str = "latest") -> DataFrame:
    """Store the topic's records from a position on; the latest one sees only records that come after the first start."""
    root = work_path(spark, "topic_subscribe")
    stream = topic_stream(spark, base_dir, dedupe_captures=False)
    if starting_offsets == "latest":
        stream = T.start_after_end(spark, stream, word_records(spark, base_dir, columns=()), f"{root}/start")
    table = BatchTable(spark, f"{root}/records", owner=f"{root}/checkpoint")
    T.subscribe_to_table(stream, table, f"{root}/checkpoint")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS["topic_records"].fields)
    return table.read(ddl).select(*RECORD_COLUMNS)


def topic_subscribe_from_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all records that the topic holds."""
    return topic_subscribe(spark, base_dir, "earliest")


def topic_replay_earliest(spark: SparkSession, base_dir: str, echo: bool = True) -> DataFrame:
    root = work_path(spark, "topic_replay_earliest")
    table = BatchTable(spark, f"{root}/replay")
    T.replay_text(topic_stream(spark, base_dir, dedupe_captures=False), table, f"{root}/checkpoint", echo=echo)
    return table.read("partition int, offset bigint, value string").select("partition", "offset", "value").orderBy("partition", "offset")


def _counted(spark: SparkSession, base_dir: str, name: str, restarts: int = 0) -> BatchTable:
    root = work_path(spark, name)
    table = BatchTable(spark, f"{root}/updates", owner=f"{root}/checkpoint")
    for _ in range(restarts + 1):
        W.count_updates(topic_stream(spark, base_dir, columns=("value",)), table, f"{root}/checkpoint")
    return table


def stream_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.current_totals(_counted(spark, base_dir, "stream_word_count"))


def stream_count_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.updates(_counted(spark, base_dir, "stream_count_updates"))


def stream_word_count_increments(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time word counts from per-batch increments (no word-count state)."""
    root = work_path(spark, "stream_word_count_increments")
    table = BatchTable(spark, f"{root}/increments", owner=f"{root}/checkpoint")
    W.count_increments(topic_stream(spark, base_dir, columns=("value",)), table, f"{root}/checkpoint")
    return W.increment_totals(table)


def topic_replay_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay from the earliest record into checkpointed counts; the job is
    restarted once on the same checkpoint, which must add nothing."""
    return W.current_totals(_counted(spark, base_dir, "topic_replay_word_count", restarts=1))


def word_count_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored collection kept exact: base snapshot of the stored documents
    plus the stream's running totals stored per batch."""
    root = work_path(spark, "word_count_stream_upsert")
    base = VersionedTable(spark, f"{root}/base")
    base.write(counters.counter_read(read_table(spark, base_dir, "stored_counts")).select("word", "count"))
    table = BatchTable(spark, f"{root}/updates", owner=f"{root}/checkpoint")
    W.count_updates(topic_stream(spark, base_dir, columns=("value",)), table, f"{root}/checkpoint")
    return W.collection_with_stream(base.read(), table)


def counter_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the word-count application on the topic, fold its finished batches
    into a snapshot, and read the stored collection back from the snapshot.

    The collection is the stored documents' counts plus the topic's counts,
    the same as the streaming upsert, now read without scanning old batches.
    """
    from rivulet.plans import word_count_app as app
    sink = work_path(spark, "counter_compaction")
    app.run(spark, WORD_TOPIC, sink, folder=stream_path(base_dir, "topic_records"),
            stored=f"{base_dir}/stored_counts.parquet", dedupe_captures=True).awaitTermination()
    app.compact(spark, sink)
    return app.current_collection(spark, sink)


def word_count_app_recovery(spark: SparkSession, base_dir: str, start_at: str = "committed", file_format: str = "orc",
                            state: str | None = None) -> DataFrame:
    """The stored collection after a restart from the group's committed positions, kept outside Parquet."""
    from rivulet.plans import word_count_app as app
    return app.recover(spark, topic_stream(spark, base_dir, dedupe_captures=False),
                       of_topic(read_table(spark, base_dir, "topic_records"), WORD_TOPIC), read_table(spark, base_dir, "group_offsets"),
                       read_table(spark, base_dir, "stored_counts"), state or work_path(spark, "word_count_app_recovery"),
                       "wc-app", WORD_TOPIC, start_at, file_format)


def topic_archive_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "topic_archive_batches")
    table = BatchTable(spark, f"{root}/archive", owner=f"{root}/checkpoint")
    T.archive_batches(topic_stream(spark, base_dir, dedupe_captures=False), table, f"{root}/checkpoint")
    return table.read("partition int, offset bigint, value binary, timestamp timestamp").select(
        "partition", "offset", "value", "timestamp", "batch_id")


def topic_mirror(spark: SparkSession, base_dir: str, target: str = "wordstream-copy") -> DataFrame:
    """Publish the topic, keyless, to a new file topic (replaced as a whole,
    so a rerun after a failure does not double records)."""
    path = f"{work_path(spark, 'topic_mirror')}/{target}"
    publish_topic(T.mirror_records(word_records(spark, base_dir, columns=("value", "timestamp")), target), path)
    return spark.read.parquet(path).select("topic", "partition", "offset", "key", "value",
                                           "timestamp", "timestampType")


def topic_publish_stream(spark: SparkSession, base_dir: str, target: str = "wordstream-live") -> DataFrame:
    """Publish the topic continuously to a target topic whose offsets have no gaps."""
    root = work_path(spark, "topic_publish_stream")
    table = BatchTable(spark, f"{root}/{target}", owner=f"{root}/checkpoint")
    T.publish_stream(topic_stream(spark, base_dir, dedupe_captures=False), target, table, f"{root}/checkpoint")
    return table.read(T.PUBLISHED_SCHEMA).select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def _consume(spark: SparkSession, base_dir: str, group: str, without_commit: str, echo: bool,
             name: str, state: str | None) -> BatchTable:
    root = state or work_path(spark, name)
    sink = BatchTable(spark, f"{root}/records", owner=f"{root}/{group}/checkpoint")
    log = BatchTable(spark, f"{root}/{group}/commits", owner=f"{root}/{group}/checkpoint")
    T.consume_as_group(spark, topic_stream(spark, base_dir, dedupe_captures=False), read_table(spark, base_dir, "group_offsets"),
                       group, WORD_TOPIC, sink, log, f"{root}/{group}/checkpoint",
                       without_commit=without_commit, echo=echo,
                       snapshot=of_topic(read_table(spark, base_dir, "topic_records"), WORD_TOPIC))
    return sink


def consumer_group_tail(spark: SparkSession, base_dir: str, group: str = "console-tail",
                        state: str | None = None) -> DataFrame:
    """Print and return the group's messages. A run with the same ``state`` folder goes on after the last one."""
    sink = _consume(spark, base_dir, group, "latest", True, "consumer_group_tail", state)
    return sink.read("partition int, offset bigint, value binary, timestamp timestamp, line string").select(
        "partition", "offset", "line")


def topic_resume_ingest(spark: SparkSession, base_dir: str, group: str = "archiver",
                        state: str | None = None) -> DataFrame:
    """Store the group's records, each once. A run with the same ``state`` folder goes on after the last one."""
    sink = _consume(spark, base_dir, group, "earliest", False, "topic_resume_ingest", state)
    return sink.read("partition int, offset bigint, value binary, timestamp timestamp, line string").select(
        "partition", "offset", "value", "timestamp")


def windowed_word_count_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "windowed_word_count_watermark")
    table = BatchTable(spark, f"{root}/windows", owner=f"{root}/checkpoint")
    # One batch: files of a dump overlap in time, and a watermark between them would drop records that were in time.
    raw = topic_stream(spark, base_dir, dedupe_captures=False, columns=("value", "timestamp"), batch_bytes=None)
    W.windowed_counts(raw, table, f"{root}/checkpoint")
    return table.read("window_start timestamp, window_end timestamp, word string, count bigint").select(
        "window_start", "window_end", "word", "count")


def message_callback_sink(spark: SparkSession, base_dir: str, callback=None) -> DataFrame:
    """Hand every message to ``callback`` on the executors, once per message.

    The default callback prints ``Received message: <text>``. Returns one row:
    the calls counted by the writers and the number of log records.
    """
    if callback is None:
        def callback(row):
            value = row["value"]
            text = "null" if value is None else bytes(value).decode("utf-8", "replace")
            print("Received message: " + text)
    root = work_path(spark, "message_callback_sink")
    _, calls = T.foreach_message(topic_stream(spark, base_dir), callback, f"{root}/checkpoint")
    return word_records(spark, base_dir, columns=()).agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(int(calls.value)).cast("bigint").alias("deliveries"), "records")


def kmeans_stream_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score probe points arriving as a stream with the saved clustering."""
    fitted = clustering_plans.fit_points(spark, base_dir)
    model = Clustering.load(fitted.model_path)
    root = work_path(spark, "kmeans_stream_scoring")
    scored = model.assign(_table_stream(spark, base_dir, "probe_points"), "prediction").select(
        "probe_id", "received_at", "prediction")
    table = BatchTable(spark, f"{root}/scores", owner=f"{root}/checkpoint")
    run_to_end(scored.writeStream.foreachBatch(table.write_batch), f"{root}/checkpoint")
    return table.read("probe_id bigint, received_at timestamp, prediction int").select(
        "probe_id", "received_at", "prediction")


def stream_edge_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every edge row arriving as a stream with the saved direction model."""
    trained = graph_plans.run_direction_classifier(spark, read_table(spark, base_dir, "edges"))
    model = PipelineModel.load(trained.model_path)
    root = work_path(spark, "stream_edge_scoring")
    edges = _table_stream(spark, base_dir, "edges").withColumn("label", direction_label().cast("double"))
    scored = model.transform(edges).select(
        "src", "dst", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"))
    table = BatchTable(spark, f"{root}/scores", owner=f"{root}/checkpoint")
    run_to_end(scored.writeStream.foreachBatch(table.write_batch), f"{root}/checkpoint")
    return table.read("src bigint, dst bigint, label int, probability double, prediction int").select(
        "src", "dst", "label", "probability", "prediction")
