"""Topics in the Kafka record schema, from a broker or from files.

A topic is a set of log records ``(key, value, topic, partition, offset,
timestamp, timestampType)``; one log record is identified by ``(topic,
partition, offset)``. Offline, a topic is a folder of parquet files in that
schema (a dump may capture the same log record more than once). With a broker,
the same functions read through Spark's Kafka source, which needs the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.storage import stored_bytes
from rivulet.sources.tables import TOPIC_RECORD_SCHEMA
from rivulet.streaming.offsets import once_each

RECORD_KEY = ["topic", "partition", "offset"]
RECORD_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]
#: Bytes of a dump's files for one task that holds records in memory. Payloads take some 20 times as much in memory.
PIECE_BYTES = 4 << 20
#: Bytes of files that one micro-batch reads, so that its tasks need no more memory on a longer topic.
BATCH_BYTES = 256 << 20


def dump_tasks(records: DataFrame) -> int:
    """How many tasks should share the records, by the size of the files they are read from."""
    return max(records.sparkSession.sparkContext.defaultParallelism, stored_bytes(records) // PIECE_BYTES)


def log_records(records: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per log record: repeated captures of a record collapse to one.

    A dump's copies of one log record are exact, so the record key plus the
    ``columns`` a job needs are deduplicated as whole rows. Hash partitioning
    on the record key satisfies the distinct's distribution, so the plan is
    one shuffle and a hash aggregate (a ``dropDuplicates`` would carry the
    binary payload through a sort-based ``first``). Producer retries are
    separate records (new offsets) and are kept. The number of tasks follows the
    size of the dump, since each task holds its records in memory.
    """
    wanted = records.columns if columns is None else list(columns)
    cols = list(dict.fromkeys([*RECORD_KEY, *wanted]))
    return records.select(*cols).repartition(dump_tasks(records), *RECORD_KEY).distinct()


def of_topic(records: DataFrame, topic: str | None) -> DataFrame:
    return records if topic is None else records.filter(F.col("topic") == F.lit(topic))


def read_topic(spark: SparkSession, path: str, topic: str | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Batch read of a file topic: distinct log records of ``topic``."""
    reader = spark.read.schema(TOPIC_RECORD_SCHEMA)
    return log_records(of_topic(reader.parquet(path), topic), columns)


def read_kafka(spark: SparkSession, brokers: str, topic: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """Batch read of a Kafka topic (requires the Kafka connector)."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .select(*RECORD_COLUMNS))


def stream_topic(spark: SparkSession, source: str, topic: str | None = None,
                 brokers: str | None = None,
                 starting_offsets: str = "earliest",
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = BATCH_BYTES,
                 dedupe_captures: bool = True,
                 columns: tuple[str, ...] | None = None) -> DataFrame:
    """Stream log records of ``topic`` in the Kafka record schema.

    With ``brokers`` the source is Kafka (``startingOffsets`` as given); the
    broker never repeats a record. Otherwise ``source`` is a folder of parquet
    files in the record schema, read by the file source; files present at the
    first start are all read, which is the ``earliest`` position. With
    ``dedupe_captures`` repeated captures of one log record are dropped by
    intervals of seen offsets (``once_each``); use it for dumps
    only. Jobs that store each record need no such state: they compare a
    batch with what they stored before (``BatchTable.new_records``).
    ``columns`` are kept beside the record's topic, partition and offset; all by default.
    A micro-batch reads up to ``max_files_per_trigger`` files if given, or else up to ``max_bytes_per_trigger``
    bytes of them, at least one file; None reads all that is there.
    """
    wanted = list(dict.fromkeys([*RECORD_KEY, *columns])) if columns is not None else RECORD_COLUMNS
    if brokers:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", brokers)
                .option("subscribe", topic or source)
                .option("startingOffsets", starting_offsets)
                .load()
                .select(*wanted))
    if starting_offsets != "earliest":
        raise ValueError("file topics start at the earliest record; use "
                         "rivulet.streaming.topics.start_after_end for 'latest'")
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    records = of_topic(reader.parquet(source), topic).select(*wanted)
    return once_each(records) if dedupe_captures else records


def publish_topic(records: DataFrame, path: str | None = None, topic: str | None = None,
                  brokers: str | None = None) -> None:
    """Write records in the Kafka record schema to a folder or a broker.

    To a folder the write replaces the folder's content, so re-running it
    after a failure never doubles records.
    """
    if brokers:
        # Kafka's sink has no column for timestamps; the broker sets them.
        (records.select("key", "value")
         .write.format("kafka")
         .option("kafka.bootstrap.servers", brokers)
         .option("topic", topic)
         .save())
        return
    records.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(path)
