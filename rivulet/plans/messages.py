"""Batch jobs over a topic dump (``topic_records``) and stored text.

Each function takes a session and the folder holding the tables and returns a
DataFrame. Topic ``wordstream`` is the word-count topic.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import consumers, counters, topic_audit, words
from rivulet.session import work_path
from rivulet.sources.storage import VersionedTable
from rivulet.sources.tables import read_table, table_path
from rivulet.sources.topics import log_records, of_topic

WORD_TOPIC = "wordstream"


def topic_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def word_records(spark: SparkSession, base_dir: str, topic: str | None = WORD_TOPIC,
                 where=None, columns: tuple[str, ...] | None = ("value",)) -> DataFrame:
    """Distinct log records of ``topic`` (all topics when None): the record
    key plus ``columns`` (all columns when None).

    ``where`` filters dump rows before repeated captures are collapsed; copies
    are exact, so this is equivalent and lets the scan skip data.
    """
    dump = of_topic(topic_dump(spark, base_dir), topic)
    return log_records(dump if where is None else dump.filter(where), columns)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.word_count(word_records(spark, base_dir))


def decode_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.decode_payload(word_records(spark, base_dir, topic=None))


def message_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.message_tokens(word_records(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.top_words(word_count(spark, base_dir), 20)


def document_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("text")
    return words.text_word_count(docs, "text")


def word_count_whitespace_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.whitespace_word_count(word_records(spark, base_dir))


def hourly_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.hourly_word_count(word_records(spark, base_dir, columns=("value", "timestamp")))


def trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty words of each day that gained most over the day before."""
    return words.trending_words(word_records(spark, base_dir, columns=("value", "timestamp")), 20)


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.approx_distinct_words(word_records(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return words.approx_top_words(word_records(spark, base_dir))


# --- topic audits -----------------------------------------------------------

def topic_offset_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_audit.offset_audit(topic_dump(spark, base_dir))


def duplicate_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_audit.duplicate_captures(topic_dump(spark, base_dir))


def producer_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_audit.producer_retries(topic_dump(spark, base_dir))


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_audit.late_records(word_records(spark, base_dir, columns=("timestamp",)))


def payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every record; ok records and the quarantine are written in
    one pass, partitioned by status (``status=ok`` is the clean output)."""
    out = work_path(spark, "payload_quarantine")
    routed = topic_audit.payload_statuses(word_records(spark, base_dir, topic=None))
    routed.write.partitionBy("status").parquet(out)
    return spark.read.parquet(out).select("topic", "partition", "offset", "status")


def preview_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_audit.first_records(of_topic(topic_dump(spark, base_dir), WORD_TOPIC), 20)


# --- consumer groups ----------------------------------------------------------

def committed_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return consumers.committed_positions(read_table(spark, base_dir, "group_offsets"))


def consumer_group_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return consumers.consumer_group_lag(read_table(spark, base_dir, "group_offsets"),
                                        topic_dump(spark, base_dir))


# --- stored counters ------------------------------------------------------------

def counter_read(spark: SparkSession, base_dir: str) -> DataFrame:
    return counters.counter_read(read_table(spark, base_dir, "stored_counts"))


def counter_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the collection with one document per word, replacing it
    atomically (a new version of a versioned copy of the collection)."""
    table = VersionedTable(spark, work_path(spark, "counter_dedupe"))
    stored = read_table(spark, base_dir, "stored_counts")
    table.write(stored)
    table.write(counters.counter_dedupe(table.read()))
    return table.read()


def counter_upsert_batch(spark: SparkSession, base_dir: str, day: str = "2026-05-05") -> DataFrame:
    """Merge one UTC day of the topic into the stored counts, idempotently.

    The collection is seeded from the stored documents; the day's batch is
    merged under the id ``day:<day>`` and merged again to show that a repeat
    is a no-op.
    """
    table = VersionedTable(spark, work_path(spark, "counter_upsert_batch"))
    table.write(counters.counter_read(read_table(spark, base_dir, "stored_counts"))
                .select("word", "count"))
    records = word_records(spark, base_dir, where=on_utc_day(F.col("timestamp"), day))
    batch = words.word_count(records)
    for _ in range(2):
        merge_batch(table, batch, f"day:{day}")
    return table.read()


def merge_batch(table: VersionedTable, batch_counts: DataFrame, batch_id: str) -> bool:
    """Merge ``batch_counts`` (word, count) into the counter table once.

    Returns False when the batch was merged before (the call is a no-op).
    """
    merged = table.merged_batches()
    if batch_id in merged:
        return False
    table.write(counters.merge_counts(table.read(), batch_counts), merged | {batch_id})
    return True


def on_utc_day(ts, day: str):
    """True when timestamp ``ts`` falls on the UTC calendar day ``day``
    (yyyy-mm-dd), whatever the session time zone. A plain range on the
    column, so parquet can use it to skip row groups."""
    start = datetime.datetime.fromisoformat(day).replace(tzinfo=datetime.timezone.utc)
    return (ts >= F.lit(start)) & (ts < F.lit(start + datetime.timedelta(days=1)))
