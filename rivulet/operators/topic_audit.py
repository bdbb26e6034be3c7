"""Audits of a topic dump: offsets, repeated captures, retries, late records,
payload validity and a repeatable preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.ranking import blocked_prefix
from rivulet.functions.text import decode_utf8, payload_status
from rivulet.sources.topics import RECORD_KEY, dump_tasks, log_records


def capture_counts(dump: DataFrame) -> DataFrame:
    """topic, partition, offset and ``copies``: dump rows per log record."""
    return dump.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_captures(dump: DataFrame) -> DataFrame:
    """Log records that the dump holds two or more times."""
    return capture_counts(dump).filter(F.col("copies") >= 2)


def offset_audit(dump: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct records, captured rows, offset range,
    missing offsets inside the range and repeated rows.

    The per-record aggregate is combined map-side, and the per-partition
    aggregate runs on that (much smaller) result, so a hot partition is
    summed in parallel before it meets one task.
    """
    per_record = capture_counts(dump)
    agg = per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("copies").alias("captured_rows"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
    return agg.select(
        "topic", "partition", "records", "captured_rows", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        (F.col("captured_rows") - F.col("records")).alias("repeated_rows"))


def producer_retries(dump: DataFrame) -> DataFrame:
    """Records that repeat the key, value and timestamp of an earlier offset.

    Groups of equal (topic, partition, key, value, timestamp) are found by tasks
    whose number follows the size of the dump; only groups holding more than one record are
    joined back (null-safe), so the join's small side is the retries, not the
    topic.
    """
    records = log_records(dump, ["key", "value", "timestamp"])
    ident = ["topic", "partition", "key", "value", "timestamp"]
    groups = (records.repartition(dump_tasks(dump), *ident).groupBy(*ident)
              .agg(F.min("offset").alias("original_offset"), F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1).drop("n"))
    r, g = records.alias("r"), groups.alias("g")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in ident]
    return (r.join(g, cond, "inner")
            .filter(F.col("r.offset") > F.col("g.original_offset"))
            .select("r.topic", "r.partition", "r.offset", "g.original_offset"))


def late_records(records: DataFrame, allowed_lateness_us: int = 10 * 60 * 1_000_000,
                 block_size: int = 1 << 17) -> DataFrame:
    """Records whose timestamp is more than the allowed lateness behind the
    largest timestamp at smaller offsets of the same partition.

    The running maximum is a blocked prefix scan over offsets, so one hot
    partition is spread over many tasks. Their number follows the size of the dump.
    """
    ts_us = F.unix_micros("timestamp")
    scanned = blocked_prefix(records.select("partition", "offset", "timestamp"),
                             ["partition"], "offset", ts_us, "max", "prior_max_us",
                             block_size=block_size, tasks=dump_tasks(records))
    lateness = F.col("prior_max_us") - F.unix_micros("timestamp")
    return (scanned.filter(lateness > F.lit(allowed_lateness_us))
            .select("partition", "offset", "timestamp", lateness.alias("lateness_us")))


def payload_statuses(records: DataFrame) -> DataFrame:
    """Each record with its payload status (see ``payload_status``)."""
    return records.withColumn("status", payload_status("value"))


def first_records(dump: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` log records with the smallest (partition, offset), decoded.

    A top-k over the distinct keys comes first; only the rows of those keys are read for their values.
    """
    keys = dump.select(*RECORD_KEY).distinct().orderBy("partition", "offset", "topic").limit(n)
    head = dump.join(F.broadcast(keys), RECORD_KEY, "left_semi")
    return (log_records(head, ["value"]).orderBy("partition", "offset")
            .select("partition", "offset", decode_utf8("value").alias("value")))
