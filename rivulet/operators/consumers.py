"""Consumer-group positions: latest commits, lag and starting offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_KEY = ["group_id", "topic", "partition"]


def committed_positions(commits: DataFrame) -> DataFrame:
    """The latest commit per (group, topic, partition).

    Latest by ``committed_at``; ties go to the larger offset. ``max`` of a
    struct compares field by field, so this is one map-side-combined
    aggregate. Exact repeated rows cannot change a maximum. Backward resets
    and positions past the log end are taken as they are.
    """
    latest = F.max(F.struct("committed_at", "offset")).alias("latest")
    return (commits.groupBy(*POSITION_KEY).agg(latest)
            .select(*POSITION_KEY, "latest.offset", "latest.committed_at"))


def log_end_offsets(dump: DataFrame) -> DataFrame:
    """topic, partition, log_end_offset = 1 + largest offset in the dump."""
    return dump.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end_offset"))


def consumer_group_lag(commits: DataFrame, dump: DataFrame) -> DataFrame:
    """Lag of each group's committed position behind the partition's end."""
    positions = committed_positions(commits).withColumnRenamed("offset", "committed_offset")
    ends = log_end_offsets(dump)
    return (positions.join(ends, ["topic", "partition"], "left")
            .select(*POSITION_KEY, "committed_offset", "log_end_offset",
                    (F.col("log_end_offset") - F.col("committed_offset")).alias("lag")))


def group_start_offsets(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """partition, start_offset: where ``group_id`` resumes on ``topic``."""
    mine = commits.filter((F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(topic)))
    return committed_positions(mine).select(
        "partition", F.col("offset").alias("start_offset"))


def records_from_positions(records: DataFrame, starts: DataFrame,
                           without_commit: str = "latest") -> DataFrame:
    """Records at or after each partition's start offset.

    ``without_commit`` decides partitions that have no commit: ``"latest"``
    starts them at the log end (nothing is read), ``"earliest"`` at their
    first retained record. A start before the first retained offset simply
    begins at the first record; a start past the end reads nothing.
    """
    how = "inner" if without_commit == "latest" else "left"
    joined = records.join(starts, ["partition"], how)
    keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    if how == "inner":
        keep = F.col("offset") >= F.col("start_offset")
    return joined.filter(keep).drop("start_offset")
