"""Starting and finishing streaming queries.

``run_to_end`` processes everything available and stops (the
``availableNow`` trigger), which is how a scheduled incremental job runs; a
long-running service passes ``processing_time`` instead and keeps the
returned query. Every query has a checkpoint location, so a restart resumes
at the next unprocessed input.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    # Counts and keys without an end grow with the stream; RocksDB keeps them off the heap. A query copies
    # the session's settings when it starts, and a restarted one keeps the provider that its checkpoint names.
    spark = SparkSession.getActiveSession()
    before = spark.conf.get(STATE_STORE, None) if spark else None
    if spark:
        spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return writer.start()
    finally:
        if spark and before is None:
            spark.conf.unset(STATE_STORE)
        elif spark:
            spark.conf.set(STATE_STORE, before)


def run_to_end(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Run until all available input is processed; re-raise a failure."""
    query = start(writer, checkpoint, None, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
