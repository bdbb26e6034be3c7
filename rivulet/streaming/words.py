"""Streaming word counts with exact, replay-safe stored results.

``count_updates`` keeps an all-time count per word in checkpointed state
(never evicted) and, in update mode, emits per micro-batch the words it
changed with their running totals. The sink stores each batch under its
batch id, so a replayed batch replaces itself and never adds twice.

Readers derive:

- the update stream itself: (batch_id, word, count);
- the current totals: the count of each word's latest batch (``max_by``);
- the stored collection: a base snapshot plus those totals.

Feeding running totals to an incrementing store would count a word seen
2, 1 and 1 times as 2 + 3 + 4; storing totals by batch and taking the latest
avoids that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import SINGLE_SPACE, decode_utf8, explode_words
from rivulet.operators.counters import merge_counts
from rivulet.sources.storage import BatchTable
from rivulet.streaming.offsets import once_each
from rivulet.streaming.runner import run_to_end

#: Groups per partition that look for repeated captures. Windowed counts may read a whole dump in one batch, so there are many.
WINDOW_STRIPES = 128


def stream_tokens(stream: DataFrame, separator: str = SINGLE_SPACE, keep: tuple[str, ...] = ()) -> DataFrame:
    texts = stream.select(*keep, decode_utf8("value").alias("text"))
    return explode_words(texts, "text", separator=separator, keep=keep)


def running_counts(stream: DataFrame, separator: str = SINGLE_SPACE) -> DataFrame:
    """All-time count per word as a streaming aggregate."""
    return stream_tokens(stream, separator).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_updates(stream: DataFrame, table: BatchTable, checkpoint: str):
    """Run the running count in update mode into ``table``."""
    writer = running_counts(stream).writeStream.outputMode("update").foreachBatch(table.write_batch)
    return run_to_end(writer, checkpoint)


def updates(table: BatchTable) -> DataFrame:
    return table.read("word string, count bigint").select("batch_id", "word", "count")


def current_totals(table: BatchTable) -> DataFrame:
    """word, count: each word's total as of the last finished batch."""
    return (table.read("word string, count bigint").groupBy("word")
            .agg(F.max_by("count", "batch_id").cast("bigint").alias("count")))


def collection_with_stream(base: DataFrame, table: BatchTable) -> DataFrame:
    """The stored collection: base counts (word, count) plus stream totals."""
    return merge_counts(base, current_totals(table))


def count_increments(stream: DataFrame, table: BatchTable, checkpoint: str,
                     separator: str = SINGLE_SPACE):
    """Store each micro-batch's own word counts under its batch id.

    No per-word streaming state is kept: the all-time count is the sum over
    stored batches (``increment_totals``), and a replayed batch overwrites
    its own counts, so nothing is added twice. Suited to vocabularies too
    large for a state store; only the record dedupe of a dump keeps state.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (stream_tokens(batch, separator).groupBy("word")
                  .agg(F.count(F.lit(1)).alias("count")))
        table.write_batch(counts, batch_id)
    return run_to_end(stream.writeStream.foreachBatch(write), checkpoint)


def increment_totals(table: BatchTable) -> DataFrame:
    """word, count: the sum of the stored per-batch counts."""
    return (table.read("word string, count bigint").groupBy("word")
            .agg(F.sum("count").cast("bigint").alias("count")))


def windowed_counts(stream: DataFrame, table: BatchTable, checkpoint: str,
                    delay: str = "10 minutes", window: str = "1 hour"):
    """Per event-time window and word, with a watermark bounding the state.

    Repeated captures are dropped however late they come, by intervals of seen
    offsets. A window is emitted once the watermark passes its end (append mode);
    records of an emitted window are dropped as too late.
    """
    records = stream.select("topic", "partition", "offset", "value", "timestamp")
    marked = once_each(records, WINDOW_STRIPES).withWatermark("timestamp", delay)
    counts = (stream_tokens(marked, keep=("timestamp",))
              .groupBy(F.window("timestamp", window).alias("w"), "word")
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "word", "count"))
    return run_to_end(counts.writeStream.outputMode("append").foreachBatch(table.write_batch), checkpoint)
