"""The stored word-count collection: reading, deduplicating and merging.

The collection is a table of ``{_id, word, count, updated_at}`` documents
with no unique index, so a word can have several documents. Words match
exactly (case, white space and Unicode form matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counter_read(stored: DataFrame) -> DataFrame:
    """word, count (sum over its documents, null as 0), documents."""
    return (stored.filter(F.col("word").isNotNull())
            .groupBy("word")
            .agg(F.sum(F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("count"),
                 F.count(F.lit(1)).alias("documents")))


def counter_dedupe(stored: DataFrame) -> DataFrame:
    """One document per non-null word holding its total.

    ``_id`` is the smallest of the word's ids, ``count`` the sum (null only if
    all counts are null) and ``updated_at`` the latest non-null time.
    Documents without a word pass through unchanged.
    """
    merged = (stored.filter(F.col("word").isNotNull()).groupBy("word")
              .agg(F.min("_id").alias("_id"), F.sum("count").cast("bigint").alias("count"),
                   F.max("updated_at").alias("updated_at")))
    cols = ["_id", "word", "count", "updated_at"]
    return merged.select(*cols).unionByName(stored.filter(F.col("word").isNull()).select(*cols))


def merge_counts(current: DataFrame, increments: DataFrame) -> DataFrame:
    """word, count: current totals plus increments, inserting new words.

    A union and one aggregate, combined map-side, rather than a full outer
    join: a hot word is summed in parallel.
    """
    both = current.select("word", "count").unionByName(increments.select("word", "count"))
    return both.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
