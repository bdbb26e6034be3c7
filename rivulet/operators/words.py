"""Word counts over topic messages and stored text.

Every count here is ``groupBy(word).count()``: Spark aggregates partially on
the map side before the shuffle, so a word that holds a tenth of all tokens
never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import (SINGLE_SPACE, decode_utf8, explode_words,
                                    explode_words_with_position, whitespace_runs)


def message_texts(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded message text per log record (column ``text``)."""
    return records.select(*keep, decode_utf8("value").alias("text"))


def decode_payload(records: DataFrame) -> DataFrame:
    """topic, partition, offset and the repaired UTF-8 text of each record."""
    return records.select("topic", "partition", "offset", decode_utf8("value").alias("text"))


def message_tokens(records: DataFrame) -> DataFrame:
    """One row per token: partition, offset, pos (0-based) and word."""
    return explode_words_with_position(message_texts(records, keep=("partition", "offset")),
                                       keep=("partition", "offset"))


def tokens(records: DataFrame, separator: str = SINGLE_SPACE) -> DataFrame:
    """One row per token (column ``word``) of every record's text."""
    return explode_words(message_texts(records), separator=separator)


def count_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    """word, count (bigint) for every distinct word, the empty word included."""
    return words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count(records: DataFrame, separator: str = SINGLE_SPACE) -> DataFrame:
    """Occurrences of every word over the messages of ``records``."""
    return count_words(tokens(records, separator))


def text_word_count(texts: DataFrame, text_col: str = "text",
                    separator: str = SINGLE_SPACE) -> DataFrame:
    """The same word count over a text column of any table (e.g. documents)."""
    return count_words(explode_words(texts, text_col, separator=separator))


def whitespace_word_count(records: DataFrame) -> DataFrame:
    """Word count with tokens taken as maximal runs of non-white-space."""
    words = message_texts(records).select(F.explode(whitespace_runs("text")).alias("word"))
    return count_words(words)


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, rank 1..k, ties by word (code-point order).

    ``orderBy(...).limit(k)`` plans as a top-k (each task keeps k rows), so
    the full count table is never sorted.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
        .cast("int").alias("rank"), "word", "count")


def hourly_word_count(records: DataFrame, separator: str = SINGLE_SPACE) -> DataFrame:
    """window_start (UTC hour of the record timestamp), word, count.

    Hour windows are aligned to the epoch, so they do not depend on the session
    time zone. Late records land in their own hour.
    """
    words = explode_words(message_texts(records, keep=("timestamp",)), keep=("timestamp",),
                          separator=separator)
    return (words.groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "word")
            .agg(F.count(F.lit(1)).alias("count")))


def trending_words(records: DataFrame, k: int = 20) -> DataFrame:
    """day, rank, word, count, growth: the ``k`` words of each UTC day that gained most over the calendar day before.

    A record counts for the day of its timestamp, however late it arrives. Words without gain and the first day are left
    out. Ties go to the smaller word.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    found = explode_words(message_texts(records.withColumn("day", day), keep=("day",)), keep=("day",))
    counts = found.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))
    # Each count also lowers the next day's growth, so one more sum does what a join of neighbouring days would.
    both = F.explode(F.array(F.struct("day", F.col("count"), F.col("count").alias("growth")),
                             F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("count"), (-F.col("count")).alias("growth"))))
    growth = (counts.select("word", both.alias("b")).groupBy("b.day", "word")
              .agg(F.sum("b.count").alias("count"), F.sum("b.growth").alias("growth")).where("growth > 0"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("growth").desc(), F.col("word").asc()))
    # Every word of the first day has gained, so that day is always the first of the short ranked list.
    return (growth.withColumn("rank", rank).where(F.col("rank") <= k)
            .withColumn("_day", F.dense_rank().over(Window.orderBy("day"))).where("_day > 1")
            .select("day", "rank", "word", "count", "growth"))


def approx_distinct_words(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct words and the exact token count.

    The sketch is merged across tasks, so the vocabulary is never held.
    """
    return tokens(records).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"))


def approx_top_words(records: DataFrame, most: int = 100, tracked: int = 10_000, report_share: float = 0.01) -> DataFrame:
    """Heavy hitters with estimated counts, in bounded memory.

    Spark's frequent-items sketch follows ``tracked`` words at a time and is merged across
    tasks. Words whose estimate reaches ``report_share`` of all tokens are reported, ``most`` at most.
    """
    found = tokens(records).agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= report_share * F.col("total"))
            .select(F.col("item").alias("word"), F.col("count").cast("bigint").alias("est_count")))
