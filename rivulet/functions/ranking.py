"""Distributed ordering primitives that avoid single-task windows.

A window without ``partitionBy`` (``row_number() over (order by ...)``) runs in
one task, and a window partitioned by a skewed key puts the whole hot key in
one task. The helpers here split the work instead:

- ``consecutive_index`` numbers rows 0, 1, 2, ... in a global order using a
  range-partitioned sort, per-partition counts and a broadcast of the
  partition offsets (one row per partition, so its size is bounded by the
  partition count, not by the data).
- ``blocked_prefix`` computes per-key prefix aggregates over an integer order
  column (a topic offset) by cutting each key into fixed-size blocks. Block
  summaries are small; inside a block an ordinary window does the rest, so
  no task ever holds more than one block of a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import work_path

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def consecutive_index(df: DataFrame, order: list[Column], name: str = "idx",
                      tiebreak: bool = True) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``tiebreak`` appends a row id to the sort key so that a value repeated
    across a third of the rows still spreads over many range partitions. The
    numbered table is written once under ``spark.checkpoint.dir`` so that the
    counting pass and the numbering pass read the same numbers (a reliable
    ``checkpoint()`` would sort twice, once for the action and once for the
    checkpoint write).
    """
    keys = list(order)
    if tiebreak:
        df = df.withColumn("_rid", F.monotonically_increasing_id())
        keys.append(F.col("_rid").asc())
    numbered = (df.orderBy(*keys)
                .withColumn("_mono", F.monotonically_increasing_id())
                .drop(*(["_rid"] if tiebreak else [])))
    path = work_path(df.sparkSession, "consecutive_index")
    numbered.write.parquet(path)
    numbered = df.sparkSession.read.parquet(path)
    part = F.shiftright(F.col("_mono"), _ROW_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    within = F.col("_mono").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (numbered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_start") + within)
            .drop("_part", "_start", "_mono"))


def blocked_prefix(df: DataFrame, keys: list[str], order_col: str, value: Column,
                   agg: str, name: str, block_size: int = 1 << 20,
                   inclusive: bool = False, tasks: int | None = None) -> DataFrame:
    """Per-key prefix aggregate of ``value`` in ``order_col`` order.

    ``agg`` is ``"max"`` or ``"sum"``. With ``inclusive=False`` each row gets
    the aggregate over rows with a smaller ``order_col`` (null for the first
    row of a key under ``max``, 0 under ``sum``). The blocks are dealt out to
    ``tasks`` tasks, or by the session's settings.
    """
    fn = {"max": F.max, "sum": F.sum}[agg]
    blk = F.floor(F.col(order_col) / F.lit(block_size)).alias("_blk")
    tagged = df.withColumn("_val", value).withColumn("_blk", blk)
    if tasks:
        tagged = tagged.repartition(tasks, *keys, "_blk")
    summary = tagged.groupBy(*keys, "_blk").agg(fn("_val").alias("_bval"))
    carry = summary.select(
        *keys, "_blk",
        fn("_bval").over(Window.partitionBy(*keys).orderBy("_blk").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_carry"))
    frame_end = 0 if inclusive else -1
    inside = fn("_val").over(Window.partitionBy(*keys, "_blk").orderBy(order_col)
                             .rowsBetween(Window.unboundedPreceding, frame_end))
    joined = tagged.withColumn("_inside", inside).join(carry, [*keys, "_blk"], "left")
    if agg == "max":
        combined = F.greatest(F.col("_inside"), F.col("_carry"))
    else:
        combined = F.coalesce(F.col("_inside"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    return joined.withColumn(name, combined).drop("_val", "_blk", "_inside", "_carry")
