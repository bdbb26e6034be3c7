"""Sets of log offsets as ranges (partition, first, last), without gaps inside a range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_SCHEMA = "partition int, first bigint, last bigint"
#: Offsets are numbered and looked up in blocks, so that no task needs a whole partition.
BLOCK = 1 << 20


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or touch. Their number follows the gaps of a log, not its records."""
    order = Window.partitionBy("partition").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("long")
    numbered = ranges.withColumn("_opens", opens).withColumn("_range", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("partition", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def offset_ranges(records: DataFrame, offset: str = "offset") -> DataFrame:
    """The ranges that hold exactly the records' offsets."""
    places = records.select("partition", F.col(offset).alias("o"), F.expr(f"`{offset}` div {BLOCK}").alias("_block")).distinct()
    order = Window.partitionBy("partition", "_block").orderBy("o")
    return merge_ranges(places.withColumn("_run", F.col("o") - F.row_number().over(order)).groupBy("partition", "_block", "_run")
                        .agg(F.min("o").alias("first"), F.max("o").alias("last")).select("partition", "first", "last"))


def outside_ranges(records: DataFrame, ranges: DataFrame, offset: str = "offset") -> DataFrame:
    """The records whose offset lies in none of the ranges."""
    low, high = records.agg(F.min(offset), F.max(offset)).first()
    if low is None:
        return records
    blocks = F.expr(f"sequence(greatest(first, {low}) div {BLOCK}, least(last, {high}) div {BLOCK})")
    near = (ranges.where((F.col("last") >= low) & (F.col("first") <= high))
            .select(F.col("partition").alias("_p"), "first", "last", F.explode(blocks).alias("_block")))
    home = F.expr(f"`{offset}` div {BLOCK}")
    return records.join(near, (F.col("partition") == F.col("_p")) & (home == F.col("_block"))
                        & F.col(offset).between(F.col("first"), F.col("last")), "left_anti")
