"""Edge-list preparation: multiplicity, validation, direction labels,
node-token sentences and the repeatable train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.hashing import hash_bucket

SPLIT_SEED = 12345


def distinct_edges(edges: DataFrame) -> DataFrame:
    """src, dst, copies: one row per directed pair (nulls group together).

    ``groupBy`` combines map-side, so a hub's repeated edges are counted in
    parallel before the shuffle.
    """
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))


def edge_status(src: str = "src", dst: str = "dst"):
    return (F.when(F.col(src).isNull() | F.col(dst).isNull(), F.lit("null_end"))
            .when(F.col(src) == F.col(dst), F.lit("loop"))
            .otherwise(F.lit("ok")))


def validate_edges(edges: DataFrame) -> DataFrame:
    """Distinct pairs with copies and status 'null_end', 'loop' or 'ok'.

    Only 'null_end' rows are unusable for graph work; loops and the id -1 are
    valid nodes.
    """
    return distinct_edges(edges).withColumn("status", edge_status())


def usable_edges(edges: DataFrame) -> DataFrame:
    """Edge rows with both ends present, repeats kept."""
    return edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def direction_label(src: str = "src", dst: str = "dst"):
    """1 when the edge points from the smaller to the larger id, else 0.

    A plain cast of ``src < dst`` would keep nulls; loops and null ends get 0.
    """
    return F.when(F.col(src) < F.col(dst), F.lit(1)).otherwise(F.lit(0)).cast("int")


def labelled_pairs(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs with their direction label."""
    return edges.select("src", "dst").distinct().withColumn("label", direction_label())


def edge_sentences(edges: DataFrame) -> DataFrame:
    """src, dst, text = [src token, dst token]; tokens are decimal ids."""
    return usable_edges(edges).select(
        "src", "dst", F.array(F.col("src").cast("string"), F.col("dst").cast("string")).alias("text"))


def split_part(seed: int = SPLIT_SEED, train_percent: int = 80):
    """'train' or 'test' from the seeded MD5 bucket of (src, dst)."""
    bucket = hash_bucket(seed, 100, "src", "dst")
    return F.when(bucket < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(pairs: DataFrame, seed: int = SPLIT_SEED, train_percent: int = 80) -> DataFrame:
    """Pairs tagged with ``part``; independent of partitioning and row order."""
    return pairs.withColumn("part", split_part(seed, train_percent))
