"""Seeded, distributed generators of demo inputs.

Each row's values come from the MD5 hash of ``seed:row:position``
(``rivulet.functions.hashing``), so a generated table is identical on any
cluster and any partitioning, and ``spark.range`` spreads the rows over tasks.
Publishing ``random_words`` with ``rivulet.sources.topics.publish_topic`` is
the word producer: one random upper-case word per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.hashing import md5_prefix_hash

# The eight fixed points the demo clustering input starts with, in order.
DEMO_POINTS = [(0.0, 0.0), (1.0, 1.0), (3.0, 0.0), (4.0, 1.0), (3.0, 0.0), (2.0, 1.0), (9.0, 8.0), (8.0, 9.0)]

_SCALE = float(1 << 32)  # md5_prefix_hash is an unsigned 32-bit value


def uniform(seed: int, *keys: Column | str) -> Column:
    """A value in [0, 1) from the hash of the seed and keys."""
    return md5_prefix_hash(seed, *keys).cast("double") / F.lit(_SCALE)


def random_words(spark: SparkSession, n: int, length: int = 5, seed: int = 0) -> DataFrame:
    """id, value: ``n`` words of ``length`` letters A-Z."""
    letters = F.transform(F.sequence(F.lit(1), F.lit(length)),
                          lambda p: F.char(F.lit(65) + F.pmod(md5_prefix_hash(seed, F.col("id"), p), F.lit(26))))
    return spark.range(n).select("id", F.array_join(letters, "").alias("value"))


def word_messages(spark: SparkSession, n: int, topic: str, partitions: int = 1,
                  length: int = 5, seed: int = 0) -> DataFrame:
    """Keyless messages in the Kafka record schema, one random word each,
    spread round-robin over ``partitions`` with consecutive offsets."""
    words = random_words(spark, n, length, seed)
    return words.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.pmod(F.col("id"), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col("id") / partitions).cast("bigint").alias("offset"),
        F.timestamp_seconds(F.col("id")).alias("timestamp"), F.lit(0).alias("timestampType"))


def demo_points(spark: SparkSession, n: int = 1000, seed: int = 0, weight: float = 2.0) -> DataFrame:
    """point_id, features, weighCol: the fixed points, then ``n`` uniform
    points in [0, 10) x [0, 10), all with the same weight."""
    fixed = spark.createDataFrame([(i, [x, y]) for i, (x, y) in enumerate(DEMO_POINTS)],
                                  "point_id long, features array<double>")
    rnd = spark.range(n).select(
        (F.col("id") + len(DEMO_POINTS)).alias("point_id"),
        F.array(uniform(seed, "id", F.lit("x")) * 10, uniform(seed, "id", F.lit("y")) * 10).alias("features"))
    return fixed.unionByName(rnd).withColumn("weighCol", F.lit(float(weight)))


def random_edges(spark: SparkSession, n: int = 1000, nodes: int = 200, seed: int = 0) -> DataFrame:
    """src, dst: ``2 n`` edges; even rows have ends in 0..nodes-1, odd rows in
    -1..nodes-2, as in the demo graph."""
    end = lambda side: (F.pmod(md5_prefix_hash(seed, "id", F.lit(side)), F.lit(nodes))
                        - F.pmod(F.col("id"), F.lit(2))).cast("bigint")
    return spark.range(2 * n).select(end("src").alias("src"), end("dst").alias("dst"))


def social_graph(spark: SparkSession, users: int = 100, pairs: int = 2000,
                 seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(users: id, name 'User<id>'; friendships: src, dst uniform over the ids)."""
    people = spark.range(users).select("id", F.format_string("User%d", F.col("id")).alias("name"))
    pick = lambda side: F.pmod(md5_prefix_hash(seed, "id", F.lit(side)), F.lit(users)).cast("bigint")
    friends = spark.range(pairs).select(pick("src").alias("src"), pick("dst").alias("dst"))
    return people, friends
