"""Influence in a directed graph: a node counts for more when influential nodes point to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import work_path

#: Steps whose plans run as one job; its result is written down, so a lost executor repeats these steps at most. An
#: even number, so that links back and forth between two sides fade like all others from job to job.
STEPS = 4


def _next_start(state: DataFrame) -> Column:
    """The scores from which the next job starts: those that the last two jobs were heading for.

    What a job adds is mostly a fixed share of what the job before added. The rest of that series is added at once,
    if less is left to change then; else the next job goes on from the last scores.
    """
    if "last_score" not in state.columns:
        return F.col("score")
    change, fall = F.col("score") - F.col("start"), F.col("last_score") - F.col("last_start") - F.col("score") + F.col("start")
    ahead = state.agg(F.try_divide(F.sum(change * fall), F.sum(fall * fall))).first()[0] or 0.0
    left, plain = state.agg(F.sum(F.abs(change - F.lit(ahead) * fall)), F.sum(F.abs(change))).first()
    return F.col("score") + F.lit(ahead if left < plain else 0.0) * (F.col("score") - F.col("last_score"))


def influence(nodes: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Return id, score for every distinct ``id``; the scores sum to 1.

    ``links`` holds distinct (src, dst) between known ids. A reader follows one of a node's links with
    the chance ``follow`` and else, or without links, goes to any node. The scores are the reader's chances to be at each
    node. Every jump goes to all nodes alike, so jumps only scale the scores: each job adds up the chances
    along links alone, and the last step scales the sums to 1. Jobs follow until none changes a score by more than
    ``tolerance``, each from where the jobs before it were heading.
    """
    spark = nodes.sparkSession
    root = work_path(spark, "influence")
    nodes.select("id").distinct().write.parquet(f"{root}/nodes")
    ids = spark.read.parquet(f"{root}/nodes")
    shares = links.groupBy("src").agg((F.lit(follow) / F.count(F.lit(1))).alias("share"))
    links.join(shares, "src").select("src", "dst", "share").write.parquet(f"{root}/links")
    shared = spark.read.parquet(f"{root}/links")

    begun, job = ids.withColumn("start", F.lit(1.0)), 0
    while True:
        moved = begun.select("id", F.col("start").alias("score"))
        for _ in range(STEPS):
            # Every node's own 1 joins the sum, so nodes that gain nothing stay without another join.
            moved = (shared.join(moved.withColumnRenamed("id", "src"), "src")
                     .select(F.col("dst").alias("id"), (F.col("share") * F.col("score")).alias("score"))
                     .unionByName(ids.withColumn("score", F.lit(1.0))).groupBy("id").agg(F.sum("score").alias("score")))
        path = f"{root}/scores{job}"
        moved.join(begun, "id").write.parquet(path)
        state, job = spark.read.parquet(path), job + 1
        change = F.abs(F.col("score") - F.col("start")) / F.greatest("score", F.lit(1.0))
        most, total, least, count = state.agg(F.max(change), F.sum("score"), F.min("score"), F.count(F.lit(1))).first()
        if most is None or most <= tolerance:
            break
        begun = state.select("id", _next_start(state).alias("start"), F.col("start").alias("last_start"), F.col("score").alias("last_score"))
    if most is None:
        return state.select("id", "score")
    # A sum that is a little too large would leave nodes without links below what jumps alone give them.
    low, floor, even = least / total, (1 - follow) / count, 1 / count
    jumps = (floor - low) / (even - low) if low < floor else 0.0
    return state.select("id", (F.col("score") * F.lit((1 - jumps) / total) + F.lit(jumps * even)).alias("score"))
