"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import work_path


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _nearest_hub(links: DataFrame) -> DataFrame:
    """Join each (node, other) with the smallest node among the node and its others."""
    hubs = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(hubs, "node").withColumn("hub", F.least("node", "least"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node that has a link to another node.

    The component is its smallest node. Links are rewired in alternating steps, to the
    smallest neighbour of larger and then of smaller neighbours, until each
    component is a star around its smallest node; the number of steps grows with
    the logarithm of the longest chain. Each state is written to the shared
    folder, so a lost executor repeats one step only.
    """
    state = _kept(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                  .where("node <> other").distinct(), "links")
    mark = None
    while True:
        both = state.unionByName(state.select(F.col("other").alias("node"), F.col("node").alias("other")))
        wide = (_nearest_hub(both).where("other > node")
                .select(F.col("other").alias("node"), F.col("hub").alias("other"))
                .where("node <> other").distinct())
        near = _nearest_hub(wide)
        state = _kept(near.select(F.col("other").alias("node"), F.col("hub").alias("other"))
                      .unionByName(near.select("node", F.col("hub").alias("other")))
                      .where("node <> other").distinct(), "links")
        now = tuple(state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())
        if now == mark:
            return state.select("node", F.col("other").alias("component"))
        mark = now
