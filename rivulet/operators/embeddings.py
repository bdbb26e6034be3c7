"""Edge vectors: the mean of the two end vectors, and orders by vector.

They are computed by joining the edge list with a node-vector table, which scales with the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.ranking import consecutive_index
from rivulet.functions.vectors import mean_of_two
from rivulet.operators.edges import usable_edges

EMBED_DIM = 5


def edge_vectors(edges: DataFrame, node_vectors: DataFrame, id_col: str = "node_id",
                 vector_col: str = "vector", dim: int = EMBED_DIM) -> DataFrame:
    """src, dst, result: mean of the end vectors for every usable edge row.

    A missing or null node vector counts as ``dim`` zeros; repeated edge rows
    are kept. Both lookups are left joins on the node id; hub nodes make
    these joins skewed, which adaptive execution splits.
    """
    nv = node_vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_v"))
    a = nv.select(F.col("_id").alias("_sid"), F.col("_v").alias("_sv"))
    b = nv.select(F.col("_id").alias("_did"), F.col("_v").alias("_dv"))
    e = usable_edges(edges).select("src", "dst")
    joined = (e.join(a, e["src"] == a["_sid"], "left")
              .join(b, e["dst"] == b["_did"], "left"))
    return joined.select("src", "dst", mean_of_two(F.col("_sv"), F.col("_dv"), dim).alias("result"))


def _vector_order():
    return [F.col("result").desc(), F.col("src").asc(), F.col("dst").asc()]


def rank_by_vector(vectors: DataFrame) -> DataFrame:
    """rank (1, 2, ...), src, dst, result over all rows, by vector descending
    (lexicographic), ties by src then dst. Uses a distributed sort."""
    ranked = consecutive_index(vectors, _vector_order(), "_pos")
    return ranked.select((F.col("_pos") + 1).alias("rank"), "src", "dst", "result")


def top_by_vector(vectors: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of that order, rank 1..k (a top-k, not a full sort)."""
    top = vectors.orderBy(*_vector_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*_vector_order())).cast("int").alias("rank"),
                      "src", "dst", "result")
