"""Skip-gram node vectors, learned by joins so that no task holds the vocabulary.

Every node has two vectors: one as a centre and one as a context. An edge pulls the centre vector of each end towards
the context vector of the other; nodes drawn at random push it away. The edges are dealt out to a few batches. For
each batch, Spark joins the pairs with the vectors, sums up the pulls of each node and writes the moved vectors. Both
tables are spread by node, so the graph's size is bounded by the cluster alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.ranking import consecutive_index
from rivulet.session import work_path

CENTRE, CONTEXT = 0, 1
#: Pulls are summed as whole multiples of 1 / PULL_UNIT: such sums don't depend on the order of the tasks.
PULL_UNIT = 1 << 24


def _kept(df: DataFrame, name: str, *partitions: str) -> DataFrame:
    path = work_path(df.sparkSession, f"skip_gram/{name}")
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _start_vectors(nodes: DataFrame, dim: int, seed: int) -> DataFrame:
    """number, role, vector: centres start at small random values, contexts at zero."""
    drawn = F.array(*[(F.pmod(F.xxhash64(F.lit(seed), "number", F.lit(i)), F.lit(1 << 20)) / (1 << 20) - 0.5) / dim for i in range(dim)])
    roles = F.explode(F.array(F.struct(F.lit(CENTRE).alias("role"), drawn.alias("vector")),
                              F.struct(F.lit(CONTEXT).alias("role"), F.array_repeat(F.lit(0.0), dim).alias("vector"))))
    return nodes.select("number", roles.alias("r")).select("number", "r.*")


def _pulls(links: DataFrame, vectors: DataFrame, draws: list[Column], dim: int, moving: tuple[int, ...]) -> DataFrame:
    """number, role, pairs, pull: the summed pulls on each vector in a ``moving`` role that the links touch.

    If only contexts move, they are all zero still: they pull no centre, and needn't be joined to know the likeness.
    """
    def role(which: int, name: str, letter: str) -> DataFrame:
        # Single numbers take less room in a shuffle than arrays.
        return vectors.where(F.col("role") == which).select(
            F.col("number").alias(name), *[F.col("vector")[i].alias(f"{letter}{i}") for i in range(dim)])

    v, c = ([f"{letter}{i}" for i in range(dim)] for letter in "vc")
    ways = links.select("copies", F.explode(F.array(F.struct(F.col("a").alias("centre"), F.col("b").alias("friend")),
                                                    F.struct(F.col("b").alias("centre"), F.col("a").alias("friend")))).alias("w"))
    strangers = F.filter(F.array(*draws), lambda other: other != F.col("friend"))
    # A friend's weight is above zero, a stranger's below.
    others = F.concat(F.array(F.struct(F.col("friend").alias("context"), F.col("copies").alias("weight"))),
                      F.transform(strangers, lambda other: F.struct(other.alias("context"), (-F.col("copies")).alias("weight"))))
    pairs = (ways.select("copies", "w.*").join(role(CENTRE, "centre", "v"), "centre")
             .select("centre", *v, F.explode(others).alias("o")).select("centre", *v, "o.*"))
    likeness = F.lit(0.0)
    if CENTRE in moving:
        pairs = pairs.join(role(CONTEXT, "context", "c"), "context")
        likeness = sum((F.col(x) * F.col(y) for x, y in zip(v, c, strict=True)), likeness)
    copies = F.abs("weight")
    error = F.when(F.col("weight") > 0, 1.0).otherwise(0.0) - 1 / (1 + F.exp(-likeness))
    ends = F.explode(F.array(*[F.struct(F.col(name).alias("number"), F.lit(which).alias("role"), F.array(*to).alias("to"))
                               for which, name, to in ((CENTRE, "centre", c), (CONTEXT, "context", v)) if which in moving]))
    return (pairs.select(copies.alias("copies"), (error * copies).alias("error"), ends.alias("e"))
            .groupBy("e.number", "e.role")
            .agg(F.sum("copies").alias("pairs"),
                 F.array(*[F.sum(F.round(F.col("error") * F.col("e.to")[i] * PULL_UNIT).cast("long")) for i in range(dim)]).alias("pull")))


def node_vectors(edges: DataFrame, dim: int = 5, seed: int = 42, passes: int = 1, step_size: float = 0.025,
                 noise: int = 2, batches: int = 4) -> DataFrame:
    """Return node (text), vector for every end of an edge whose two ends are known, however rare.

    Repeated edges count as often as they occur. ``noise`` strangers are drawn for each pair. ``batches`` is how often
    the vectors move in one pass. The same edges and seed give the same vectors on any cluster and in any row order.
    A node on very many edges moves by its mean pull at most, which keeps hubs stable.
    """
    links = edges.where("src is not null and dst is not null").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    links = _kept(links, "links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    # The numbered nodes are written down by the numbering itself.
    nodes = consecutive_index(ends, [F.col("node").asc()], "number", tiebreak=False)
    count = max(nodes.count(), 1)
    batch = F.pmod(F.xxhash64(F.lit(seed), "src", "dst"), F.lit(batches)).alias("batch")
    numbered = _kept(links.join(nodes.select(F.col("node").alias("src"), F.col("number").alias("a")), "src")
                     .join(nodes.select(F.col("node").alias("dst"), F.col("number").alias("b")), "dst")
                     .select("a", "b", "copies", batch), "numbered", "batch")
    vectors = _kept(_start_vectors(nodes, dim, seed), "vectors", "role")
    turns = passes * batches
    for turn in range(turns):
        # Contexts start at zero, so centres stay at first; nothing reads the contexts after the last turn.
        moving = (CONTEXT,) if turn == 0 else (CENTRE,) if turn == turns - 1 else (CENTRE, CONTEXT)
        draws = [F.pmod(F.xxhash64(F.lit(seed), F.lit(turn // batches), "centre", "friend", F.lit(i)), F.lit(count)) for i in range(noise)]
        pulls = _pulls(numbered.where(F.col("batch") == turn % batches), vectors, draws, dim, moving)
        step = F.least(F.lit(step_size), 1 / F.col("pairs")) / PULL_UNIT
        moved = F.when(F.col("pull").isNull(), F.col("vector")).otherwise(
            F.zip_with("vector", "pull", lambda v, p: v + p * F.col("step")))
        if turn and turn == turns - 1:
            vectors = vectors.where(F.col("role") == CENTRE)
        vectors = _kept(vectors.join(pulls.withColumn("step", step), ["number", "role"], "left")
                        .select("number", "role", moved.alias("vector")), "vectors", "role")
    return (nodes.join(vectors.where(F.col("role") == CENTRE), "number")
            .select(F.col("node").cast("string").alias("node"), "vector"))
