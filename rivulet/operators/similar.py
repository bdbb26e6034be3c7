"""Nearest neighbours by cosine for every row of a table of short vectors.

Vectors are sorted several times along a space-filling curve, each time in another random rotation, and cut
into blocks of equal size; a block is compared with itself. Neighbours that one cut parts are together in
another. Blocks hold the same number of vectors however dense a region is, so no task grows with a cluster or with copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.ranking import consecutive_index
from rivulet.functions.vectors import all_finite

ROTATIONS = 6
BLOCK = 2048


def curve_keys(units: np.ndarray, seed: int) -> np.ndarray:
    """Each unit vector's place on a Z-order curve after a random rotation and shift."""
    draw = np.random.default_rng(seed)
    dim = units.shape[1]
    bits = 60 // dim
    turned = units @ np.linalg.qr(draw.normal(size=(dim, dim)))[0] + draw.uniform(0, 0.5, dim)
    cells = np.clip((turned + 1) / 2.5 * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
    keys = np.zeros(len(units), np.int64)
    for bit in range(bits):
        for d in range(dim):
            keys |= ((cells[:, d] >> bit) & 1) << (bit * dim + d)
    return keys


def _matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, neighbour, cosine) for the ``k`` most similar other vectors of each one."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T
    np.fill_diagonal(near, -2)
    k = min(k, len(ids) - 1)
    best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(ids), 0), np.int64)
    # Summed in a fixed order, so that a pair has the same cosine in every block.
    cosine = sum(units[:, d, None] * units[best, d] for d in range(vectors.shape[1]))
    return np.repeat(ids, k), ids[best].ravel(), np.asarray(cosine).ravel()


def similar_rows(vectors: DataFrame, id_col: str, vector_col: str, dim: int, k: int = 5,
                 rotations: int = ROTATIONS, block: int = BLOCK) -> DataFrame:
    """id, rank, neighbor_id, similarity: the ``k`` most similar other rows of each, nearly always the true ones.

    Vectors that are null, not ``dim`` finite values or all zeros take no part. Ids are whole numbers and don't repeat.
    Each row has ``k`` neighbours, or all others if there are fewer.
    """
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
              .where((F.size("v") == dim) & all_finite(F.col("v")) & F.exists("v", lambda x: x != 0)))
    count = usable.count()

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column(1), dim)
            found = found / np.linalg.norm(found, axis=1, keepdims=True)
            for turn in range(rotations):
                yield pa.record_batch([pa.array(np.full(len(found), turn)), pa.array(curve_keys(found, turn)), *batch.columns],
                                      ["turn", "key", "id", "v"])

    def compared(rows: pa.Table) -> pa.Table:
        ids, others, cosines = nearest_in_block(rows["id"].to_numpy(), _matrix(rows["v"], dim), k)
        return pa.table({"id": ids, "other": others, "cosine": cosines})

    ordered = consecutive_index(usable.mapInArrow(placed, "turn long, key long, id long, v array<double>"),
                                [F.col("turn").asc(), F.col("key").asc()], "at")
    blocks = max(1, count // block)
    part = F.expr(f"(at - turn * {count}L) * {blocks}L div {max(count, 1)}L")
    pairs = ordered.withColumn("part", part).groupBy("turn", "part").applyInArrow(
        lambda rows: compared(rows.select(["id", "v"])), "id long, other long, cosine double")
    # A row has at most k neighbours per rotation here.
    best = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("cosine")).alias("far"), "other"))), 1, k)
    return (pairs.groupBy("id").agg(best.alias("best")).select("id", F.posexplode("best").alias("at", "n"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).cast("int").alias("rank"),
                    F.col("n.other").alias("neighbor_id"), (-F.col("n.far")).alias("similarity")))
