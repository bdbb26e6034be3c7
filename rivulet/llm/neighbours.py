"""Exact nearest neighbours by a block matrix join.

Queries and candidates are cut into tiles, and each pair of tiles meets in one task.
There the vectors are rounded to 8-bit integers, and integer products give all distances
up to a known rounding error. Pairs whose smallest possible distance can still reach the
nearest ``k`` are computed again from the original vectors and kept in a heap per query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_TILE = 8192
QUERY_TILE = 4096
BLOCK = 1024


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, the scale of each vector, and the length of what rounding took."""
    scale = np.maximum(np.abs(vectors).max(1), 1e-300) / 127
    whole = np.rint(vectors / scale[:, None])
    return whole, scale, np.linalg.norm(vectors - whole * scale[:, None], axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> list[tuple[int, int, float]]:
    """(query, candidate, distance) of each query's ``k`` nearest candidates with another id."""
    heaps: list[list] = [[] for _ in query_ids]
    reach = np.full(len(query_ids), np.inf)
    q, q_scale, q_error = _rounded(queries)
    # Products of 8-bit integers add up exactly in single precision to about 1,000 dimensions.
    kind = np.float32 if 127 * 127 * queries.shape[1] < 1 << 24 else np.float64
    q_square = (q * q).sum(1) * q_scale ** 2
    for at in range(0, len(ids), BLOCK):
        own, block = ids[at:at + BLOCK], vectors[at:at + BLOCK]
        c, c_scale, c_error = _rounded(block)
        product = (q.astype(kind) @ c.astype(kind).T).astype(np.float64)
        square = q_square[:, None] + (c * c).sum(1) * c_scale ** 2 - 2 * product * q_scale[:, None] * c_scale
        near = np.sqrt(np.maximum(square, 0))
        slack = q_error[:, None] + c_error + 1e-7 * (np.sqrt(q_square)[:, None] + np.sqrt((block * block).sum(1)))
        same = query_ids[:, None] == own
        near[same] = np.inf
        limit = reach
        if len(own) > k:
            limit = np.minimum(reach, np.partition(near + slack, k - 1, axis=1)[:, k - 1])
        rows, columns = np.nonzero((near - slack <= limit[:, None]) & ~same)
        for part in range(0, len(rows), 1 << 16):
            r, s = rows[part:part + (1 << 16)], columns[part:part + (1 << 16)]
            exact = np.sqrt(((queries[r] - block[s]) ** 2).sum(1))
            for i, other, distance in zip(r.tolist(), own[s].tolist(), exact.tolist(), strict=True):
                if len(heaps[i]) < k:
                    heapq.heappush(heaps[i], (-distance, -other))
                else:
                    heapq.heappushpop(heaps[i], (-distance, -other))
        for i in np.unique(rows):
            if len(heaps[i]) == k:
                reach[i] = -heaps[i][0][0]
    return [(int(query_ids[i]), -other, -distance) for i, heap in enumerate(heaps) for distance, other in heap]


def _tile(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

        rows = []
        if left.num_rows and right.num_rows:
            rows = nearest_in_tile(left["id"].to_numpy(), matrix(left), right["id"].to_numpy(), matrix(right), k)
        a, b, d = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table({"query_id": pa.array(a, pa.int64()), "id": pa.array(b, pa.int64()),
                         "score": pa.array(d, pa.float64())})
    return run


def nearest_neighbours(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 10) -> DataFrame:
    """Return (query_id, rank, id, score): the ``k`` nearest other rows of each row where ``queries`` holds.

    The score is the Euclidean distance in double precision; ties go to the smaller id. With
    fewer candidates, all are returned. Rows with a null id and vectors that are null, empty, zero or hold null or
    non-finite components take no part, and vectors of different lengths never meet. Of
    rows that repeat an id, the one with the smallest vector counts. Other columns are ignored.
    """
    sound = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                            F.coalesce(queries, F.lit(False)).alias("query"))
             .where("id is not null and forall(vector, x -> x is not null and abs(x) < double('inf'))"
                    " and exists(vector, x -> x <> 0)")
             .groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("query").alias("query"))
             .withColumn("size", F.size("vector")))
    rows, asked = sound.agg(F.count(F.lit(1)), F.count_if("query")).first()
    tiles, query_tiles = -(-rows // CANDIDATE_TILE) or 1, -(-asked // QUERY_TILE) or 1
    keys = ["size", "tile", "query_tile"]
    left = (sound.where("query").withColumn("query_tile", F.pmod(F.xxhash64("id"), F.lit(query_tiles)).cast("int"))
            .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select("id", "vector", *keys))
    right = (sound.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int"))
             .withColumn("query_tile", F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1))))
             .select("id", "vector", *keys))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_tile(k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
