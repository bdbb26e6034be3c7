"""Alignment of the tokens that two tokenizers give for the same texts.

Both tokenizers cut a text's bytes, so each token covers a byte range. An as-of merge finds, for
each token's start, the other side's token that covers it; both directions together give all pairs that
overlap. Places where tokens of both sides end cut a text into groups of equal text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.pieces import PieceTokenizer, model_file, piece_tokenizer
from rivulet.llm.tokens import ByteTokenizer, byte_tokenizer
from rivulet.llm.word_hashes import text_slices
from rivulet.session import work_path

SLICE_BYTES = 1 << 20
_TASK_SLICES = 1 << 33
_SIDE = 32  # a pair of ids is one number: the first side's id in the upper bits


def token_frame(ids: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    """One row per token: doc, id, start and end; bytes are counted over all texts together."""
    end = np.cumsum(sizes)
    return pd.DataFrame({"doc": np.repeat(np.arange(len(counts)), counts), "id": ids.astype(np.int64),
                         "start": end - sizes, "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens (doc, id_a, end_a, id_b, end_b) whose bytes overlap, each pair once."""
    names = ["doc", "id_a", "end_a", "id_b", "end_b"]
    from_a = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    # Tokens that begin where one of the other side begins were found from that one already.
    begun = np.isin(b["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)
    from_b = pd.merge_asof(b[~begun], a, on="start", by="doc", suffixes=("_b", "_a"))
    return pd.concat([from_a[names], from_b[names]], ignore_index=True)


@cache
def _written_ids(most: int) -> np.ndarray:
    """Every id in decimal, followed by a comma, a bar or a semicolon."""
    return np.array([[f"{i}{mark}" for i in range(most)] for mark in ",|;"], object)


def group_digests(a: pd.DataFrame, b: pd.DataFrame, ends: np.ndarray, docs: np.ndarray, count: int) -> list[str]:
    """The digest of each text's groups, written ``a1,a2|b1;a3|b2,b3``; empty without tokens.

    ``ends`` and ``docs`` give the last byte and the text of every group, in order.
    """
    group_a, group_b = (np.searchsorted(ends, side["end"].to_numpy()) for side in (a, b))
    in_a, in_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
    ids, mark = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a["id"]
    ids[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b["id"]
    last = np.cumsum(in_a + in_b)
    mark[last - in_b - 1], mark[last - 1] = 1, 2
    parts = _written_ids(1 << int(ids.max(initial=0)).bit_length())[mark, ids].tolist()
    bounds = np.concatenate([[0], last])[np.searchsorted(docs, np.arange(count + 1))].tolist()
    return [hashlib.sha256("".join(parts[x:y])[:-1].encode()).hexdigest() if x < y else ""
            for x, y in zip(bounds[:-1], bounds[1:], strict=True)]


def align(texts: pa.Array, first: ByteTokenizer, second: PieceTokenizer) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame, np.ndarray]:
    """Both sides' tokens and the pairs that overlap, and which texts both sides give back byte for byte.

    The first side reads each text after a space, as the second puts one there itself. Texts
    that are null, empty or not given back have no tokens.
    """
    texts = pc.fill_null(texts, "")
    spaced = pc.binary_join_element_wise(" ", texts, "")
    ids_a, counts_a = first.encode(spaced)
    ids_b, counts_b = second.encode(texts)
    same = pc.and_(pc.equal(second.decode(ids_b, counts_b), texts.cast(pa.large_string())), pc.not_equal(texts, ""))
    same = same.to_numpy(zero_copy_only=False)
    width = np.fromiter(map(len, first.token_bytes), np.int64, len(first.token_bytes))
    sides = []
    for ids, counts, sizes in ((ids_a, counts_a, width), (ids_b, counts_b, second.piece_bytes)):
        ids = ids[np.repeat(same, counts)]
        sides.append(token_frame(ids, np.where(same, counts, 0), sizes[ids]))
    return sides[0], sides[1], overlaps(*sides), same


def _slices(byte_path: str, piece_path: str):
    """Per slice of texts: a row with the slice's distinct linked id pairs, then a row per text.

    A text's links are given as places among the pairs of its slice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_tokenizer(byte_path, plain_specials=True), piece_tokenizer(piece_path)
        number = TaskContext.get().partitionId() * _TASK_SLICES
        for batch in text_slices(batches, 1, SLICE_BYTES):
            size = batch.num_rows
            a, b, pairs, _ = align(batch.column(1), first, second)
            links = pairs[pairs["end_a"] == pairs["end_b"]].sort_values("end_a")
            docs = links["doc"].to_numpy()
            codes = links["id_a"].to_numpy() << _SIDE | links["id_b"].to_numpy()
            distinct, places, times = np.unique(codes, return_inverse=True, return_counts=True)
            bounds = np.searchsorted(docs, np.arange(size + 1)).astype(np.int32)
            ends, where = np.unique(links["end_a"].to_numpy(), return_index=True)
            groups = np.bincount(docs[where], minlength=size)
            yield pa.record_batch([
                pa.array(np.full(size, number)), batch.column(0),
                pa.array(np.bincount(a["doc"], minlength=size)), pa.array(np.bincount(b["doc"], minlength=size)), pa.array(groups),
                pa.array(group_digests(a, b, ends, docs[where], size)),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(places.astype(np.int32))),
                pa.nulls(size, pa.list_(pa.int64())), pa.nulls(size, pa.list_(pa.int64()))], _NAMES)
            row = [[number], *[None] * 6, [distinct], [times.astype(np.int64)]]
            kinds = [pa.int64(), batch.column(0).type, *[pa.int64()] * 3, pa.string(), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 2]
            yield pa.record_batch([pa.nulls(1, kind) if value is None else pa.array(value, kind)
                                   for value, kind in zip(row, kinds, strict=True)], _NAMES)
            number += 1
        pa.default_memory_pool().release_unused()
    return run


_NAMES = ["slice", "id", "n_a", "n_b", "n_groups", "groups_sha256", "places", "pairs", "times"]


def _summed(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Look up the links of one slice's texts among the counts of its pairs."""
    order = np.argsort(answers["place"].to_numpy())
    total, best = answers["total"].to_numpy()[order], answers["best"].to_numpy()[order]
    places = texts["places"].combine_chunks()
    lengths = pc.list_value_length(places).to_numpy(zero_copy_only=False).astype(np.int64)
    found = places.flatten().to_numpy()
    ends = np.cumsum(lengths)

    def sums(values: np.ndarray) -> pa.Array:
        run = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return pa.array(run[ends] - run[ends - lengths])

    return pa.table([texts["id"], texts["n_a"], texts["n_b"], texts["n_groups"], pa.array(lengths),
                     sums(best[found]), sums(total[found]), texts["groups_sha256"]],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokenizers(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Compare a byte-level BPE tokenizer (a) with a SentencePiece model (b) on every text.

    Returns (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256). Tokens are linked where their
    byte ranges end together. ``count_sum`` adds up how often each link's id pair is linked in all texts, and
    ``n_best`` counts the links whose pair is the most frequent one of its b id. Null and empty texts, and texts that
    the tokenizers don't give back byte for byte, have zeros and an empty digest. Row ids may be null or repeat;
    other columns are ignored.

    Each slice of texts sends its distinct pairs once, so the shuffle to count them is small beside the texts.
    """
    spark = documents.sparkSession
    byte_path = byte_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = documents.schema[id_col].dataType.simpleString()
    path = work_path(spark, "token_alignment")
    (documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
     .mapInArrow(_slices(byte_path, model_file(piece_path)),
                 f"slice long, id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, places array<int>,"
                 " pairs array<long>, times array<long>").write.parquet(path))
    written = spark.read.parquet(path)
    pairs = (written.where("pairs is not null").select("slice", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "p"))
             .select("slice", "place", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times")))
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.col("pair").bitwiseAND((1 << _SIDE) - 1))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    known = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = pairs.join(known, "pair").select("slice", "place", "total", "best")
    texts = spark.read.parquet(path).where("places is not null").drop("pairs", "times")
    found = texts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        _summed, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return found.withColumnRenamed("id", id_col)
