"""Packing documents into training sequences by order-preserving dynamic programming.

The documents of a task form one stream of token ids, each document followed by
an end id. Windows of at most ``length`` ids are cut from the stream in order.
Cuts fall at document ends (free), at sentence ends (a small penalty) or, where a
window is full, inside a sentence (a larger one). The cuts minimise padding plus
penalties over the stream. No shuffle is needed.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tokens import byte_tokenizer
from rivulet.llm.word_hashes import text_slices

SENTENCE_CUT = 3
INNER_CUT = 12
SEQUENCE = 4
#: Texts are packed in slices of about this size, so that a worker's memory stays small.
SLICE_BYTES = 2 << 20
_TASK_SEQUENCES = 1 << 33


def window_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """Ends of the cheapest windows over a stream that ends at ``places[-1]``.

    ``places`` are the positions where a cut may fall, ascending, at most ``length``
    apart. A window of ``size`` ids costs ``length - size`` ids of padding, none
    if its size is a power of two. Two windows may also share one cut that is no such
    position, if the first of them is full. Both kinds of transition take the
    least of ``cost + position`` over a sliding range, kept in a monotone queue.
    """
    at, fines = [0, *places.tolist()], [0, *penalties.tolist()]
    index = {p: i for i, p in enumerate(at)}
    powers = [1 << k for k in range(length.bit_length()) if length >> 4 <= 1 << k < length]
    cost, back = [0] * len(at), [0] * len(at)
    near: deque = deque([(0, 0)])  # (cost + position, index), ascending from left to right
    far: deque = deque()
    out = 0
    for j in range(1, len(at)):
        here = at[j]
        while at[out] < here - length:
            key = cost[out] + at[out]
            while far and far[-1][0] >= key:
                far.pop()
            far.append((key, out))
            out += 1
        while near[0][1] < out:
            near.popleft()
        while far and at[far[0][1]] < here - 2 * length:
            far.popleft()
        best, last = near[0]
        best += length - here
        if far and far[0][0] + 2 * length - here + INNER_CUT + SEQUENCE < best:
            best, last = far[0][0] + 2 * length - here + INNER_CUT + SEQUENCE, far[0][1]
        for size in powers:
            i = index.get(here - size)
            if i is not None and cost[i] < best:
                best, last = cost[i], i
        best += SEQUENCE + fines[j]
        cost[j], back[j] = best, last
        key = best + here
        while near and near[-1][0] >= key:
            near.pop()
        near.append((key, j))
    ends, j = [], len(at) - 1
    while j:
        ends.append(at[j])
        if at[j] - at[back[j]] > length:
            ends.append(at[back[j]] + length)
        j = back[j]
    return np.array(ends[::-1], np.int64)


def _cut_places(ids: np.ndarray, ends: np.ndarray, closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end, and the penalty of each place."""
    places = np.union1d(np.flatnonzero(closes[ids]) + 1, ends)
    gaps = np.diff(places, prepend=0)
    wide = np.flatnonzero(gaps > length // 2)
    extra = np.concatenate([np.arange(places[i] - gaps[i] + length // 2, places[i], length // 2) for i in wide]
                           or [np.zeros(0, np.int64)])
    fines = np.full(len(places), SENTENCE_CUT)
    fines[np.searchsorted(places, ends)] = 0
    order = np.argsort(np.concatenate([places, extra]), kind="stable")
    return (np.concatenate([places, extra])[order],
            np.concatenate([fines, np.full(len(extra), INNER_CUT)])[order])


def _packer(tokenizer_path: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_path)
        closes = np.array([token[-1:] in (b".", b"!", b"?", b"\n") for token in tokenizer.token_bytes])
        closes[end_id] = False
        sequence = TaskContext.get().partitionId() * _TASK_SEQUENCES
        for batch in text_slices(batches, 1, SLICE_BYTES):
            found, counts = tokenizer.encode(batch.column(1))
            sizes = counts + 1
            ends = np.cumsum(sizes)
            ids = np.full(ends[-1], end_id, np.uint32)
            inner = np.ones(len(ids), bool)
            inner[ends - 1] = False
            ids[inner] = found
            cuts = window_cuts(*_cut_places(ids, ends, closes, length), length)
            stops = np.union1d(cuts, ends)
            starts = np.concatenate([[0], stops[:-1]])
            doc, window = np.searchsorted(ends, starts, side="right"), np.searchsorted(cuts, starts, side="right")
            pieces = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops]).astype(np.int32)),
                                              pa.array(ids.view(np.int32)))
            yield pa.record_batch([
                batch.column(0).take(pa.array(doc)), pa.array(starts - (ends - sizes)[doc]), pieces,
                pa.array(sizes[doc]), pa.array(sequence + window),
                pa.array(starts - np.concatenate([[0], cuts])[window])],
                ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts)
        pa.default_memory_pool().release_unused()
    return run


def pack_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 1024,
                   end_id: int = 0, tokenizer_path: str | None = None) -> DataFrame:
    """Return one row per piece of a document: (id, start, ids, doc_tokens, sequence_id, offset).

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's. Every id,
    the end id included, lies in exactly one piece; the pieces of a sequence leave no gap.
    Null and empty texts have the end id alone. Ids may be null or repeat: pieces
    follow their rows. ``tokenizer_path`` names a byte-level BPE file that every executor
    can read; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR. Other columns
    are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_packer(path, length, end_id),
                        f"id {kind}, start long, ids array<int>, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
