"""Words and word shingles of Arrow text columns as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A to Z count as a to z. The work runs on the
bytes of a whole Arrow batch at once, in slices of bounded size, so its memory
does not depend on the length of a single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_DRAW = np.random.Generator(np.random.PCG64(20))
_BYTE_CODE = _DRAW.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_PLACE_CODE = _DRAW.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def text_slices(batches: Iterator[pa.RecordBatch], column: int,
                most_bytes: int = 8 << 20, most_rows: int = 1 << 20, size: Callable = pc.binary_length) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece has at most ``most_rows`` texts of about ``most_bytes`` in all.

    ``size`` measures the column, which may hold other values than texts.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(size(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            to = min(to, at + most_rows)
            yield batch.slice(at, to - at)
            at = to


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, 0xD6E8FEB86659FD93, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin (one more entry than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space = _IS_SPACE[data]
    begins = np.ones(len(data), bool)
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins &= ~space
    starts = np.flatnonzero(begins)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + SLICE_BYTES)))
        low, high = starts[at], starts[to] if to < len(starts) else len(data)
        solid = ~space[low:high]
        letters = data[low:high][solid]
        first = np.flatnonzero(begins[low:high][solid])
        lengths = np.diff(first, append=len(letters))
        place = np.arange(len(letters)) - np.repeat(first, lengths)
        out[at:to] = np.add.reduceat(_BYTE_CODE[letters] * _powers(int(lengths.max()))[place], first)
        at = to
    return mix(out), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, ascending, and where each text's shingles begin.

    A text with fewer words than a shingle has its whole word sequence as its one
    shingle; a text without words has none.
    """
    hashes, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    index = np.arange(len(hashes))
    left = ends - index
    keep = (left >= words) | (index == np.repeat(bounds[:-1], counts))
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(words, len(hashes))):
        total[:len(hashes) - k] += np.where(left[:len(hashes) - k] > k, hashes[k:], np.uint64(0)) * _PLACE_CODE[k]
    values = mix(total[keep])
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[bounds[:-1][sizes > 0]] = True
    return values[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
