"""SentencePiece encoding and decoding with an exact search from left to right.

Merging pairs by score, as BPE does, gives the only row of pieces in which every two neighbours
stay apart when their joint text is merged anew. The search takes the longest piece at each
position and checks it against the piece before; if it doesn't fit, a shorter one is tried, and
a position from which nothing fits is marked and never tried again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tokens import spread
from rivulet.llm.word_hashes import text_slices

SPACE = "▁"  # stands for a space in the pieces
SLICE_BYTES = 1 << 20
SLICE_IDS = 1 << 18
KEPT_WORDS = 200_000
KEPT_PAIRS = 500_000


class WordIds:
    """Remembered ids of words. ``encode`` gives the ids of new words, joined, and each word's number of ids.

    Beyond ``most`` words, the half that was used longest ago is forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = KEPT_WORDS):
        self._encode, self._most, self._turn = encode, most, 0
        self._place: dict[str, int] = {}
        self.ids, self.bounds, self._used = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _forget(self) -> None:
        kept = np.sort(np.argsort(self._used, kind="stable")[len(self._used) // 2:])
        lengths = np.diff(self.bounds)[kept]
        self.ids = self.ids[spread(self.bounds[kept], lengths)]
        self.bounds, self._used = np.concatenate([[0], np.cumsum(lengths)]), self._used[kept]
        names = list(self._place)
        self._place = {names[p]: i for i, p in enumerate(kept.tolist())}

    def _places(self, words: list[str]) -> np.ndarray:
        self._turn += 1
        if len(self._place) > self._most:
            self._forget()
        new = [w for w in words if w not in self._place]
        if new:
            ids, lengths = self._encode(new)
            self._place.update(zip(new, range(len(self._used), len(self._used) + len(new)), strict=True))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, ids])
            self._used = np.concatenate([self._used, np.zeros(len(new), np.int64)])
        found = np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))
        self._used[found] = self._turn
        return found

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` each word's ids start, and how many there are. It holds until the next call."""
        coded = words.dictionary_encode()
        places = self._places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        return self.bounds[places], np.diff(self.bounds)[places]


class PieceTokenizer:
    """A SentencePiece model of type BPE with byte fallback, a dummy prefix and no other normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = model = SentencePieceProcessor(model_file=path)
        every = range(len(model))
        self.pieces = [model.id_to_piece(i) for i in every]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self._id = {self.pieces[i]: i for i in plain}
        self._score = {self.pieces[i]: model.get_score(i) for i in plain}
        self._bytes = {int(self.pieces[i][3:5], 16): i for i in every if model.is_byte(i)}
        self._known = {p for p in self._id if len(p) == 1}
        whole = all(self._known.issuperset(p) and SPACE not in p.lstrip(SPACE) for p in self._id)
        if not whole or len(self._bytes) < 256 or model.normalize("A  ﬁ ") != f"{SPACE}A{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError(f"{path} isn't a BPE model with byte fallback, a dummy prefix and plain text")
        # A piece that its own text doesn't merge to never occurs.
        self._size = [len(p) for p in self.pieces]
        self._found = ahocorasick.Automaton()
        used = {p: i for p, i in self._id.items() if len(p) == 1 or self.merge(p) == [p]}
        for piece, i in used.items():
            self._found.add_word(piece, i)
        self._found.make_automaton()
        self._shorter = [-1] * len(self.pieces)
        for piece, i in used.items():
            self._shorter[i] = next((used[piece[:k]] for k in range(len(piece) - 1, 0, -1) if piece[:k] in used), -1)
        self._fits: dict[int, bool] = {}
        self._words = WordIds(self._encode_words)
        shown = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                 else model.decode([i]).encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode()
                 for i, p in enumerate(self.pieces)]
        self.piece_bytes = np.fromiter(map(len, shown), np.int64, len(shown))
        self._text, self._start = np.frombuffer(b"".join(shown), np.uint8), np.cumsum(self.piece_bytes) - self.piece_bytes
        self._spaced = np.array([p.startswith(SPACE) for p in self.pieces])
        self._silent = np.array([model.is_control(i) for i in every])

    def merge(self, text: str) -> list[str]:
        """Join the two neighbours with the best score, the leftmost of equals, until none can be joined."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self._score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are when their joint text is merged."""
        if len(self._fits) > KEPT_PAIRS:
            self._fits.clear()
        pair = [self.pieces[left], self.pieces[right]]
        fits = self._fits[left << 32 | right] = self.merge(pair[0] + pair[1]) == pair
        return fits

    def search(self, text: str) -> list[int]:
        """The ids of a text of known characters."""
        failed = bytearray(len(text) + 1)
        size, fits, end = self._size, self._fits, len(text)
        ids, at = [], 0
        longest = self._found.iter_long(text)
        piece = next(longest)[1]
        straight = True  # ``longest`` goes on where the last piece ended
        while True:
            stop = at + size[piece]
            fit = not ids or fits.get(ids[-1] << 32 | piece)
            if fit is None:
                fit = self._fit(ids[-1], piece)
            if fit and not failed[stop]:
                ids.append(piece)
                at = stop
                if at == end:
                    return ids
                if not straight:
                    longest, straight = self._found.iter_long(text, at), True
                piece = next(longest)[1]
                continue
            straight = False
            piece = self._shorter[piece]
            while piece < 0:
                failed[at] = 1
                piece = ids.pop()
                at -= size[piece]
                piece = self._shorter[piece]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of " word". Characters outside the vocabulary become bytes, which nothing merges with."""
        out, lengths = [], []
        for word in words:
            text = SPACE + word.replace(" ", SPACE)
            if self._known.issuperset(text):
                ids = self.search(text)
            else:
                ids = []
                for known, part in groupby(text, self._known.__contains__):
                    part = "".join(part)
                    ids += self.search(part) if known else [self._bytes[b] for b in part.encode()]
            out += ids
            lengths.append(len(ids))
        return np.array(out, np.uint32), np.array(lengths, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in order, and how many each text has. Null counts as empty.

        No piece holds a space after another character, so texts are cut before the spaces that end a word.
        """
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        odd = pc.match_substring_regex(texts, "^ |  | $")
        parts = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
        runs = [[run[1:] for run in re.findall(" +[^ ]*", " " + text)] for text in texts.filter(odd).to_pylist()]
        odd = odd.to_numpy(zero_copy_only=False)
        sizes = np.zeros(len(texts), np.int64)
        sizes[~odd] = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
        sizes[odd] = np.fromiter(map(len, runs), np.int64, len(runs))
        kind = texts.type
        starts, lengths = self._words.of(pa.concat_arrays(
            [parts.flatten(), pa.array([run for row in runs for run in row], kind)]))
        if len(runs):
            # Back to the order of the texts.
            order = np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])
            begins = np.empty(len(texts), np.int64)
            begins[order] = np.cumsum(sizes[order]) - sizes[order]
            places = spread(begins, sizes)
            starts, lengths = starts[places], lengths[places]
        # The word of an empty text stands for nothing, not for the dummy prefix.
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        first = np.cumsum(sizes) - sizes
        lengths[first[empty]] = 0
        return self._words.ids[spread(starts, lengths)], np.add.reduceat(lengths, first) if len(first) else sizes

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The text of each row of ids. Bytes that form no character become U+FFFD."""
        if not self._silent[ids].any():
            lengths, starts = self.piece_bytes[ids], self._start[ids]
            # The dummy prefix of a row's first piece goes.
            first = (np.cumsum(counts) - counts)[counts > 0]
            first = first[self._spaced[ids[first]]]
            starts[first] += 1
            lengths[first] -= 1
            data = self._text[spread(starts, lengths)]
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
            texts = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))
            try:
                texts.validate(full=True)
                return texts
            except pa.ArrowInvalid:
                pass
        # Control ids and broken bytes, which no encoded text holds, are left to the library.
        rows = np.split(ids, np.cumsum(counts)[:-1])
        return pa.array([self.library.decode(row.tolist()) for row in rows], pa.large_string())


@cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The process's own tokenizer, so that later tasks of a worker find the words of earlier ones."""
    return PieceTokenizer(path)


def model_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """Return (id, ids): the SentencePiece ids of every text, without begin and end ids.

    Null and empty texts have no ids. Row ids may be null or repeat; other columns are ignored.
    ``model_path`` names a BPE model that every executor can read; by default
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    path = model_file(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(path)
        for batch in text_slices(batches, 1, SLICE_BYTES):
            ids, counts = tokenizer.encode(batch.column(1))
            bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.view(np.int32)))],
                                  ["id", "ids"])
        pa.default_memory_pool().release_unused()

    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decode_pieces(rows: DataFrame, ids_col: str = "ids", out: str = "text", model_path: str | None = None) -> DataFrame:
    """Add ``out``, the text of each row's SentencePiece ids; null where the ids are null.

    Other columns stay; one named ``out`` is replaced.
    """
    path = model_file(model_path)
    rows = rows.drop(out)
    place = rows.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(path)
        for batch in text_slices(batches, place, SLICE_IDS, size=pc.list_value_length):
            lists = batch.column(place)
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = tokenizer.decode(lists.flatten().to_numpy(), counts)
            texts = pc.if_else(lists.is_null(), pa.scalar(None, texts.type), texts)
            yield pa.record_batch([*batch.columns, texts.cast(pa.string())], [*batch.schema.names, out])
        pa.default_memory_pool().release_unused()

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{columns}, `{out}` string")
