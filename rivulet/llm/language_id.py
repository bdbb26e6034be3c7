"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. An n-gram's vector binds (multiplies)
the vectors of its letters, each rotated by its place in the n-gram. A text's profile bundles
(adds) the vectors of its n-grams, and a language's prototype bundles the
profiles of its texts. A text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.word_hashes import text_slices

DIMENSIONS = 1024
LETTERS = 4096  # letters whose code points agree modulo this share a vector
SLICE_BYTES = 1 << 20
SLICE_ROWS = 512
HELD_GRAMS = 8192
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """For each code point 0 if it is no letter, else its vector's number."""
    codes = np.zeros(0x110000, np.int16)
    letters = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    codes[letters] = 1 + letters % (LETTERS - 1)
    return codes


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(11)).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))


def profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Profiles of length 1, and whether each text has a letter; a text without has the zero vector."""
    joined = "\n".join(["", *((t or "").replace("\n", " ") for t in texts), ""]).lower()
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letter_codes()[points]
    text = np.cumsum(points == 10) - 1
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0  # one gap after each word
    keep[0] = True
    codes, text = codes[keep], text[keep]
    used = np.flatnonzero(np.bincount(codes, minlength=LETTERS))
    small = np.zeros(LETTERS, np.int64)
    small[used] = np.arange(len(used))
    of = np.flatnonzero(codes[1:-1] > 0) + 1  # three letters or gaps around a letter never leave its text
    n, s = len(used), small[codes]
    grams, which = np.unique((s[of - 1] * n + s[of]) * n + s[of + 1], return_inverse=True)
    order = np.argsort(which, kind="stable")
    row, which = text[of][order], which[order]
    letters, bundled = _letter_vectors()[used], np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(grams), HELD_GRAMS):
        own = grams[at:at + HELD_GRAMS]
        low, high = np.searchsorted(which, [at, at + HELD_GRAMS])
        bound = np.roll(letters, 2, 1)[own // (n * n)] * np.roll(letters, 1, 1)[own // n % n] * letters[own % n]
        counts = np.bincount(row[low:high] * len(own) + which[low:high] - at, minlength=len(texts) * len(own))
        bundled += np.sqrt(counts.reshape(len(texts), -1), dtype=np.float32) @ bound
    norms = np.linalg.norm(bundled, axis=1, keepdims=True)
    return bundled / np.maximum(norms, 1e-9), np.bincount(text[of], minlength=len(texts)) > 0


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in text_slices(batches, 0, SLICE_BYTES, SLICE_ROWS):
        found, _ = profiles(batch.column(0).to_pylist())
        languages = np.array(batch.column(1).to_pylist())
        for language in np.unique(languages):
            total[str(language)] = total.get(str(language), 0) + found[languages == language].sum(0, dtype=np.float64)
    yield pa.record_batch([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.list_(pa.float64()))],
                          ["language", "profile"])


def learn_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     training_rows: int = 20_000) -> dict[str, list[float]]:
    """Prototype of each language, from about ``training_rows`` rows at most.

    With more labelled rows than that, rows are drawn by a hash of their text. Copies count once, so a
    text that fills much of the corpus doesn't break the bound. Null texts and languages
    are left out; without labelled rows the result is empty.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    share = min(1.0, training_rows / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))).distinct()
    total: dict[str, np.ndarray] = {}
    # A task returns one vector per language, and the bounded sample bounds the number of tasks with rows.
    for row in drawn.repartition(8).mapInArrow(_sums, "language string, profile array<double>").collect():
        total[row.language] = total.get(row.language, 0) + np.array(row.profile)
    return {k: (v / max(np.linalg.norm(v), 1e-9)).tolist() for k, v in sorted(total.items())}


def identify(documents: DataFrame, prototypes: dict[str, list[float]], text_col: str = "text",
             lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """Add the predicted language and its cosine (0 to 1) to every row.

    Texts that are null or have no letter, and all texts if there are no prototypes, get ``und`` and 0.
    Of equally near languages the first by name wins. Existing columns of the output names are replaced.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.array([*prototypes.values()] or np.zeros((0, DIMENSIONS)), np.float32)
    others = documents.drop(lang_out, score_out)
    place = others.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, place, SLICE_BYTES, SLICE_ROWS):
            found, lettered = profiles(batch.column(place).to_pylist())
            near = np.concatenate([found @ matrix.T, np.full((len(found), 1), -2, np.float32)], 1)
            near[~lettered, -1] = 2
            best = near.argmax(1)
            score = np.where(best == len(matrix), 0, np.clip(near.max(1), 0, 1)).astype(np.float64)
            yield pa.record_batch([*batch.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                  [*batch.schema.names, lang_out, score_out])

    schema = T.StructType([*others.schema, T.StructField(lang_out, T.StringType()),
                           T.StructField(score_out, T.DoubleType())])
    return others.mapInArrow(run, schema)


def predict_languages(documents: DataFrame, training: Column, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Learn from the rows where ``training`` holds and predict every row."""
    return identify(documents, learn_prototypes(documents.where(training), text_col, lang_col), text_col)
