"""A Katz back-off language model over words.

Every word, pair and longer n-gram of the training rows counts, however rare. Counts are
discounted by Good-Turing estimates up to five occurrences, and what the discounts free goes to the next
shorter history with weights that make each distribution sum to 1. One event stands for all unseen words.

The n-grams grow with the corpus, so no task holds them all. The texts are encoded in slices. For
one order after the other, each slice sends its distinct n-grams to ranges of their histories'
hashes; each range adds up the counts and answers the slices. N-grams with the same history meet in one
range, which also yields the history's back-off weight. Histories with many occurrences are split
into groups by the next word, so no word, pair, text or group of copies needs a task of its own.

Most n-grams longer than pairs are distinct, so what the slices send is larger than the texts. Histories
take turns there, and only the n-grams of one turn are on disk at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.word_hashes import mix, text_slices, word_hashes
from rivulet.session import shuffles_removed, work_path

DISCOUNTED = 5
RANGE_TOKENS = 6_000_000
GROUP_TOKENS = 100_000
SLICE_BYTES = 4 << 20
TURNS = 2
END = np.uint64(0)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_KEY_BITS = np.uint64(48)


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane: the high bytes of small or ascending ones take no room."""
    if values.dtype.kind == "u" and len(values):
        values = values.astype(np.min_scalar_type(values.max()), copy=False)
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(7, "little") + bytes([values.itemsize]) + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = data[7]
    planes = pa.decompress(data[8:], int.from_bytes(data[:7], "little"), "zstd", asbytes=True)
    stored = kind if size == np.dtype(kind).itemsize else f"u{size}"
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(stored).ravel().astype(kind, copy=False)


def _joined(parts: list[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpack(p, kind) for p in parts)])


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slice: its distinct words, and for each token which of them it is. Each text ends in ``END``."""
    for batch in text_slices(batches, 2, SLICE_BYTES):
        hashes, bounds = word_hashes(batch.column(2))
        words, places = np.unique(np.insert(hashes, bounds[1:], END), return_inverse=True)
        lengths = np.diff(bounds) + 1
        train = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
        packed = [train, lengths.astype(np.uint32), words, places.astype(np.uint32)]
        yield pa.record_batch([pa.array([uuid.uuid4().int >> 65], pa.int64()), ids, pa.array([int(lengths.sum())], pa.int64()),
                               pa.array([int(lengths[train].sum())], pa.int64()), *(pa.array([_pack(x)], pa.binary()) for x in packed)],
                              ["slice", "ids", "tokens", "learned", "train", "lengths", "words", "places"])


class _Asked:
    """The distinct n-grams of a slice, ordered by range, group of their history, and hash."""

    def __init__(self, grams: np.ndarray, histories: np.ndarray, met: np.ndarray, train: np.ndarray,
                 ranges: int, group_tokens: int, known: tuple[np.ndarray, np.ndarray] | None = None):
        distinct, which = known or np.unique(grams, return_inverse=True)
        token = np.empty(len(distinct), np.int64)
        token[which] = np.arange(len(grams))
        groups = histories[token]
        large = met >= group_tokens
        if large.any():
            split = np.flatnonzero(large[token])
            groups[split] += (distinct[split] >> np.uint64(32)) % (1 + met[token[split]] // group_tokens).astype(np.uint64) * _STEP
        groups = mix(groups)
        # A text outside training may need the weight of a split history, so it asks all groups of it.
        far = np.flatnonzero(large & ~train)
        far = far[np.unique(histories[far], return_index=True)[1]]
        self.splits = 1 + met[far] // group_tokens
        nth = np.arange(self.splits.sum()) - np.repeat(np.cumsum(self.splits) - self.splits, self.splits)
        groups = np.concatenate([groups, mix(np.repeat(histories[far], self.splits) + nth.astype(np.uint64) * _STEP)])
        part = (groups >> _KEY_BITS) * np.uint64(ranges) >> np.uint64(16)
        groups = part << _KEY_BITS | groups & np.uint64((1 << 48) - 1)
        order = np.argsort(groups)
        groups = groups[order]
        fresh = np.ones(len(groups), bool)
        fresh[1:] = groups[1:] != groups[:-1]
        self.starts = np.flatnonzero(fresh)
        self.groups = groups[self.starts]
        self.group_of = np.cumsum(fresh) - 1
        order = np.sort(self.group_of << 32 | order) & 0xFFFFFFFF  # as a stable sort, in less time
        at = np.empty(len(order), np.int64)
        at[order] = np.arange(len(order))
        self.place = at[which]  # of each token's n-gram
        self.probes = self.group_of[at[len(distinct):]]
        self.size = len(order)
        self.distinct, self.places = distinct, at[:len(distinct)]

    def keys(self) -> np.ndarray:
        out = np.zeros(self.size, np.uint32)
        out[self.places] = np.maximum(self.distinct.astype(np.uint32), 1)  # 0 only asks for the group's sums
        return out

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Values of the tokens as values of the n-grams."""
        out = np.zeros(self.size, np.uint64)
        out[self.place] = values
        return out

    def whole(self, told: np.ndarray, open_: np.ndarray) -> np.ndarray:
        """Values told of the open groups as values of all, where those of a split history are added up."""
        values = np.zeros((len(open_), *told.shape[1:]), told.dtype)
        values[open_] = told
        if len(self.splits):
            values[self.probes] = np.repeat(np.add.reduceat(values[self.probes], np.cumsum(self.splits) - self.splits), self.splits, axis=0)
        return values


def _turns(order: int, dealt: tuple[int, int]) -> int:
    return 1 if order < 3 else min(TURNS, dealt[0])


class _Slice:
    """A slice's tokens, and for each order the n-gram that ends at each token with its training count.

    Before a text, its end stands for all history: an n-gram reaches back to one end at most.
    """

    def __init__(self, row: dict, dealt: tuple[int, int]):
        self.dealt = dealt
        lengths = _unpack(row["lengths"], np.uint32).astype(np.int64)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.train = np.repeat(_unpack(row["train"], bool), lengths)
        self.distinct = _unpack(row["words"], np.uint64), _unpack(row["places"], np.uint32)
        self.words = self.distinct[0][self.distinct[1]]
        self.inner = np.arange(len(self.words)) - np.repeat(self.starts, lengths)
        self.before = np.arange(-1, len(self.words) - 1)
        self.before[self.starts] = self.starts + lengths - 1
        self.grams, self.counts = self.words, np.zeros(len(self.words), np.int64)
        self.answers = row.get("answers") or []

    def reach(self, order: int) -> None:
        """Go on to the n-grams of this order. Shorter ones must be answered."""
        self.endings = self.counts
        if order == 1:
            self.at, self.histories, self.met = np.arange(len(self.words)), self.words, self.counts
        else:
            at = np.flatnonzero(self.inner >= order - 2)
            at = at[self.counts[self.before[at]] > 0]  # nothing was met after a history that was not
            before = self.before[at]
            self.at, self.histories, self.met = at, self.grams[before], self.counts[before]
            self.grams = np.zeros(len(self.words), np.uint64)
            self.grams[at] = mix(self.histories * _STEP + self.words[at])
        self.counts = np.zeros(len(self.words), np.int64)

    def ask(self, order: int, turn: int) -> tuple[np.ndarray, _Asked]:
        """The tokens that end an n-gram of this turn, and the n-grams."""
        turns = _turns(order, self.dealt)
        mine = slice(None) if turns == 1 else np.flatnonzero(self.histories % np.uint64(turns) == turn)
        at = self.at[mine]
        return at, _Asked(self.grams[at], self.histories[mine], self.met[mine], self.train[at], *self.dealt,
                          self.distinct if order == 1 else None)

    def told(self, order: int, turn: int, name: str, kind: type) -> np.ndarray:
        return _joined([a[name] for a in self.answers if (a["order"], a["turn"]) == (order, turn)], kind)

    def hear(self, order: int) -> Iterator[tuple[int, np.ndarray, _Asked]]:
        """Take the counts from the answers, turn by turn."""
        self.reach(order)
        for turn in range(_turns(order, self.dealt)):
            at, asked = self.ask(order, turn)
            self.heard = self.told(order, turn, "counts", np.uint64)
            self.counts[at] = self.heard[asked.place]
            yield turn, at, asked


def _slices(batches: Iterator[pa.RecordBatch], dealt: tuple[int, int]) -> Iterator[tuple[dict, _Slice]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].as_py() for name in batch.schema.names if name != "ids"}
            if "ids" in batch.schema.names:
                row["ids"] = batch.column("ids")[k].values
            yield row, _Slice(row, dealt)


def _questions(order: int, turn: int, dealt: tuple[int, int]):
    """Send each slice's distinct n-grams of a turn with their training counts, and the counts of their endings, to the ranges.

    ``dealt``: how many ranges there are, and how many occurrences of a history go to one group.
    """
    ranges = dealt[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tokens in _slices(batches, dealt):
            for k in range(1, order):
                for _ in tokens.hear(k):
                    pass
            tokens.reach(order)
            at, asked = tokens.ask(order, turn)
            times = np.bincount(asked.place, weights=tokens.train[at], minlength=asked.size).astype(np.uint32)
            endings = asked.spread(tokens.endings[at])
            sizes = np.diff(asked.starts, append=asked.size).astype(np.uint32)
            cuts = np.searchsorted(asked.groups >> _KEY_BITS, np.arange(ranges + 1, dtype=np.uint64))
            bounds = np.append(asked.starts, asked.size)[cuts]
            keys = asked.groups & np.uint64((1 << 48) - 1)
            parts = np.flatnonzero(np.diff(cuts))
            columns = [[_pack(x[c[p]:c[p + 1]]) for p in parts]
                       for x, c in ((keys, cuts), (sizes, cuts), (asked.keys(), bounds), (times, bounds), (endings, bounds))]
            yield pa.record_batch([pa.array(parts, pa.int32()), pa.array([row["slice"]] * len(parts), pa.int64()),
                                   *(pa.array(c, pa.binary()) for c in columns)],
                                  ["part", "slice", "groups", "sizes", "keys", "times", "endings"])
    return run


def _answers(factors: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Add up a range's training counts and tell each slice those of its n-grams.

    For histories that a slice continues in an unseen way it also gets how many n-grams with that history occur
    1, 2, ... times, and the sum of their endings' discounted counts. Slice null: how many n-grams occur 0, 1, ... times, and at all.
    """
    def run(table: pa.Table) -> pa.Table:
        groups, sizes, keys, times, endings = (
            [_unpack(x, kind) for x in table[name].to_pylist()]
            for name, kind in (("groups", np.uint64), ("sizes", np.uint32), ("keys", np.uint32), ("times", np.uint32), ("endings", np.uint64)))
        group_cuts, cuts = (np.cumsum([0, *map(len, x)]) for x in (groups, keys))
        lengths = np.concatenate(sizes).astype(np.int64)
        found, group = np.unique(np.concatenate(groups), return_inverse=True)
        distinct, which = np.unique(np.repeat(group, lengths).astype(np.uint64) << np.uint64(32) | np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, weights=np.concatenate(times), minlength=len(distinct)).astype(np.int64)
        ending = np.zeros(len(distinct), np.int64)
        ending[which] = np.concatenate(endings)
        own = (distinct >> np.uint64(32)).astype(np.int64)
        sums = np.bincount(own, np.where(total > 0, ending * factors[np.minimum(ending, DISCOUNTED + 1)], 0), len(found))
        counts = total[which].astype(np.uint64)
        open_ = np.logical_or.reduceat(counts == 0, np.cumsum(lengths) - lengths)
        told = group[open_]
        sums, few = sums[told], np.empty((len(told), DISCOUNTED), np.uint32)
        for r in range(1, DISCOUNTED + 1):
            few[:, r - 1] = np.bincount(own[total == r], minlength=len(found))[told]
        group_cuts = np.append(0, np.cumsum(open_))[group_cuts]
        levels = [*(int(np.count_nonzero(total == r)) for r in range(DISCOUNTED + 2)), int(np.count_nonzero(total))]
        spans, group_spans = ([slice(a, b) for a, b in zip(c[:-1], c[1:], strict=True)] for c in (cuts, group_cuts))
        return pa.table({"slice": pa.array([*table["slice"].to_pylist(), None], pa.int64()),
                         "part": pa.array([*table["part"].to_pylist(), table["part"][0].as_py()], pa.int32()),
                         "counts": pa.array([*(_pack(counts[s]) for s in spans), None], pa.binary()),
                         "few": pa.array([*(_pack(few[s].ravel()) for s in group_spans), None], pa.binary()),
                         "sums": pa.array([*(_pack(sums[s]) for s in group_spans), None], pa.binary()),
                         "levels": pa.array([*([None] * table.num_rows), levels], pa.list_(pa.int64()))})
    return run


def discounts(times: list[int]) -> np.ndarray:
    """Good-Turing factors for 0 to ``DISCOUNTED`` occurrences; ``times[r]`` n-grams occur r times.

    Where the counts of counts give no factor between 0 and 1, nothing is discounted.
    """
    out = np.ones(DISCOUNTED + 1)
    if times[1]:
        cut = (DISCOUNTED + 1) * times[DISCOUNTED + 1] / times[1]
        for r in range(1, DISCOUNTED + 1):
            if times[r] and cut < 1:
                factor = ((r + 1) * times[r + 1] / (r * times[r]) - cut) / (1 - cut)
                out[r] = factor if 0 < factor < 1 else 1
    return out


def _scores(factors: list[np.ndarray], unseen: float, learned: int, dealt: tuple[int, int]):
    """Per text: tokens, known tokens, their smoothed log counts, and the log probability.

    ``factors`` are the discounts by order. Each history keeps half an occurrence for what it has not met.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tokens in _slices(batches, dealt):
            for _ in tokens.hear(1):
                pass
            words = tokens.counts
            prob = np.where(words > 0, words * factors[0][np.minimum(words, DISCOUNTED + 1)] / (learned + 0.5), unseen)
            logs = np.log10(prob)
            shorter = np.full(len(words), learned)
            for order in range(2, len(factors) + 1):
                before, factor = tokens.counts, factors[order - 1]
                for turn, at, asked in tokens.hear(order):
                    met, wider, count = before[tokens.before[at]], shorter[tokens.before[at]], tokens.counts[at]
                    seen = count > 0
                    logs[at[seen]] = np.log10(count[seen] * factor[np.minimum(count[seen], DISCOUNTED + 1)] / (met[seen] + 0.5))
                    open_ = np.zeros(len(asked.groups), bool)
                    open_[np.searchsorted(asked.starts, np.flatnonzero(tokens.heard == 0), side="right") - 1] = True
                    few = asked.whole(tokens.told(order, turn, "few", np.uint32).reshape(-1, DISCOUNTED).astype(np.int64), open_)
                    sums = asked.whole(tokens.told(order, turn, "sums", np.float64), open_)
                    back = ~seen
                    group = asked.group_of[asked.place[back]]
                    freed = 0.5 + few[group] @ (np.arange(1, DISCOUNTED + 1) * (1 - factor[1:DISCOUNTED + 1]))
                    logs[at[back]] += np.log10(freed / (met[back] + 0.5) * (wider[back] + 0.5) / (wider[back] + 0.5 - sums[group]))
                shorter = before
            sums = [np.add.reduceat(v, tokens.starts) for v in ((words > 0).astype(np.int64), np.log10(words + 0.5), logs)]
            yield pa.record_batch([row["ids"], pa.array(tokens.lengths), *map(pa.array, sums)],
                                  ["id", "n_tokens", "known", "smoothed", "score"])
    return run


def _bucketed(rows: DataFrame, key: str, path: str) -> DataFrame:
    """Store rows in buckets of ``key``, so that joins on it move only the other side. No table stays in the catalog."""
    spark = rows.sparkSession
    name = f"katz_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, key).option("path", path).format("parquet").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files stay, since it has a path of its own
    return stored


def score_texts(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = 3) -> DataFrame:
    """Score every row with a model of the rows where ``training`` holds.

    A text's tokens are its words, A to Z as a to z, and one end. Returns (id, n_tokens, n_known,
    train_tokens, base_score, score), one row per row of ``documents``: ``n_known`` tokens
    occur in training, ``base_score`` is the log10 probability under unigrams with half a
    count added, ``score`` that of the back-off model. Null texts count as empty. Without training rows
    both scores rest on the added half counts. Other columns are ignored.
    """
    spark = documents.sparkSession
    root = work_path(spark, "katz")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("train"), text.alias("text"))
    id_type = documents.schema[id_col].dataType.simpleString()

    encoded = _bucketed(rows.mapInArrow(_encoded, f"slice long, ids array<{id_type}>, tokens long, learned long, train binary, "
                                        "lengths binary, words binary, places binary"), "slice", f"{root}/encoded")
    tokens, learned = (n or 0 for n in encoded.agg(F.sum("tokens"), F.sum("learned")).first())
    dealt = max(1, math.ceil(tokens / RANGE_TOKENS)), GROUP_TOKENS

    def with_answers(columns: list[str], kinds: list[str]) -> DataFrame:
        """The slices with the answers to all n-grams so far."""
        if not told:
            return encoded.select(*columns)
        all_told = told[0]
        for more in told[1:]:
            all_told = all_told.unionByName(more)
        answers = (all_told.where(F.col("slice").isNotNull()).groupBy("slice")
                   .agg(F.array_sort(F.collect_list(F.struct("order", "turn", "part", *kinds))).alias("answers")))
        return encoded.select(*columns).join(answers, "slice", "left")

    told: list[DataFrame] = []
    factors, levels = [np.ones(DISCOUNTED + 2)], []
    for k in range(1, order + 1):
        slices = with_answers(["slice", "train", "lengths", "words", "places"], ["counts"])
        paths = [f"{root}/answers/{k}/{turn}" for turn in range(_turns(k, dealt))]
        for turn, path in enumerate(paths):
            answers = (slices.mapInArrow(_questions(k, turn, dealt), "part int, slice long, groups binary, sizes binary, keys binary, "
                                         "times binary, endings binary")
                       .groupBy("part").applyInArrow(_answers(factors[-1]), "slice long, part int, counts binary, few binary, sums binary, "
                                                     "levels array<long>"))
            with shuffles_removed(spark):
                answers.write.parquet(path)
            told.append(spark.read.parquet(path).withColumns({"order": F.lit(k), "turn": F.lit(turn)}))
        levels.append(spark.read.parquet(*paths).where(F.col("slice").isNull()).agg(
            *(F.coalesce(F.sum(F.col("levels")[r]), F.lit(0)) for r in range(DISCOUNTED + 3))).first())
        factors.append(np.append(discounts(list(levels[-1][:DISCOUNTED + 2])), 1.0))
    factors = factors[1:]

    freed = sum(r * levels[0][r] * (1 - factors[0][r]) for r in range(1, DISCOUNTED + 1))
    unseen = (0.5 + freed) / (learned + 0.5) if learned else 0.5
    scored = (with_answers(["slice", "ids", "train", "lengths", "words", "places"], ["counts", "few", "sums"])
              .mapInArrow(_scores(factors, unseen, learned, dealt), f"id {id_type}, n_tokens long, known long, smoothed double, score double"))
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", F.col("known").alias("n_known"), F.lit(learned).cast("long").alias("train_tokens"),
        (F.col("smoothed") - F.col("n_tokens") * math.log10(learned + 0.5 * (levels[0][DISCOUNTED + 2] + 1))).alias("base_score"), "score")
