"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of distinct word shingles have a Jaccard
similarity of at least ``threshold``; the result numbers the connected
components. The join filters by *adaptive multi-match prefixes*: shingles are
ordered from rare to frequent, and two linked sets must share at least ``m``
shingles within prefixes that are ``m - 1`` shingles longer than the shortest
safe one. Each set picks its own ``m`` from the candidates that its prefix is
expected to bring; a pair is verified only if it shares the smaller ``m`` of
the two.

Steps, each a Spark job over all documents:

1. Sketch every set by size and a 64-bit key. Equal sets are one class from here on.
2. Count in how many classes each shingle occurs. Postings travel as packed
   arrays per shingle range. Shingles of one class only are dropped: they cannot
   be shared, and a class is dropped once too few of its shingles remain.
   The most frequent shingles, such as those of a common footer, need no exact count.
   They come last in the order and are dealt out by class, so none of them fills a task.
3. Classes that share a shingle of their shortest safe prefix form families.
4. Each family is joined in blocks of bounded size. A block returns only the links
   that connect classes not yet connected, never all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.components import connected_components
from rivulet.llm.word_hashes import mix, shingle_sets, text_slices
from rivulet.session import work_path

RANGE_SHINGLES = 3_000_000
BLOCK_SETS = 1024
#: One text in so many tells which shingles are frequent. That decides where postings are counted, never which sets link.
GLANCE = 64
#: A shingle is frequent from this part of an average range on, and at most so many shingles are.
FREQUENT_PART, MOST_FREQUENT = 1 / 256, 1_000_000
PACKED = "part int, owners binary, sizes binary, counts binary, shingles binary"


def _set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sizes(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            values, bounds = shingle_sets(batch.column(1), words)
            yield pa.record_batch([batch.column(0), pa.array(np.diff(bounds)), pa.array(_set_keys(values, bounds))],
                                  ["id", "n_shingles", "set_key"])
    return run


def _packed(parts: np.ndarray, owner: np.ndarray, owners: np.ndarray, sizes: np.ndarray, shingles: np.ndarray,
            width: int) -> pa.RecordBatch:
    """One row per part: its owners (ascending by position), their set sizes, shingle counts and shingles."""
    order = np.argsort(parts, kind="stable")
    parts, owner, shingles = parts[order], owner[order], shingles[order]
    fresh = np.ones(len(parts), bool)
    fresh[1:] = (parts[1:] != parts[:-1]) | (owner[1:] != owner[:-1])
    groups = np.flatnonzero(fresh)
    counts = np.diff(groups, append=len(parts)).astype(np.uint32)
    of = owner[groups]
    rows = np.flatnonzero(np.diff(parts[groups], prepend=-1))
    low = shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    cut = [(a, b, groups[a], groups[b] if b < len(groups) else len(parts))
           for a, b in zip(rows, [*rows[1:], len(groups)], strict=True)]
    return pa.record_batch([
        pa.array(parts[groups[rows]].astype(np.int32)),
        pa.array([owners[of[a:b]].tobytes() for a, b, _, _ in cut], pa.binary()),
        pa.array([sizes[of[a:b]].astype(np.uint32).tobytes() for a, b, _, _ in cut], pa.binary()),
        pa.array([counts[a:b].tobytes() for a, b, _, _ in cut], pa.binary()),
        pa.array([low[c:d].tobytes() for _, _, c, d in cut], pa.binary())],
        ["part", "owners", "sizes", "counts", "shingles"])


def _unpacked(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    joined = [np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
              for c, kind in (("owners", np.int64), ("sizes", np.uint32), ("counts", np.uint32), ("shingles", np.uint8))]
    wide = np.zeros((len(joined[3]) // width, 8), np.uint8)
    wide[:, :width] = joined[3].reshape(-1, width)
    return joined[0], joined[1], joined[2].astype(np.int64), wide.view("<u8").ravel()


def _every_shingle(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            yield pa.record_batch([pa.array(shingle_sets(batch.column(0), words)[0].view(np.int64))], ["shingle"])
    return run


def frequent_shingles(texts: DataFrame, words: int, total: int, ranges: int) -> np.ndarray:
    """Shingles that would fill much of a range, ascending. ``total`` counts the shingles of all sets.

    All shingles together have ``total`` postings, so only about ``MOST_FREQUENT`` can reach the bound, however many texts there are.
    """
    least = total / min(ranges / FREQUENT_PART, MOST_FREQUENT)
    seen = texts.select("text").where(F.pmod(F.xxhash64("text"), F.lit(GLANCE)) == 0).distinct()
    often = (seen.mapInArrow(_every_shingle(words), "shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"))
             .where((F.col("sets") > 1) & (F.col("sets") * GLANCE >= least)).select("shingle").toArrow())
    return np.sort(often.column(0).to_numpy().view(np.uint64))


def _postings(words: int, ranges: int, frequent: np.ndarray):
    """Send each shingle of a set to the range of its leading bits, as 48 bits.

    Frequent shingles go to as many further ranges, by their set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            values, bounds = shingle_sets(batch.column(0), words)
            keys, sizes = _set_keys(values, bounds), np.diff(bounds)
            once = np.zeros(len(sizes), bool)
            once[np.unique(keys, return_index=True)[1]] = True
            owner = np.repeat(np.arange(len(sizes)), sizes)
            kept = once[owner]
            if kept.any():
                owner, values = owner[kept], values[kept]
                part = (((values >> np.uint64(40)) * np.uint64(ranges)) >> np.uint64(24)).astype(np.int64)
                if len(frequent):
                    often = frequent[np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)] == values
                    part[often] = ranges + (mix(keys.view(np.uint64)) % np.uint64(ranges)).astype(np.int64)[owner[often]]
                yield _packed(part, owner, keys, sizes, values, 6)
    return run


def _shared_shingles(ranges: int):
    """Keep the shingles of two classes or more, led by how many, and send them to their class."""
    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        owners, sizes, counts, shingles = _unpacked(table, 6)
        once = np.zeros(len(owners), bool)
        once[np.unique(owners, return_index=True)[1]] = True
        owner = np.repeat(np.arange(len(owners)), counts)
        shingles, owner = shingles[once[owner]], owner[once[owner]]
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        runs = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
        found = np.diff(runs, append=len(shingles))
        if part < ranges:
            level = np.minimum(62, 4 * np.log2(found)).astype(np.uint64)
            often = np.repeat(found, found) > 1
            led = ((np.repeat(level, found) << np.uint64(58)) | (np.uint64(part % 1024) << np.uint64(48)) | shingles)[often]
        else:
            often, led = np.ones(len(shingles), bool), (np.uint64(63 << 58)) | shingles
        owner = owner[often]
        if not len(owner):
            return pa.table({c: pa.array([], pa.int32() if c == "part" else pa.binary())
                             for c in ("part", "owners", "sizes", "counts", "shingles")})
        order = np.lexsort((led, owner))
        owner, led = owner[order], led[order]
        to = (mix(owners.view(np.uint64)) % np.uint64(ranges)).astype(np.int64)
        return pa.Table.from_batches([_packed(to[owner], owner, owners, sizes, led, 8)])
    return run


def _least_shared(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The smallest number of shingles that a set of this size shares with any partner."""
    return -(-percent * sizes // 100)


def _assembled(percent: int):
    def run(table: pa.Table) -> pa.Table:
        owners, sizes, counts, shingles = _unpacked(table, 8)
        keys, which = np.unique(owners, return_inverse=True)
        size = np.zeros(len(keys), np.int64)
        size[which] = sizes
        total = np.bincount(which, weights=counts, minlength=len(keys)).astype(np.int64)
        owner = np.repeat(which, counts)
        alive = total >= _least_shared(size, percent)
        kept = alive[owner]
        shingles, owner = shingles[kept], owner[kept]
        order = np.lexsort((shingles, owner))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(total[alive])]).astype(np.int32)),
                                         pa.array(shingles[order].view(np.int64)))
        return pa.table({"set_key": keys[alive], "n": size[alive], "shared": lists})
    return run


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    return np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())


def join_block(sizes: np.ndarray, bounds: np.ndarray, shingles: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of one block, as few as do so.

    ``shingles`` holds each set's shared shingles from rare to frequent. Pairs whose
    sets are connected already are not verified again.
    """
    m, held = len(sizes), np.diff(bounds)
    _, ids, df = np.unique(shingles, return_inverse=True, return_counts=True)
    least = _least_shared(sizes, percent)
    cost = np.concatenate([[0], np.cumsum(df[ids] - 1)])
    best, matches, prefix = np.full(m, np.inf), np.ones(m, np.int64), np.zeros(m, np.int64)
    for k in (1, 2, 3, 4, 6, 8, 12, 16):
        # Shingles of this class alone come first in its order and can't match.
        length = np.clip(sizes - least + k - (sizes - held), 0, held)
        reads = cost[bounds[:-1] + length] - cost[bounds[:-1]]
        now = np.where(k <= least, reads + reads / k * 8, np.inf)
        better = now < best
        best[better], matches[better], prefix[better] = now[better], k, length[better]
    owner = np.repeat(np.arange(m), held)

    def index(of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(ids[of], kind="stable")
        return owner[of][order], np.concatenate([[0], np.cumsum(np.bincount(ids[of], minlength=len(df)))])

    everything, every_start = index(np.arange(len(ids)))
    leading, lead_start = index(_ranges(bounds[:-1], bounds[:-1] + prefix))
    component, links = np.arange(m), []
    for x in np.flatnonzero(best > 0):
        lead = ids[bounds[x]:bounds[x] + prefix[x]]
        hits = np.bincount(leading[_ranges(lead_start[lead], lead_start[lead + 1])], minlength=m)
        maybe = np.flatnonzero((hits >= np.minimum(matches, matches[x])) & (component != component[x])
                               & (100 * sizes >= percent * sizes[x]) & (100 * sizes[x] >= percent * sizes))
        if not len(maybe):
            continue
        own = ids[bounds[x]:bounds[x + 1]]
        common = np.bincount(everything[_ranges(every_start[own], every_start[own + 1])], minlength=m)[maybe]
        linked = maybe[100 * common >= percent * (sizes[x] + sizes[maybe] - common)]
        roots, one = np.unique(component[linked], return_index=True)
        links += [(int(x), int(linked[i])) for i in one]
        if len(roots):
            component[np.isin(component, roots)] = component[x]
    return links


def _block_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        shared = table.column("shared").combine_chunks()
        bounds = shared.offsets.to_numpy().astype(np.int64)
        keys = table.column("set_key").to_numpy()
        links = join_block(table.column("n").to_numpy(), bounds - bounds[0],
                           shared.flatten().to_numpy().view(np.uint64), percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": keys[a], "b": keys[b]})
    return run


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 75) -> DataFrame:
    """Return (id, n_shingles, component_id), one row per row of ``documents``.

    Sets are linked when ``100 * intersection >= percent * union``. ``component_id``
    is the smallest id that links reach, the row's own included. Null, empty and
    blank texts have no shingles and link with nothing. A null id gives a row whose
    component is the smallest id of its texts' component, or null. Rows that repeat an
    id stay apart unless their texts link. Other columns are ignored.
    """
    spark = documents.sparkSession
    root = work_path(spark, "ngram_join")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts.mapInArrow(_sizes(words), "id long, n_shingles long, set_key long").write.parquet(f"{root}/sizes")
    sizes = spark.read.parquet(f"{root}/sizes")
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = max(8, math.ceil(total / RANGE_SHINGLES))

    frequent = frequent_shingles(texts, words, total, ranges)
    (texts.select("text").mapInArrow(_postings(words, ranges, frequent), PACKED)
     .groupBy("part").applyInArrow(_shared_shingles(ranges), PACKED)
     .groupBy("part").applyInArrow(_assembled(percent), "set_key long, n long, shared array<long>")
     .write.parquet(f"{root}/classes"))
    classes = spark.read.parquet(f"{root}/classes")

    safe = F.expr(f"cast(n - ceil({percent} * n / 100) + 1 - (n - size(shared)) as int)")
    leading = classes.select("set_key", F.explode(F.slice("shared", 1, F.greatest(safe, F.lit(0)))).alias("shingle"))
    hubs = (leading.groupBy("shingle").agg(F.min("set_key").alias("hub"), F.count(F.lit(1)).alias("sets"))
            .where("sets > 1").drop("sets"))
    families = connected_components(leading.join(hubs, "shingle").where("set_key <> hub")
                                    .select("set_key", "hub").distinct(), "set_key", "hub")
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())
    blocks = (families.groupBy("component").agg(F.count(F.lit(1)).alias("sets"))
              .select("component", F.ceil(F.col("sets") / BLOCK_SETS).cast("int").alias("blocks")))
    # A small family shares a task with others; block i of a large one meets each other block once.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (families.join(blocks, "component")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                                            .otherwise(F.expr("filter(sequence(0, blocks - 1), k -> k <> own)"))))
             .select(F.col("node").alias("set_key"),
                     F.when(F.col("blocks") == 1, F.lit(0)).otherwise(F.col("component")).alias("family"),
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(4 * ranges)).cast("int"))
                     .otherwise(F.least("own", "other")).alias("low"),
                     F.greatest("own", "other").alias("high")))
    (classes.join(dealt, "set_key").groupBy("family", "low", "high")
     .applyInArrow(_block_links(percent), "a long, b long").write.parquet(f"{root}/links"))
    reached = connected_components(spark.read.parquet(f"{root}/links"), "a", "b")

    # The smallest id of each class, then of each component; a class is one row here, however many copies it has.
    first = sizes.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id"))
    first = (first.join(reached, first.set_key == reached.node, "left")
             .select("set_key", "first_id", F.coalesce("component", "set_key").alias("component")))
    least = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = first.join(least, "component").select("set_key", "component_id")
    alone = sizes.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (sizes.where("n_shingles > 0").join(labels, "set_key").select("id", "n_shingles", "component_id")
            .unionByName(alone).withColumnRenamed("id", id_col))
