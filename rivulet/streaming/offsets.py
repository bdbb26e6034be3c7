"""Streams of log records with each record once, however often a dump captured it.

A log record is identified by its topic, partition and offset. What was seen is kept as
intervals of offsets, so the state grows with the gaps in a log and not with its records, and a copy
that comes much later is still recognised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: A partition's offsets are dealt in blocks to this many groups, which work side by side.
STRIPES = 16
BLOCK = 1 << 12


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ascending intervals that cover the same integers; neighbours without a gap become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1] + 1
    return starts[opens], reach[np.append(opens[1:], True)] if len(starts) else reach


def within(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which values lie in one of the disjoint ascending intervals."""
    if not len(starts):
        return np.zeros(len(values), bool)
    at = np.searchsorted(starts, values, side="right") - 1
    return (at >= 0) & (values <= ends[np.maximum(at, 0)])


def _first_captures(place: str, columns: list[str]):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = np.frombuffer(state.get[0], np.int64) if state.exists else np.zeros(0, np.int64)
        starts, ends = kept[:len(kept) // 2], kept[len(kept) // 2:]
        for batch in batches:
            places, first = np.unique(batch[place].to_numpy(np.int64), return_index=True)
            fresh = ~within(places, starts, ends)
            starts, ends = merge_intervals(np.append(starts, places[fresh]), np.append(ends, places[fresh]))
            yield batch.iloc[np.sort(first[fresh])][columns]
        state.update((np.append(starts, ends).tobytes(),))
    return run


def once_each(records: DataFrame, stripes: int = STRIPES, block: int = BLOCK) -> DataFrame:
    """The stream's records without repeated captures. Topic, partition and offset are never null in a log.

    There is no watermark, so no record is too late. Blocks of offsets go to ``stripes`` groups per partition in turn;
    within its stripe a record has a place without jumps between blocks, so whole blocks join into one
    interval. Both numbers belong to the checkpoint: keep them when a stream is restarted.
    """
    columns = records.columns
    # Times travel as numbers, so that no session time zone touches them.
    times = [f.name for f in records.schema.fields if f.dataType.typeName() == "timestamp"]
    keyed = (records.withColumns({t: F.unix_micros(t) for t in times})
             .withColumn("_stripe", F.expr(f"offset div {block} % {stripes}"))
             .withColumn("_place", F.expr(f"offset div {block * stripes} * {block} + offset % {block}")))
    schema = keyed.select(*columns).schema
    found = keyed.groupBy("topic", "partition", "_stripe").applyInPandasWithState(
        _first_captures("_place", columns), schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return found.withColumns({t: F.timestamp_micros(t) for t in times}).select(*columns)
