"""Repair of conversations whose turns are lost, empty, repeated, cut off or given to the wrong speaker.

A repaired conversation may open with a system turn; user and assistant then take turns, and the assistant has the
last word. The cheapest edits are found by a depth-first branch-and-bound search per conversation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1
SPACE = " \t\n\v\f\r"
#: Which state each speaker leads to: 0 nothing yet, 1 after the system turn, 2 user spoke last, 3 assistant spoke last.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
STATES = range(4)
NAMES = {"u": "user", "a": "assistant"}


def _turn_edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn in a state: (edit, cost, next state), by the letters of the edits.

    ``code`` is the speaker's initial, in upper case if the text is cut off, or "-" for a turn that must go.
    """
    edits = [(DELETE, COSTS[DELETE], state)]
    if code == "-":
        return edits
    late = CUT_OFF if code.isupper() else 0
    if (state, code.lower()) in STEPS:
        edits.append((KEEP, COSTS[KEEP] + late, STEPS[state, code.lower()]))
    edits += [(REROLE, COSTS[REROLE] + late, after) for (before, who), after in STEPS.items() if before == state and who != "s"]
    return edits


def _inserts(state: int) -> list[tuple[str, int, int]]:
    return [(INSERT, COSTS[INSERT], after) for (before, who), after in STEPS.items() if before == state and who != "s"]


def suffix_bounds(codes: str) -> list[list[float]]:
    """For every turn and state, the least that the edits from there on can cost."""
    def with_inserts(costs: list[float]) -> list[float]:
        for _ in range(2):  # a third inserted turn in a row only repeats a state
            costs = [min([costs[s], *(cost + costs[to] for _, cost, to in _inserts(s))]) for s in STATES]
        return costs

    bounds = [with_inserts([0 if s in ENDS else math.inf for s in STATES])]
    for code in reversed(codes):
        bounds.append(with_inserts([min(cost + bounds[-1][to] for _, cost, to in _turn_edits(code, s)) for s in STATES]))
    return bounds[::-1]


@lru_cache(1 << 14)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of a repair and its edits' letters in order, the least in ASCII order among equals.

    ``codes`` describes the turns as in ``_turn_edits``. The search goes down through the edits in the order of their
    letters. It leaves a branch whose cost and bound don't stay below the best repair so far, or that comes
    to a turn and state which an earlier branch, with lesser letters, reached as cheaply. At first the best repair
    is taken to cost one more than the bound of the whole, which some repair meets.
    """
    bounds = suffix_bounds(codes)
    best, audit = bounds[0][0] + 1, ""
    seen: dict[tuple[int, int], int] = {}
    letters: list[str] = []
    stack = [(0, 0, 0, 0, "")]  # turn, state, cost, number of letters, last letter
    while stack:
        turn, state, cost, count, letter = stack.pop()
        del letters[max(count - 1, 0):]
        letters += letter
        if cost + bounds[turn][state] >= best or seen.get((turn, state), math.inf) <= cost:
            continue
        seen[turn, state] = cost
        if turn == len(codes) and state in ENDS:
            best, audit = cost, "".join(letters)
            continue
        edits = _inserts(state) + (_turn_edits(codes[turn], state) if turn < len(codes) else [])
        stack += [(turn + (edit != INSERT), to, cost + price, count + 1, edit) for edit, price, to in sorted(edits, reverse=True)]
    return best, audit


def apply_edits(audit: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    out, state, left = [], 0, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = NAMES["a" if state == 2 else "u"]
        out.append((role, text))
        state = STEPS[state, role[0]]
    return out


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given its (turn, role, text) in order."""
    numbers = {turn for turn, _, _ in turns if turn is not None}
    seen: set[tuple[str, str]] = set()
    faults, codes = Counter(), []
    for _, role, text in turns:
        told = text.rstrip(SPACE)
        fault = "blank" if not told else "duplicate" if (role, text) in seen else "truncated" if told[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        code = role[0] if role[:1] in ("s", "u", "a") else "x"
        codes.append("-" if fault in ("blank", "duplicate") else code.upper() if fault else code)
    cost, audit = cheapest_edits("".join(codes))
    starts = [role[:1] for _, role, _ in turns]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "blank": faults["blank"], "duplicate": faults["duplicate"], "truncated": faults["truncated"],
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:])), "cost": cost, "audit": audit,
            "turns": [{"role": r, "text": t} for r, t in apply_edits(audit, [turn[1:] for turn in turns])]}


def _repaired(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by conversation; the last one of a batch may go on in the next.
        now, turns = None, []
        for batch in batches:
            done = []
            for key, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if turns and key != now:
                    done.append({"id": now, **repair(turns)})
                    turns = []
                now = key
                turns.append(tuple(turn))
            yield pa.RecordBatch.from_pylist(done, schema)
        if turns:
            yield pa.RecordBatch.from_pylist([{"id": now, **repair(turns)}], schema)
    return run


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Return (id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns), one row per conversation.

    ``gaps`` counts turn numbers that are missing between the first and the last one. A turn is blank, else a
    duplicate of an earlier one, else truncated if its text doesn't end like a sentence; ``illegal`` counts neighbours
    out of turn. ``audit`` holds one letter per edit: K keep, R give to the other speaker, D delete, I insert an empty turn;
    ``turns`` are the repaired (role, text). Turns are ordered by number, nulls first, then role and text. Null roles
    and texts count as empty, and rows with a null id form one conversation. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = (turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
            .repartition("id").sortWithinPartitions("id", "turn", "role", "text"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), *((c, pa.int64()) for c in counts), ("audit", pa.string()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    return rows.mapInArrow(_repaired(schema), f"id {kind.simpleString()}, {', '.join(c + ' long' for c in counts)}, audit string,"
                           " turns array<struct<role: string, text: string>>").withColumnRenamed("id", id_col)
