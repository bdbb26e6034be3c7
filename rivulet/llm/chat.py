"""Chat formatting with a grammar round trip.

A turn is written as ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``. Each rendered
turn is parsed again at once; where the result differs from the source, its content is escaped.
An escape puts a backslash between ``<`` and ``|``, and one more where backslashes stand there
already, so that no text can form a control string and every text can be recovered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, LINE, STOP = "<|im_start|>", "\n", "<|im_end|>"
_STOP_PATTERN = r"<\|im_end\|>"
_TURN = r"(?s)^<\|im_start\|>(.*?)\n(.*)$"
_ROLE_LINE = "<|line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _parsed(turn: Column) -> Column:
    """Role and text of a rendered turn without its end."""
    return F.struct(unescape(F.replace(F.regexp_extract(turn, _TURN, 1), F.lit(_ROLE_LINE), F.lit(LINE))).alias("role"),
                    unescape(F.regexp_extract(turn, _TURN, 2)).alias("text"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """Return (id, segments), one row per conversation.

    ``segments`` are (text, loss) pairs that, joined, make up the formatted conversation; ``loss``
    marks the texts of the learned role. Turns are ordered by number, then role and text.
    Null roles and texts count as empty. Rows with a null id form one conversation. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))

    def shown(role: Column, text: Column) -> Column:
        return F.concat(F.lit(START), role, F.lit(LINE), text)

    # A turn must come back from the parser, and may hold no control string, known here or not.
    raw = shown(F.col("role"), F.col("text"))
    back = _parsed(raw)
    same = (back["role"] == F.col("role")) & (back["text"] == F.col("text"))
    same &= ~F.contains(F.concat("role", F.lit(LINE), "text"), F.lit("<|"))
    safe_role = F.replace(escape(F.col("role")), F.lit(LINE), F.lit(_ROLE_LINE))
    ready = rows.select(
        "id", "turn", "role", "text", F.when(same, F.col("role")).otherwise(safe_role).alias("shown_role"),
                        F.when(same, F.col("text")).otherwise(escape(F.col("text"))).alias("shown_text"))
    pieces = F.array(
        F.struct(F.concat(F.lit(START), "shown_role", F.lit(LINE)).alias("text"), F.lit(False).alias("loss")),
        F.struct(F.col("shown_text").alias("text"), (F.col("role") == learned_role).alias("loss")),
        F.struct(F.lit(STOP).alias("text"), F.lit(False).alias("loss")))
    whole = F.sort_array(F.collect_list(F.struct("turn", "role", "text", pieces.alias("pieces"))))
    return (ready.groupBy("id").agg(whole.alias("turns"))
            .select(F.col("id").alias(id_col), F.flatten(F.col("turns.pieces")).alias("segments")))


def formatted(segments: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(segments["text"], "")


def parse(text: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    return F.transform(F.filter(F.split(text, _STOP_PATTERN, -1), lambda t: t != ""), _parsed)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask as it was before formatting, in order, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
