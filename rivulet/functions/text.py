"""Payload decoding and tokenising, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The word separator of the word count: one ASCII space, U+0020. Split at each
# single space, so doubled, leading and trailing spaces give empty tokens.
SINGLE_SPACE = " "

# ASCII white space for the run-splitting variant: space, tab, newline,
# carriage return, vertical tab and form feed. No-break and zero-width spaces
# are word characters.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\r\\x0B\\f]"


def decode_utf8(value: Column | str) -> Column:
    """Binary payload to text.

    Each maximal invalid UTF-8 subsequence becomes one U+FFFD; valid text is
    passed through byte for byte (no trimming or normalisation); null stays
    null. Casting alone would keep the invalid bytes.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def payload_status(value: Column | str) -> Column:
    """'null', 'empty', 'invalid_utf8' or 'ok' for a binary payload."""
    value = F.col(value) if isinstance(value, str) else value
    return (F.when(value.isNull(), F.lit("null"))
            .when(F.length(value) == 0, F.lit("empty"))
            .when(~F.is_valid_utf8(value.cast("string")), F.lit("invalid_utf8"))
            .otherwise(F.lit("ok")))


def split_words(text: Column | str, separator: str = SINGLE_SPACE) -> Column:
    """Split at every occurrence of ``separator`` (a regular expression).

    Empty tokens are kept: ``"a  b"`` gives ``["a", "", "b"]``, ``""`` gives
    ``[""]`` and null gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.split(text, separator, -1)


def whitespace_runs(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters; never an empty token."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, F.lit(f"[^{ASCII_WHITESPACE_CLASS[1:-1]}]+"), 0)


def explode_words(df: DataFrame, text_col: str = "text", word_col: str = "word",
                  separator: str = SINGLE_SPACE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of ``text_col``; a null text yields no row."""
    return df.select(*keep, F.explode(split_words(text_col, separator)).alias(word_col))


def explode_words_with_position(df: DataFrame, text_col: str = "text",
                                keep: tuple[str, ...] = (),
                                separator: str = SINGLE_SPACE) -> DataFrame:
    """One row per token with its 0-based position ``pos`` in the text."""
    return df.select(*keep, F.posexplode(split_words(text_col, separator)).alias("pos", "word"))
