"""Threshold-scaled document fingerprints in DataFrame functions.

A fingerprint keeps every hash of a word shingle that lies below a fixed fraction of
the hash range, so it grows with its text. The fingerprint of two joined texts is
nearly the union of theirs, and the share of one fingerprint that lies in another
estimates containment even if one text is far longer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
FRACTION = 1 / 4


def fingerprint(text: Column, words: int = WORDS, fraction: float = FRACTION) -> Column:
    """struct(whole: a hash of the text's words, kept: its kept shingle hashes, ascending).

    Case and white space don't count. A text with fewer words than a shingle has one shingle. Null
    counts as empty; an empty or blank text keeps nothing.
    """
    most = -(1 << 63) + int((1 << 64) * fraction)
    plain = F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")))
    # Binding the word list as a lambda's variable keeps it from being split again for each shingle.
    return F.transform(F.array(F.split(plain, r"[ \t-\r]+")), lambda w: F.struct(
        F.xxhash64(w).alias("whole"),
        F.when(w[0] == "", F.array().cast("array<bigint>")).otherwise(
            F.sort_array(F.array_distinct(F.filter(
                F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - words + 1, F.lit(1))),
                            lambda i: F.xxhash64(F.slice(w, i, words))),
                lambda h: h < most)))).alias("kept")))[0]


def fingerprint_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits: 16 for the words' hash, then 16 for each kept shingle."""
    return F.concat(F.lpad(F.hex(print_["whole"]), 16, "0"), F.lit(":"),
                    F.array_join(F.transform(print_["kept"], lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingle sets, from 0 to 1.

    Texts with the same words have 1. Fingerprints that both keep nothing say nothing more, and give 0.
    """
    common = F.size(F.array_intersect(a["kept"], b["kept"]))
    total = F.size(a["kept"]) + F.size(b["kept"]) - common
    return F.when(a["whole"] == b["whole"], 1.0).when(total == 0, 0.0).otherwise(common / total)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has, from 0 to 1."""
    return (F.when(a["whole"] == b["whole"], 1.0).when(F.size(a["kept"]) == 0, 0.0)
            .otherwise(F.size(F.array_intersect(a["kept"], b["kept"])) / F.size(a["kept"])))


def merged(a: Column, b: Column) -> Column:
    """The kept shingles of both texts together."""
    return F.sort_array(F.array_union(a["kept"], b["kept"]))
