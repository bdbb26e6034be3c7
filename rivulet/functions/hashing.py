"""Portable, partitioning-independent hashing for repeatable splits.

``h`` is the first 8 hex digits of the MD5 of ``seed:key1:key2...`` read as a
number. It depends only on the row's values, never on partitioning or row
order, so a split made with it is the same on any cluster. Null keys are
rendered as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_key(seed: int | str, *cols: Column | str) -> Column:
    """``seed:key1:key2...`` with keys as text and nulls as ''."""
    parts = [F.lit(str(seed))]
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat_ws(":", *parts)


def md5_prefix_hash(seed: int | str, *cols: Column | str) -> Column:
    """First 8 hex digits of MD5(seed:keys...) as a non-negative bigint."""
    digest = F.md5(seeded_key(seed, *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(seed: int | str, buckets: int, *cols: Column | str) -> Column:
    """``h mod buckets``; a row goes to training when it is below the cut."""
    return F.pmod(md5_prefix_hash(seed, *cols), F.lit(buckets))
