"""Element-wise vector arithmetic on ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0).cast("double"), dim)


def mean_of_two(a: Column, b: Column, dim: int) -> Column:
    """(a_i + b_i) / 2, a missing vector counting as ``dim`` zeros."""
    return F.zip_with(F.coalesce(a, zeros(dim)), F.coalesce(b, zeros(dim)),
                      lambda x, y: (x + y) / F.lit(2.0))


def all_finite(v: Column) -> Column:
    """True when every element is a finite, non-null double."""
    return F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) != F.lit(float("inf"))))


def squared_distance(v: Column, center: list[float]) -> Column:
    """Squared Euclidean distance from an array column to a literal point."""
    terms = [(v.getItem(i) - F.lit(float(c))) ** 2 for i, c in enumerate(center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
