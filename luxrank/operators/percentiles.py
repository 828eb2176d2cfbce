"""Exact percentiles of a whole column, without sorting it in one task."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Inverse of the relative rank error of the approximate percentiles that narrow the search.
_ACCURACY = 10_000


def nth_smallest(values: DataFrame, n: int) -> float:
    """The ``n``-th smallest (from 1) of the column ``value``, which has no nulls.

    Approximate percentiles just below and above the place give a range, and
    exact counts tell whether the value is one of its ends or lies inside. The
    search goes on in what remains, a few thousandths of the rows at most, so
    a few passes suffice for any number of rows, also when many are equal.
    """
    value, left = F.col("value"), values
    while True:
        total = left.count()
        if not 1 <= n <= total:
            raise ValueError("no such row")
        shares = [min(max(n / total + side * 2 / _ACCURACY, 0.0), 1.0) for side in (-1, 1)]
        low, high = left.agg(F.percentile_approx("value", shares, _ACCURACY)).first()[0]
        below, at_low, inside, at_high = left.agg(
            F.count_if(value < low), F.count_if(value == low), F.count_if((value > low) & (value < high)), F.count_if(value == high)
        ).first()
        at_high = at_high if high > low else 0
        if n <= below:
            left = left.where(value < low)
        elif n <= below + at_low:
            return low
        elif n <= below + at_low + inside:
            left, n = left.where((value > low) & (value < high)), n - below - at_low
        elif n <= below + at_low + inside + at_high:
            return high
        else:
            left, n = left.where(value > high), n - below - at_low - inside - at_high


def percentile(values: DataFrame, percent: str) -> float | None:
    """The smallest value with at least ``percent`` percent of all values at or below it; None without values.

    The percentage is a decimal number as text, such as ``99.5``, so the rank is exact.
    """
    total = values.count()
    share = total * Fraction(percent) / 100
    return nth_smallest(values, max(1, -(-share.numerator // share.denominator))) if total else None
