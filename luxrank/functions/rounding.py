"""Report rounding and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int) -> Column:
    """Round in double: x * 10^places to the nearest integer, halves to even.

    0.125 gives 0.12 and 0.545 gives 0.55 to two places, as the reports print
    them; Spark's ``round`` would give 0.13 and ``bround`` 0.54.
    """
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
