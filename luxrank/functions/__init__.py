"""Column expressions: parsing, distance, rounding and report text."""

from luxrank.functions.geo import cell_of, haversine_ft, unit_vector_m
from luxrank.functions.parsing import parse_decimal, parse_flag, strip_space
from luxrank.functions.rounding import round_half_even, safe_ratio

__all__ = [
    "cell_of",
    "haversine_ft",
    "parse_decimal",
    "parse_flag",
    "round_half_even",
    "safe_ratio",
    "strip_space",
    "unit_vector_m",
]
