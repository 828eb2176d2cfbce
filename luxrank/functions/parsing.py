"""Lenient parsing of text values uploaded by the sensors.

Only plain decimal literals count as numbers: an optional sign, digits with an
optional fraction and an optional exponent, with white space allowed around
them. Spark's own cast would also accept 'NaN', 'Infinity', hexadecimal and
Java suffixes such as '1d' or '12.5f', which the readings must treat as
missing. One anchored regular expression both strips the white space and
checks the form, so each value is scanned once, inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of a value: the ASCII controls tab to
# carriage return, the file/group/record/unit separators, next line, and the
# Unicode space separators (no-break space, en quad to hair space, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space).
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same white space as a Java regular expression class.
_SPACE_CLASS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
# A plain decimal literal, captured as group 1, with white space around it.
_NUMBER = rf"^{_SPACE_CLASS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_SPACE_CLASS}*$"
# 'true' or 'false' in any case, with white space around it.
_BOOLEAN = rf"^{_SPACE_CLASS}*(?i:(true|false)){_SPACE_CLASS}*$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_number(c: Column | str) -> Column:
    """Text to double when it is a plain decimal literal, else null.

    Literals too large for a double give an infinity; see ``finite``.
    """
    return F.regexp_extract(_col(c), _NUMBER, 1).try_cast("double")


def finite(v: Column) -> Column:
    """The value when it is finite, else null."""
    return F.when(F.abs(v) < F.lit(_INF), v)


def parse_decimal(c: Column | str) -> Column:
    """Text to a finite double; anything else is null."""
    return finite(parse_number(c))


def parse_flag(c: Column | str) -> Column:
    """Low-performance flag text to a whole number.

    Numbers are truncated toward zero, so '1.9' gives 1 and '-0.5' gives 0,
    while '2' stays 2; 'true' and 'false' in any case give 1 and 0.
    """
    word = F.lower(F.regexp_extract(_col(c), _BOOLEAN, 1))
    as_bool = F.when(word == "true", F.lit(1.0)).when(word == "false", F.lit(0.0))
    return F.coalesce(parse_number(c), as_bool).try_cast("long")
