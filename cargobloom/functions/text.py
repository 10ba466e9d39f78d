"""Whitespace handling and number recognition for hand-typed cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, NEL, and every Unicode space/line/paragraph separator.
WHITESPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (Unicode-aware, unlike Spark's trim)."""
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def numeric_text(col: Column) -> Column:
    """The stripped cell when it reads as a decimal number, else null."""
    s = strip_ws(col)
    return F.when(s.rlike(NUMBER_PATTERN), s)
