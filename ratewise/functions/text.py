"""Column expressions for cleaning and validating raw text fields.

Everything here builds a ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code 0..32: control characters and the space.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Spaces, tabs and line breaks at either end of a catalog title.
_BLANK_EDGES = r"^[ \t\r\n]+|[ \t\r\n]+$"

# A whole number: optional sign, then digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, at least one digit, at most one decimal
# point, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_control(col: Column) -> Column:
    """Remove characters of code 32 or below from both ends."""
    return F.regexp_replace(col, _CONTROL_EDGES, "")


def trim_blank(col: Column) -> Column:
    """Remove spaces, tabs and line breaks from both ends."""
    return F.regexp_replace(col, _BLANK_EDGES, "")


def as_whole_number(col: Column) -> Column:
    """The field as BIGINT when it is a whole number that fits in 64 bits, else NULL."""
    return F.when(col.rlike(WHOLE_NUMBER), col.try_cast("bigint"))


def as_decimal_number(col: Column) -> Column:
    """The field as DOUBLE when it is a decimal number, else NULL."""
    return F.when(col.rlike(DECIMAL_NUMBER), col.try_cast("double"))


def split_first_last_comma(line: Column) -> tuple[Column, Column, Column, Column]:
    """Split a trimmed line at its first and last comma.

    Returns ``(has_two_commas, head, middle, tail)``; the parts are trimmed of
    control characters and are meaningful only when ``has_two_commas`` holds.
    Titles may contain commas, so only the outer two commas delimit fields.
    """
    first = F.instr(line, ",")
    last = F.length(line) - F.instr(F.reverse(line), ",") + 1
    has_two = (first > 0) & (last > first)
    head = trim_control(F.substring(line, F.lit(1), first - 1))
    middle = trim_control(F.substring(line, first + 1, last - first - 1))
    tail = trim_control(F.substring(line, last + 1, F.length(line)))
    return has_two, head, middle, tail
