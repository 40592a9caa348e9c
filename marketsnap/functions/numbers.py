"""Reading numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketsnap.functions.text import _col, trim_ws

# A decimal number: optional sign, digits with an optional point (or a leading point),
# optional exponent.  White space around it is stripped first.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Placeholders the feed writes for a missing number; they read as NULL even in strict mode.
NULL_SPELLINGS = ["None", "nan"]

PARSE_ERROR = "PARSE_ERROR"


def is_decimal(c: Column | str) -> Column:
    """True when the text reads as a decimal number; NULL for NULL input."""
    return trim_ws(c).rlike(DECIMAL_TEXT)


def num(c: Column | str) -> Column:
    """Lenient read: the number, or NULL when the text is not a decimal number."""
    t = trim_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def is_bad_number(c: Column | str) -> Column:
    """True for text that a strict read rejects: not NULL, not None/nan, not a number."""
    t = trim_ws(c)
    return _col(c).isNotNull() & ~t.isin(*NULL_SPELLINGS) & ~t.rlike(DECIMAL_TEXT)


def strict_num(c: Column | str, what: str) -> Column:
    """Strict read: None/nan and NULL give NULL, a number its value, anything else fails the job.

    The failure is raised by the row that holds the value, so it only fires for rows that
    reach this expression (cast after filtering, never before).
    """
    t = trim_ws(c)
    return (
        F.when(_col(c).isNull() | t.isin(*NULL_SPELLINGS), F.lit(None).cast("double"))
        .when(t.rlike(DECIMAL_TEXT), t.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{PARSE_ERROR}: {what} is not a number: "), _col(c))))
    )


def parser(strict: bool):
    """The strict or the lenient reader, with a common signature."""
    if strict:
        return strict_num
    return lambda c, what=None: num(c)
