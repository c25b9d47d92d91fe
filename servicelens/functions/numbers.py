"""Numeric helpers: exact decimal rounding, percentages and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from servicelens.functions.text import trim_ws

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = "^[+-]?[0-9]+([.][0-9]+)?$"
# A finite decimal number, scientific notation allowed.
FINITE_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def finite(c: Column) -> Column:
    """Null for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double by its exact binary value, ties to even.

    ``round``/``bround`` round the shortest decimal representation (0.35 -> 0.4);
    ``format_number`` rounds the exact value (0.35 -> 0.3), which is what the
    reports promise. Whole numbers use ``rint``. NaN and infinity give null and
    -0.0 becomes 0.0.
    """
    x = finite(c.cast("double"))
    if digits == 0:
        return F.rint(x) + F.lit(0.0)
    text = F.regexp_replace(F.format_number(x, digits), ",", "")
    return text.try_cast("double") + F.lit(0.0)


def pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 * part / whole rounded; 0.0 when whole is 0 or null."""
    raw = F.lit(100.0) * part.try_cast("double") / whole.cast("double")
    return F.when(whole.isNull() | (whole == 0), F.lit(0.0)).otherwise(round_half_even(raw, digits))


def parse_plain_decimal(c: Column) -> Column:
    """Trimmed cell as a double when it is a plain decimal number, else null."""
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_nonnegative_whole(c: Column) -> Column:
    """Trimmed cell as a whole number >= 0 ('2.0' -> 2), else null."""
    t = trim_ws(c)
    x = F.when(t.rlike(FINITE_NUMBER), t.try_cast("double"))
    x = finite(x)
    return F.when((x >= 0) & (x == F.floor(x)), x.cast("long"))
