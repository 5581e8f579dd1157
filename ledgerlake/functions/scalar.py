"""Column-to-column helpers used across staging, marts and checks.

All of them are compositions of built-in Spark expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.types import MONEY

# Characters stripped by normalize_label: space, tab, line feed, carriage
# return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

NULL_KEY_TEXT = "_null_"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def normalize_label(c: Column | str) -> Column:
    """Trim white space, then upper-case; NULL stays NULL."""
    return F.upper(trim_space(c))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar midnights crossed from start to end, signed; NULL if either is."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("long")


def convert_currency(amount: Column | str, rate: Column | str) -> Column:
    """Exact decimal product rounded half away from zero to cents."""
    return F.round(col(amount) * col(rate), 2).cast(MONEY)


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-', NULL as '_null_'.

    Keys of different column tuples can collide when values contain '-';
    every caller passes a single column.
    """
    parts = [F.coalesce(col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def flag(cond: Column) -> Column:
    """Boolean flag where an unknown condition counts as false."""
    return F.coalesce(cond, F.lit(False))


def tier(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First matching rule wins; NULL comparisons fall through to the default."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def rounded_ratio(num: Column | str, den: Column | str, *, multiplier: int = 1,
                  digits: int = 2) -> Column:
    """multiplier * num / den, rounded half away from zero, as a double.

    num and den are exact (integers or decimals); the rounding is done in
    integer arithmetic on the exact quotient, so no binary floating-point
    error can move a value across a rounding boundary. NULL when den is 0 or
    either input is NULL.
    """
    n, d = col(num), col(den)
    d_safe = F.when(d != 0, d)
    scale = 10 ** digits
    # |x| rounded half up = floor((2*scale*|n| + |d|) / (2*|d|)) / scale; the
    # floor is taken as an exact division of N minus its remainder.
    abs_n = F.abs(n).cast("decimal(38,6)")
    abs_d = F.abs(d_safe).cast("decimal(38,6)")
    numer = abs_n * F.lit(2 * scale * multiplier) + abs_d
    denom = abs_d * F.lit(2)
    q = ((numer - numer % denom) / denom).cast("decimal(38,0)")
    negative = (n < 0) != (d_safe < 0)
    signed = F.when(negative, -q).otherwise(q)
    return signed.cast("double") / F.lit(float(scale))


def pct(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """100 x num / den rounded half away from zero; NULL when den is 0."""
    return rounded_ratio(num, den, multiplier=100, digits=digits)


def exact_mean(values_sum: Column, values_count: Column) -> Column:
    """Unrounded mean as a double: exact sum divided by the count."""
    return F.when(values_count > 0, values_sum.cast("double") / values_count.cast("double"))


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


def year_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(col(ts)), "year")
