"""Dense daily calendars from sparse quotes.

A quote covers the days from its own date to the day before the next quote,
so the calendar is produced by expanding each quote over its span: no join
between a day spine and the quotes, and no single ordered pass over all
days. The only window orders the quotes of one series, whose size is bounded
by the number of calendar days in the quoted range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _date_lit(d: dt.date | str | Column | None) -> Column | None:
    if d is None or isinstance(d, Column):
        return d
    return F.lit(d).cast("date") if isinstance(d, str) else F.lit(d)


def fill_calendar(quotes: DataFrame, date_col: str, value_cols: Sequence[str],
                  keys: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """One row per day per series; each day carries the latest quote on or before it.

    quotes must hold at most one row per (keys, date_col). Without start and
    end the calendar runs from each series' first to its last quoted day.
    Days between start and the first quote take the first quote; days after
    the last quote up to end take the last quote. Days outside [start, end]
    are dropped.
    """
    keys = list(keys)
    start_c, end_c = _date_lit(start), _date_lit(end)
    w = Window.partitionBy(*keys).orderBy(F.col(date_col)) if keys else Window.orderBy(F.col(date_col))
    d = F.col(date_col)
    nxt = F.lead(d).over(w)
    prv = F.lag(d).over(w)
    span_start = d if start_c is None else F.when(prv.isNull(), F.least(start_c, d)).otherwise(d)
    last_day = d if end_c is None else F.greatest(end_c, d)
    span_end = F.when(nxt.isNull(), last_day).otherwise(F.date_sub(nxt, 1))
    spans = quotes.select(*keys, *value_cols, span_start.alias("_s"), span_end.alias("_e"))
    days = spans.select(*keys, F.explode(F.sequence("_s", "_e")).alias(date_col), *value_cols)
    if start_c is not None:
        days = days.where(F.col(date_col) >= start_c)
    if end_c is not None:
        days = days.where(F.col(date_col) <= end_c)
    return days


def calendar_gaps(quotes: DataFrame, date_col: str, value_col: str,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Maximal runs of unquoted days between quoted days, with the value carried in."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(date_col)) if keys else Window.orderBy(F.col(date_col))
    nxt = F.lead(F.col(date_col)).over(w)
    spans = quotes.select(*keys, F.col(date_col).alias("_d"), nxt.alias("_n"),
                          F.col(value_col).alias("_v"))
    gaps = spans.where(F.datediff("_n", "_d") > 1)
    return gaps.select(
        *keys,
        F.date_add("_d", 1).alias("gap_start"),
        F.date_sub("_n", 1).alias("gap_end"),
        (F.datediff("_n", "_d") - 1).cast("int").alias("gap_days"),
        F.col("_v").alias("filled_rate"))
