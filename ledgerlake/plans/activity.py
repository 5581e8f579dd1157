"""Active customers over any span of days, from small daily summaries.

A summary is a sketch of the customers of one day, from which their number can
be estimated. Sketches merge without counting anyone twice, so no span of days
needs the orders again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 14  # as a power of two: estimates lie within about 2.5 %, small numbers are exact
WINDOWS = (7, 30, 365)


def daily_customers(orders: DataFrame) -> DataFrame:
    """One row per day with orders that have not failed: order_date and the sketch of its customers."""
    counted = orders.where(F.col("order_date").isNotNull() & ~F.coalesce("is_failed_transaction", F.lit(False)))
    return counted.groupBy("order_date").agg(F.hll_sketch_agg("customer_key", F.lit(SKETCH_SIZE)).alias("customers"))


def customers_between(daily: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row: the estimated number of different customers from one day to another, both included."""
    return daily.where(F.col("order_date").between(first, last)).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("active"))


def active_customers(daily: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Different customers of the last days for every calendar day, one column for each length of window.

    Time is cut into blocks as long as the window. A window is the end of one
    block and the start of the next, and both are merged up to each day in one
    go, so a year's window costs no more than a week's.
    """
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    days = span.select("first", F.explode(F.sequence("first", "last")).alias("day")).join(
        daily, F.col("day") == F.col("order_date"), "left")
    result = days.select("day")
    for length in windows:
        block = F.floor(F.date_diff("day", "first") / length)
        up_to = lambda order: Window.partitionBy(block).orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        # null as long as there is no summary
        merged = lambda order: F.when(F.count("customers").over(up_to(order)) > 0,
                                      F.hll_union_agg("customers").over(up_to(order)))
        parts = days.select("day", merged(F.col("day")).alias("start"), merged(F.col("day").desc()).alias("end"))
        ends = parts.select(F.date_add("day", length - 1).alias("day"), "end")
        both = F.coalesce(F.hll_union("start", "end"), "start", "end")
        result = result.join(parts.select("day", "start").join(ends, "day", "left").select(
            "day", F.coalesce(F.hll_sketch_estimate(both), F.lit(0)).alias(f"active_{length}d")), "day")
    return result
