"""Forecasts of revenue per day and of what each person will pay.

Both are also made as of earlier dates, from what was known then, so that
their quality can be read from the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 28  # days that a revenue forecast covers
PAST_FORECASTS = 6
LEVEL_DAYS = 56  # days whose mean is the level of revenue
COMPARED_DAYS = 182  # past days from which the usual deviations of each weekday are taken
SPEND_DAYS = 180
PRIOR_ORDERS = 20.0  # how many ordinary orders a group of persons starts with
MONEY = "decimal(18,2)"


def daily_revenue_forecast(daily: DataFrame) -> DataFrame:
    """Revenue expected on each of the next 28 days, and the range that should hold it on 80 % of days.

    Past days are divided by the level of revenue known two weeks before them,
    the middle of a forecast's reach. The median and the outer tenths of these
    ratios, taken by weekday, times the present level give the forecast; they
    contain growth and are not moved by single promotion days. A weekday
    without a past is expected at the level itself.
    """
    known = daily.where(F.col("order_date").isNotNull()).select("order_date", "gross_revenue_brl")
    span = known.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    days = (span.select(F.explode(F.sequence("first", "last")).alias("day"))
            .join(known, F.col("day") == F.col("order_date"), "left")
            .select("day", F.coalesce("gross_revenue_brl", F.lit(0)).cast(MONEY).alias("revenue")))
    # one row a day, so these windows are as short as the calendar
    level = lambda gap: F.avg(F.col("revenue").cast("double")).over(
        Window.orderBy("day").rowsBetween(1 - LEVEL_DAYS - gap, -gap))
    usual = level(HORIZON // 2)
    days = days.select("day", "revenue", level(0).alias("level"),
                       F.when(usual > 0, F.col("revenue") / usual).alias("ratio"))

    made = span.select("first", F.explode(F.sequence(
        F.date_sub("last", HORIZON * PAST_FORECASTS), F.col("last"), F.expr(f"INTERVAL {HORIZON} DAYS"))).alias("made_on"),
        "last").where("made_on >= first")
    past = F.col("day").between(F.date_sub("made_on", COMPARED_DAYS - 1), F.col("made_on"))
    ratios = made.join(days, past).groupBy("made_on", F.weekday("day").alias("weekday")).agg(
        F.percentile("ratio", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("ratios"))
    ahead = made.select("made_on", "last", F.explode(F.sequence(
        F.date_add("made_on", 1), F.date_add("made_on", HORIZON))).alias("forecast_date"))
    levels = days.select(F.col("day").alias("made_on"), "level")
    actual = days.select(F.col("day").alias("forecast_date"), "revenue")
    expected = lambda i, otherwise: F.greatest("level", F.lit(0.0)) * F.greatest(
        F.coalesce(F.col("ratios")[i], F.lit(otherwise)), F.lit(0.0))
    return (ahead.withColumn("weekday", F.weekday("forecast_date"))
            .join(levels, "made_on").join(ratios, ["made_on", "weekday"], "left").join(actual, "forecast_date", "left")
            .select("made_on", "forecast_date", expected(1, 1.0).alias("expected_brl"),
                    expected(0, 0.0).alias("low_brl"), expected(2, 2.0).alias("high_brl"),
                    F.when(F.col("made_on") < F.col("last"), F.col("revenue")).alias("actual_brl")))


def customer_spend_forecast(orders: DataFrame) -> DataFrame:
    """What each person is expected to pay in the next 180 days, now and as forecast 180 days ago.

    Persons are grouped by how many orders they have placed and how long ago
    the last one was. How many orders followed for each past order of such
    persons, in the 180 days up to the forecast, gives the number to expect;
    the mean paid for an order, drawn to everyone's mean where a person has few,
    gives their value. Where no orders reach back 180 days, nothing is expected.
    """
    placed = orders.where(F.col("customer_unique_id").isNotNull() & F.col("order_purchased_at").isNotNull()).select(
        "customer_unique_id", F.to_date("order_purchased_at").alias("day"), F.col("total_paid_brl").alias("paid"))
    newest = placed.agg(F.max("day")).scalar()
    before = F.col("day") <= F.col("made_on")
    # period 0 is now, and each further one lies 180 days earlier; the last one serves for learning alone
    persons = (placed.withColumn("period", F.explode(F.array(*map(F.lit, range(3)))))
               .withColumn("made_on", F.date_sub(newest, F.col("period") * SPEND_DAYS))
               .where(F.col("day") <= F.date_add("made_on", SPEND_DAYS))
               .groupBy("period", "made_on", "customer_unique_id").agg(
                   F.count_if(before).alias("orders"), F.sum(F.when(before, F.col("paid"))).alias("paid"),
                   F.max(F.when(before, F.col("day"))).alias("latest"),
                   F.count_if(~before).alias("later_orders"), F.sum(F.when(~before, F.col("paid"))).alias("later_paid"))
               .where("orders > 0")
               .withColumns({"many": F.floor(F.log2("orders")),
                             "idle": F.floor(F.log2(1 + F.date_diff("made_on", "latest") / 30))}))

    past = persons.where("period > 0").withColumn("period", F.col("period") - 1)
    followed = past.groupBy("period", "many", "idle").agg(
        F.sum("orders").alias("group_orders"), F.sum("later_orders").alias("group_later"))
    everyone = past.groupBy("period").agg((F.sum("later_orders") / F.sum("orders")).alias("usual"))
    values = persons.groupBy("period").agg((F.sum("paid") / F.sum("orders")).cast("double").alias("usual_value"))
    repeat = (F.coalesce("group_later", F.lit(0)) + PRIOR_ORDERS * F.col("usual")) / (
        F.coalesce("group_orders", F.lit(0)) + PRIOR_ORDERS)
    value = (F.coalesce(F.col("paid").cast("double"), F.lit(0.0)) + F.col("usual_value")) / (F.col("orders") + 1)
    return (persons.where("period < 2").join(values, "period").join(everyone, "period", "left")
            .join(followed, ["period", "many", "idle"], "left")
            .select("made_on", "customer_unique_id",
                    F.greatest(F.lit(0.0), F.coalesce(F.col("orders") * repeat * value, F.lit(0.0))).alias("expected_paid_brl"),
                    F.when(F.col("period") == 1, F.coalesce("later_paid", F.lit(0))).cast(MONEY).alias("actual_paid_brl")))
