"""Forecasts: better than plain guesses on past periods, and blind to what came after them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import baskets, forecasts
from ledgerlake.plans.models import Models
from ledgerlake.sources.raw import load_tables
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def revenue(spark):
    rows = jobs.fct_daily_revenue(spark, sf_dir("sf0.01")).select("order_date", "gross_revenue_brl").collect()
    return spark.createDataFrame(rows, "order_date date, gross_revenue_brl decimal(18,2)")


def test_revenue_forecasts_beat_last_week_and_ranges_hold(spark):
    daily = revenue(spark)
    known = {r.order_date: float(r.gross_revenue_brl) for r in daily.collect() if r.order_date}
    rows = forecasts.daily_revenue_forecast(daily).collect()
    last = max(known)
    assert len({(r.made_on, r.forecast_date) for r in rows}) == len(rows) == 7 * 28
    assert all(0 <= r.low_brl <= r.expected_brl <= r.high_brl for r in rows)
    assert all((r.actual_brl is None) == (r.made_on == last) for r in rows)
    past = [r for r in rows if r.made_on < last]
    assert all(float(r.actual_brl) == known.get(r.forecast_date, 0) for r in past)
    repeated = lambda r: known.get(r.made_on - dt.timedelta(days=(r.made_on - r.forecast_date).days % 7), 0)
    error = lambda guess: sum(abs(guess(r) - float(r.actual_brl)) for r in past)
    assert error(lambda r: r.expected_brl) < error(repeated)
    assert sum(r.low_brl <= r.actual_brl <= r.high_brl for r in past) >= 0.65 * len(past)

    middle = sorted({r.made_on for r in rows})[3]
    # made up: revenue grows a hundredfold after one of the forecasts
    changed = daily.withColumn("gross_revenue_brl", F.when(
        F.col("order_date") > F.lit(middle), F.col("gross_revenue_brl") * 100).otherwise(
            F.col("gross_revenue_brl")).cast("decimal(18,2)"))
    numbers = lambda some: {(r.made_on, r.forecast_date): (r.low_brl, r.expected_brl, r.high_brl)
                            for r in some if r.made_on <= middle}
    assert numbers(forecasts.daily_revenue_forecast(changed).collect()) == numbers(rows)


def test_revenue_forecasts_of_short_histories(spark):
    daily = revenue(spark)
    assert forecasts.daily_revenue_forecast(daily.limit(0)).count() == 0
    one = spark.createDataFrame([(dt.date(2021, 5, 3), 70)], "order_date date, gross_revenue_brl int")
    rows = forecasts.daily_revenue_forecast(one).collect()
    assert len(rows) == 28 and {(r.low_brl, r.expected_brl, r.high_brl, r.actual_brl) for r in rows} == {(0, 70, 140, None)}


def test_spend_forecasts_find_those_who_will_pay(spark):
    orders = Models(load_tables(spark, sf_dir("sf0.01"))).int_orders_enriched.select(
        "customer_unique_id", "order_purchased_at", "total_paid_brl")
    orders = spark.createDataFrame(orders.collect(), orders.schema)
    rows = forecasts.customer_spend_forecast(orders).collect()
    placed = [r for r in orders.collect() if r.customer_unique_id is not None and r.order_purchased_at is not None]
    now = max(r.order_purchased_at for r in placed).date()
    then = now - dt.timedelta(days=180)
    assert {(r.made_on, r.customer_unique_id) for r in rows} == {
        (day, r.customer_unique_id) for r in placed for day in (now, then) if r.order_purchased_at.date() <= day}
    before, after = {}, {}
    for r in placed:
        side = before if r.order_purchased_at.date() <= then else after
        side[r.customer_unique_id] = side.get(r.customer_unique_id, 0) + r.total_paid_brl
    assert all(r.expected_paid_brl >= 0 for r in rows)
    assert all(r.actual_paid_brl is None for r in rows if r.made_on == now)
    past = {r.customer_unique_id: r for r in rows if r.made_on == then}
    assert len(past) == len([r for r in rows if r.made_on == then])
    assert all(r.actual_paid_brl == after.get(person, 0) for person, r in past.items())
    total = float(sum(r.actual_paid_brl for r in past.values()))
    assert total / 2 <= sum(r.expected_paid_brl for r in past.values()) <= 2 * total
    best = lambda worth: sum(past[p].actual_paid_brl for p in sorted(past, key=lambda p: (-worth(p), p))[:len(past) // 10])
    assert best(lambda p: past[p].expected_paid_brl) > best(before.get)

    later = F.to_date("order_purchased_at") > F.lit(then)
    # made up: all later orders cost a thousand times more
    changed = orders.withColumn("total_paid_brl", F.when(later, F.col("total_paid_brl") * 1000).otherwise(
        F.col("total_paid_brl")).cast("decimal(18,2)"))
    again = forecasts.customer_spend_forecast(changed).where(F.col("made_on") == F.lit(then)).collect()
    assert all(abs(r.expected_paid_brl - past[r.customer_unique_id].expected_paid_brl) < 1e-6 for r in again)
    assert forecasts.customer_spend_forecast(orders.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_products_bought_together(spark, duck_factory, folder):
    assert_same_rows(jobs.products_bought_together(spark, sf_dir(folder)), duck_factory(sf_dir(folder)),
                     baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_pairs_count_orders_not_units(spark):
    items = spark.createDataFrame([("o1", "a"), ("o1", "a"), ("o1", "b"), ("o2", "a"), ("o2", "b"), ("o3", "a"),
                                   ("o4", None), (None, "a"), (None, "c"), ("o1", None)], "order_id string, product_id string")
    assert [tuple(r) for r in baskets.products_bought_together(items).collect()] == [("a", "b", 2, 3, 2, 2 * 4 / (3 * 2))]
