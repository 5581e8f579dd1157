"""Reports on changing figures, against plain Python over the staged rows and books built anew."""

import glob
from collections import defaultdict
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans.core import fct_daily_revenue
from ledgerlake.plans.models import Models
from ledgerlake.sources.raw import load_tables
from tests.conftest import sf_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return sf_dir(request.param)


def test_ledger_explains_the_books_of_every_sampled_day(spark, folder):
    tables = load_tables(spark, folder)
    ledger = jobs.revenue_restatement_ledger(spark, folder).collect()
    assert len({(r.order_date, r.landed_date) for r in ledger}) == len(ledger)
    days = sorted({r.landed_date for r in ledger})
    for last in (days[len(days) // 3], days[-1]):
        landed = tables.raw_orders.where(F.to_date("landed_at") <= F.lit(last))
        books = {r.order_date: (r.total_orders, r.gross_revenue_brl) for r in
                 fct_daily_revenue(Models(replace(tables, raw_orders=landed)).fct_orders).collect()}
        sums = defaultdict(lambda: (0, Decimal(0)))
        for r in ledger:
            if r.landed_date <= last:
                n, brl = sums[r.order_date]
                sums[r.order_date] = n + r.orders_change, brl + r.revenue_change_brl
        assert {d: s for d, s in sums.items() if s != (0, 0)} == books


def test_anomaly_drivers(spark, folder):
    m = Models(load_tables(spark, folder))
    orders = {r.order_id: r for r in m.fct_orders.collect() if r.order_date and not r.is_failed_transaction}
    category = {r.product_id: r.product_category_name for r in m.stg_products.collect()}
    daily = {r.order_date: r.gross_revenue_brl for r in m.fct_daily_revenue.collect() if r.order_date}
    odd = [r.order_date for r in jobs.dq_revenue_anomalies(spark, folder).collect()]
    sold, total = defaultdict(Decimal), defaultdict(Decimal)
    for i in m.stg_order_items.collect():
        if o := orders.get(i.order_id):
            for value in (("customer_state", o.customer_state), ("primary_payment_type", o.primary_payment_type),
                          ("category", category.get(i.product_id))):
                sold[o.order_date, *value] += i.item_total or 0
                total[value] += i.item_total or 0
    want = set()
    for day in odd:
        for value, brl in total.items():
            usual = (brl / len(daily)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            want.add((day, *value, sold[day, *value], usual, sold[day, *value] - usual))
    rows = jobs.revenue_anomaly_drivers(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    for day in odd:
        assert sum(r.revenue_brl for r in rows if (r.order_date, r.dimension) == (day, "category")) == daily[day]


def test_customer_history(spark, folder):
    persons = defaultdict(list)
    for r in Models(load_tables(spark, folder)).int_orders_enriched.collect():
        if r.customer_unique_id is not None and r.order_purchased_at:
            persons[r.customer_unique_id].append(r)
    want = set()
    for person, orders in persons.items():
        periods, usd = [], 0
        for n, r in enumerate(sorted(orders, key=lambda r: (r.order_purchased_at, r.order_id)), 1):
            usd += r.order_total_usd
            segment = "VIP" if n >= 10 and usd >= 1000 else "LOYAL" if n >= 5 and usd >= 500 else "ACTIVE"
            state = (r.customer_city, r.customer_state, segment)
            if not periods or periods[-1][0] != state:
                periods.append([state, r.order_purchased_at, 0])
            periods[-1][2] += 1
        ends = [p[1] for p in periods[1:]] + [None]
        for i, ((state, start, n), end) in enumerate(zip(periods, ends), 1):
            want.add((person, i, *state, start, end, i == len(periods), n))
    rows = jobs.dim_customers_history(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
