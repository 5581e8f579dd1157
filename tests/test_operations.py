"""Operations reports against plain Python over the staged rows."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import activity, operations
from ledgerlake.plans.models import Models
from ledgerlake.sources.raw import load_tables
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

FAILED = ("CANCELED", "UNAVAILABLE")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return sf_dir(request.param)


def enriched(spark, folder):
    return Models(load_tables(spark, folder)).int_orders_enriched.collect()


def share(part, whole):
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)) if whole else None


def test_payment_method_switching(spark, folder):
    persons = defaultdict(list)
    for r in enriched(spark, folder):
        if r.customer_unique_id is not None:
            persons[r.customer_unique_id].append(r)
    repeat = [p for p in persons.values() if len(p) > 1]
    changes = []
    for orders in repeat:
        types = [r.primary_payment_type for r in sorted(
            (r for r in orders if r.order_purchased_at and r.primary_payment_type is not None),
            key=lambda r: (r.order_purchased_at, r.order_id))]
        changes.append([a != b for a, b in zip(types, types[1:])])
    pairs, switched, switching = sum(map(len, changes)), sum(map(sum, changes)), sum(map(any, changes))
    assert tuple(jobs.payment_method_switching(spark, folder).first()) == (
        len(repeat), switching, share(switching, len(repeat)), pairs, switched, share(switched, pairs))


def test_seller_fulfilment(spark, folder):
    m = Models(load_tables(spark, folder))
    handed = {r.order_id: r.order_delivered_carrier_date for r in m.stg_orders.collect()}
    sellers = defaultdict(list)
    for r in m.stg_order_items.collect():
        if r.order_id in handed:
            sellers[r.seller_id].append(r)
    want = set()
    for seller, items in sellers.items():
        shipped = [r for r in items if handed[r.order_id]]
        late = sum(handed[r.order_id] > r.shipping_limit_at for r in shipped)
        want.add((seller, len({r.order_id for r in items}), len(items), sum((r.item_price or Decimal(0) for r in items), Decimal(0)),
                  len(shipped), late, share(late, len(shipped))))
    assert {tuple(r) for r in jobs.seller_fulfilment_performance(spark, folder).collect()} == want


def test_fx_exposure_effects_add_up(spark, folder):
    rows = sorted(jobs.fx_exposure_daily(spark, folder).collect())
    assert len(rows) > 100 and rows[0].usd_change is None
    for before, row in zip(rows, rows[1:]):
        if None in (before.exchange_rate_to_usd, row.exchange_rate_to_usd):
            assert row.usd_change is None
            continue
        assert row.usd_change == row.gross_revenue_usd - before.gross_revenue_usd
        assert row.volume_effect_usd == ((row.gross_revenue_brl - before.gross_revenue_brl) * before.exchange_rate_to_usd
                                         ).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert row.currency_effect_usd == row.usd_change - row.volume_effect_usd


def test_installment_receivables(spark, folder):
    m = Models(load_tables(spark, folder))
    bought = {r.order_id: r.order_purchased_at for r in m.stg_orders.collect() if r.order_status not in FAILED}
    due = defaultdict(lambda: [0, 0, 0])
    for r in m.stg_payments.collect():
        if not bought.get(r.order_id):
            continue
        n, cents = max(r.payment_installments, 1), int(r.payment_value * 100)
        part = abs(cents) // n * (1 if cents >= 0 else -1)
        for k in range(n):
            month = bought[r.order_id].year * 12 + bought[r.order_id].month - 1 + k
            own = due[dt.date(month // 12, month % 12 + 1, 1), r.payment_type]
            now = part if k < n - 1 else cents - part * (n - 1)
            own[0], own[1], own[2] = own[0] + 1, own[1] + now, own[2] + (now if n > 1 else 0)
    want = {(*key, n, Decimal(a) / 100, Decimal(b) / 100) for key, (n, a, b) in due.items()}
    assert {tuple(r) for r in jobs.installment_receivables_monthly(spark, folder).collect()} == want


def test_pending_payments(spark, folder):
    rows = enriched(spark, folder)
    last = max(r.order_purchased_at.date() for r in rows if r.order_purchased_at)
    want = defaultdict(lambda: [0, Decimal(0), 0, 0, Decimal(0)])
    for r in rows:
        if not r.order_purchased_at or r.order_status in FAILED or (r.order_status == "DELIVERED" and not r.order_approved_at):
            continue
        day, end = r.order_purchased_at.date(), r.order_approved_at and r.order_approved_at.date()
        first = day
        while day <= last and (end is None or day < end):
            own, never = want[day, r.primary_payment_type], end is None
            for i, x in enumerate((1, r.total_paid_brl, (day - first).days > 2, never, r.total_paid_brl if never else 0)):
                own[i] += x
            day += dt.timedelta(days=1)
    assert {tuple(r) for r in jobs.pending_payments_daily(spark, folder).collect()} == {(*k, *v) for k, v in want.items()}


def test_staging_views_from_csv_seeds(spark, folder, scratch):
    m = Models(load_tables(spark, folder))
    rows = {(r.view_name, r.column_name): r for r in jobs.seed_csv_staging_views(spark, folder, scratch).collect()}
    for view in ("stg_orders", "stg_payments", "stg_products"):
        staged = getattr(m, view).toPandas()
        for column in staged.columns:
            r = rows[view, column]
            assert r.row_count == len(staged) == spark.table(view).count()
            assert (r.null_count, r.distinct_count) == (staged[column].isna().sum(), staged[column].nunique()), (view, column)


@pytest.mark.parametrize("name", ["delivery_estimate_bias", "tpv_revenue_bridge_monthly", "voucher_dependence"])
def test_job_matches_sql(spark, duck_factory, folder, name):
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_factory(folder), getattr(operations, f"{name.upper()}_SQL"))


def test_active_customers_are_close_to_exact_counts(spark, scratch):
    folder = sf_dir("sf0.01")
    found = {r.day: r for r in jobs.active_customers_rolling(spark, folder, scratch).collect()}
    days = defaultdict(set)
    for r in Models(load_tables(spark, folder)).fct_orders.where("NOT is_failed_transaction AND order_date IS NOT NULL").collect():
        days[r.order_date].add(r.customer_key)
    assert len(found) == (max(days) - min(days)).days + 1
    for day, row in found.items():
        for length in (7, 30, 365):
            exact = len(set().union(*(days.get(day - dt.timedelta(days=i), ()) for i in range(length))))
            assert abs(row[f"active_{length}d"] - exact) <= (1 if exact < 20 else 0.05 * exact), (day, length)
    orders = Models(load_tables(spark, folder)).fct_orders
    some = activity.customers_between(activity.daily_customers(orders), F.lit(min(days)), F.lit(max(days))).first()[0]
    exact = len(set().union(*days.values()))
    assert abs(some - exact) <= 0.05 * exact
    assert activity.active_customers(activity.daily_customers(orders.limit(0))).count() == 0
