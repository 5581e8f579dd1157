"""A hand-worked example: four made-up orders whose answers were computed by hand.

The rate calendar here is filled over 2018-01-01..2018-01-07 (both quotes are
carried backward and forward inside that range), so every January order has a
rate and the February order has none.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.config import BuildConfig
from ledgerlake.operators.calendar import fill_calendar
from ledgerlake.plans import core, finance, quality
from ledgerlake.plans.models import Models
from ledgerlake.sources import schemas
from ledgerlake.sources.raw import RawTables

T = dt.datetime
D = Decimal
LANDED = T(2018, 3, 1)


@pytest.fixture(scope="module")
def models(spark):
    # all ids, names and amounts below are made up for the test
    orders = [
        ("o1", "c1", "delivered", T(2018, 1, 1, 23, 50), T(2018, 1, 2, 0, 10), None,
         T(2018, 1, 10, 18), T(2018, 1, 10), LANDED),
        ("o2", "c2", "delivered", T(2018, 1, 6, 10), T(2018, 1, 9, 9), None,
         T(2018, 1, 20, 8), T(2018, 1, 15), LANDED),
        ("o3", "c3", "canceled", T(2018, 1, 6, 12), None, None, None, T(2018, 1, 20), LANDED),
        ("o4", "c9", "delivered", T(2018, 2, 1, 8), T(2018, 2, 1, 9), None,
         T(2018, 2, 5, 12), T(2018, 2, 10), LANDED),
    ]
    customers = [("c1", "u1", "santos", "mg", "01000"), ("c2", "u1", "campinas", "sp", "02000"),
                 ("c3", "u2", "recife", "pe", "03000"), ("c4", "u3", "natal", "rn", "04000")]
    items = [("o1", 1, "p1", "s1", T(2018, 1, 3), D("100"), D("10")),
             ("o1", 2, "p1", "s1", T(2018, 1, 3), D("100"), D("10")),
             ("o2", 1, "p2", "s1", T(2018, 1, 8), D("400"), D("40")),
             ("o3", 1, "p2", "s1", T(2018, 1, 8), D("20"), D("4"))]
    payments = [("o1", 1, "credit_card", 3, D("100")), ("o1", 2, "voucher", 1, D("60")),
                ("o1", 3, "voucher", 1, D("60")), ("o2", 1, "boleto", None, D("440")),
                ("o4", 1, "debit_card", 1, D("0")), ("o9", 1, "voucher", 1, D("0"))]
    products = [("p1", "cama", 100, 10, 10, 10), ("p2", "mesa", 200, 20, 10, 5),
                ("p3", None, 50, 5, 5, 5)]
    rates = [(dt.date(2018, 1, 2), "BRL", D("0.30")), (dt.date(2018, 1, 5), "BRL", D("0.25"))]
    mk = spark.createDataFrame
    tables = RawTables(
        raw_orders=mk(orders, schemas.RAW_ORDERS), raw_customers=mk(customers, schemas.RAW_CUSTOMERS),
        raw_order_items=mk(items, schemas.RAW_ORDER_ITEMS), raw_payments=mk(payments, schemas.RAW_PAYMENTS),
        raw_products=mk(products, schemas.RAW_PRODUCTS),
        raw_brl_usd_exchange_rate=mk(rates, schemas.RAW_BRL_USD_EXCHANGE_RATE))
    m = Models(tables, BuildConfig(as_of=T(2018, 3, 1)))
    cal = fill_calendar(m.stg_brl_usd_exchange_rate, "rate_date", ["exchange_rate_to_usd"],
                        keys=["currency_code"], start="2018-01-01", end="2018-01-07")
    m.__dict__["fx_fill_calendar"] = cal.select("rate_date", "currency_code", "exchange_rate_to_usd")
    return m


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_payment_operations(models):
    ops = by(models.fct_payment_operations, "order_id")
    want = {  # order USD, paid USD, primary, max inst, approval, breach, delivery, late, fee %, % month
        "o1": (D("66.00"), "CREDIT_CARD", 3, 1, False, 9, False, 9.09, 37.5),
        "o2": (D("110.00"), "BOLETO", 0, 3, True, 14, True, 9.09, 62.5),
        "o3": (D("0.00"), None, 1, None, False, None, False, None, 0.0),
        "o4": (D("0.00"), "DEBIT_CARD", 1, 0, False, 4, False, None, None),
    }
    for oid, (paid, prim, inst, appr, breach, deliver, late, fee, share) in want.items():
        r = ops[oid]
        assert (r["transaction_value_usd"], r["primary_payment_type"], r["max_installments"],
                r["days_to_approval"], r["is_approval_sla_breached"], r["days_to_deliver"],
                r["is_late_delivery"], r["processing_fee_pct"], r["pct_of_monthly_tpv"]) == \
            (paid, prim, inst, appr, breach, deliver, late, fee, share), oid
    orders = by(models.fct_orders, "order_id")
    assert [orders[o]["order_total_usd"] for o in ("o1", "o2", "o3", "o4")] == \
        [D("66.00"), D("110.00"), D("6.00"), D("0.00")]
    jan = ops["o1"]
    assert (jan["monthly_tpv_usd"], jan["monthly_transaction_count"], jan["monthly_success_rate_pct"]) == \
        (D("176.00"), 3, 66.67)


def test_daily_revenue(models):
    daily = {r["order_date"]: r["gross_revenue_usd"] for r in models.fct_daily_revenue.collect()}
    assert daily == {dt.date(2018, 1, 1): D("66.00"), dt.date(2018, 1, 6): D("110.00"),
                     dt.date(2018, 2, 1): D("0.00")}


def test_dimensions(models):
    cust = by(models.dim_customers, "customer_unique_id")
    assert (cust["u1"]["customer_segment"], cust["u1"]["customer_city"], cust["u1"]["customer_state"],
            cust["u1"]["lifetime_value_usd"]) == ("ACTIVE", "SANTOS", "MG", D("176.00"))
    assert (cust["u2"]["customer_segment"], cust["u2"]["lifetime_value_usd"]) == ("ACTIVE", D("6.00"))
    assert cust["u3"]["customer_segment"] == "PROSPECT"
    prod = by(models.dim_products, "product_id")
    assert (prod["p1"]["times_ordered"], prod["p1"]["total_revenue"]) == (1, D("200.00"))
    assert (prod["p2"]["times_ordered"], prod["p2"]["total_revenue"]) == (2, D("420.00"))
    assert (prod["p3"]["product_category_name"], prod["p3"]["times_ordered"],
            prod["p3"]["total_revenue"]) == ("UNKNOWN", 0, D("0.00"))


def test_customer_kpis(models):
    cuts = models.clv_percentile_cuts.first()
    assert [cuts["clv_p25"], cuts["clv_p50"], cuts["clv_p75"]] == [0.0, 0.0, 88.0]
    assert cuts["clv_p90"] == pytest.approx(140.8)
    k = {r["customer_unique_id"]: r for r in models.fct_customer_kpis.collect()}
    u1 = k["u1"]
    assert (u1["customer_city"], u1["customer_state"], u1["clv_usd"], u1["atv_usd"],
            u1["customer_tenure_days"], u1["dominant_payment_type"], u1["customer_segment"],
            u1["payment_risk_tier"], u1["clv_percentile_tier"]) == \
        ("SANTOS", "SP", D("176.00"), 88.0, 5, "BOLETO", "Mid Value", "Medium Risk", "Top 10%")
    assert k["u2"]["clv_usd"] == D("0.00") and k[None]["clv_usd"] == D("0.00")
    assert k["u2"]["clv_percentile_tier"] == "Above Median" == k[None]["clv_percentile_tier"]
    cohorts = {r["cohort_month"]: r["cohort_size"] for r in
               finance.cohort_sizes(models.int_customer_payment_history).collect()}
    assert cohorts == {dt.date(2018, 1, 1): 2, dt.date(2018, 2, 1): 0}


def test_checks(models):
    orphans = [tuple(r) for r in quality.dq_orphan_payments(models.stg_payments, models.stg_orders).collect()]
    assert orphans == [("o9", 1)]
    no_items = [r[0] for r in quality.dq_delivered_without_items(
        models.stg_orders, models.tables.raw_order_items).collect()]
    assert no_items == ["o4"]
    assert [r[0] for r in quality.dq_non_positive_payments(models.stg_payments).collect()] == ["o4"]
    nulls = {(r[0], r[1]): r[2] for r in quality.dq_not_null(models).collect()}
    assert nulls[("fct_orders", "customer_unique_id")] == 1
    assert nulls[("fct_customer_kpis", "customer_unique_id")] == 1
    assert quality.dq_relationships(models).count() == 0
    daily = core.fct_daily_revenue(models.fct_orders, sort=False)
    assert quality.dq_revenue_anomalies(daily).count() == 0
    assert models.fct_orders.where(F.col("customer_unique_id").isNull()).first()["customer_key"] \
        == __import__("hashlib").md5(b"_null_").hexdigest()
