"""Approximate statistics stay within their stated rank and count error."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from tests.conftest import sf_dir


def _allowed(values, p, n):
    lo = max(1, math.floor((p - 0.01) * n))
    hi = min(n, math.ceil((p + 0.01) * n))
    return set(values[lo - 1:hi])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clv_cuts_within_one_percent_rank(spark, folder):
    path = sf_dir(folder)
    values = sorted(float(r[0]) for r in jobs.int_customer_payment_history(spark, path)
                    .select("total_payment_volume_usd").collect())
    n = len(values)
    cuts = jobs.clv_percentile_cuts_approx(spark, path).first()
    for name, p in (("clv_p25", 0.25), ("clv_p50", 0.5), ("clv_p75", 0.75), ("clv_p90", 0.9)):
        assert cuts[name] in _allowed(values, p, n), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_quantiles_within_one_percent_rank(spark, folder):
    path = sf_dir(folder)
    pays = jobs.stg_payments(spark, path).where(F.col("payment_value").isNotNull())
    by_type = {}
    for r in pays.select("payment_type", "payment_value").collect():
        by_type.setdefault(r[0], []).append(r[1])
    for r in jobs.payment_value_quantiles_approx(spark, path).collect():
        vals = sorted(by_type[r["payment_type"]])
        assert r["payments"] == len(vals)
        for col, p in (("p50", 0.5), ("p90", 0.9)):
            n = len(vals)
            lo = max(1, math.floor(p * n - 0.01 * n))
            hi = min(n, math.ceil(p * n + 0.01 * n))
            assert r[col] in set(vals[lo - 1:hi]), (r["payment_type"], col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_distinct_customers_within_tolerance(spark, folder):
    path = sf_dir(folder)
    exact = {r["order_date"]: (r["total_orders"], r["unique_customers"])
             for r in jobs.fct_daily_revenue(spark, path).collect()}
    approx = jobs.daily_unique_customers_approx(spark, path).collect()
    assert len(approx) == len(exact)
    for r in approx:
        orders, uniq = exact[r["order_date"]]
        assert r["total_orders"] == orders
        tol = 1 if uniq < 20 else 0.05 * uniq
        assert abs(r["unique_customers_approx"] - uniq) <= tol
