"""Column helpers and operators against brute-force Python versions."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import normalize_label, pct, rounded_ratio, surrogate_key
from ledgerlake.operators.calendar import calendar_gaps, fill_calendar
from ledgerlake.operators.dedupe import pick_one_per_key
from ledgerlake.operators.ranking import dominant


def _half_up(num, den, mult=100):
    if den == 0:
        return None
    q = (Decimal(num) * mult / Decimal(den))
    r = abs(q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(-r if q < 0 else r)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)),
                min_size=1, max_size=30))
def test_pct_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [_half_up(n, d) for n, d in pairs]


def test_rounded_ratio_on_cents(spark):
    rows = [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("12.35"), 3), (Decimal("1.005"), 1)]
    df = spark.createDataFrame(rows, "n decimal(18,2), d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [0.03, -0.03, 4.12, 1.01]


def test_normalize_and_key(spark):
    # made-up labels with surrounding white space, tabs and accents
    df = spark.createDataFrame([(" delivered\t",), ("são paulo ",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_label("s")).collect()]
    assert got == ["DELIVERED", "SÃO PAULO", None]
    keys = [r[0] for r in df.select(surrogate_key(F.lit(None).cast("string"))).limit(1).collect()]
    import hashlib
    assert keys == [hashlib.md5(b"_null_").hexdigest()]


def test_fill_calendar_brute_force(spark):
    quotes = [(dt.date(2020, 1, 2), 1.0), (dt.date(2020, 1, 3), 2.0), (dt.date(2020, 1, 7), 3.0)]
    df = spark.createDataFrame(quotes, "d date, v double")
    got = sorted(tuple(r) for r in fill_calendar(df, "d", ["v"], start="2019-12-30",
                                                 end="2020-01-09").collect())
    want = []
    day = dt.date(2019, 12, 30)
    while day <= dt.date(2020, 1, 9):
        before = [v for d, v in quotes if d <= day]
        want.append((day, before[-1] if before else quotes[0][1]))
        day += dt.timedelta(days=1)
    assert got == want
    gaps = [tuple(r) for r in calendar_gaps(df, "d", "v").collect()]
    assert gaps == [(dt.date(2020, 1, 4), dt.date(2020, 1, 6), 3, 2.0)]


def test_pick_one_per_key_is_deterministic(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "z"), ("b", None, "q"), ("b", 1, None)]
    df = spark.createDataFrame(rows, "k string, t int, p string")
    for parts in (1, 3):
        got = sorted(tuple(r) for r in pick_one_per_key(df.repartition(parts), ["k"], ["t"]).collect())
        assert got == [("a", 2, "z"), ("b", 1, None)]


def test_dominant_ties_and_null_sums(spark):
    rows = [("u", "B", Decimal("5")), ("u", "A", Decimal("5")), ("v", "C", None), ("v", "D", Decimal("1"))]
    df = spark.createDataFrame(rows, "k string, lab string, val decimal(18,2)")
    got = sorted((r["k"], r["dominant_label"]) for r in dominant(df, "k", "lab", "val").collect())
    assert got == [("u", "A"), ("v", "D")]


def test_fill_calendar_covers_a_long_range(spark):
    df = spark.createDataFrame([(dt.date(1900, 1, 1), 1), (dt.date(2050, 1, 1), 2)], "d date, v int")
    days = fill_calendar(df, "d", ["v"])
    assert days.count() == (dt.date(2050, 1, 1) - dt.date(1900, 1, 1)).days + 1
    assert days.where("v = 2").count() == 1


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-500, 5000), min_size=1, max_size=200), st.sampled_from([1, 3, 10, 10**6]))
def test_exact_quantiles_equal_spark_percentile(spark, cents, per_task):
    from ledgerlake.operators.quantiles import exact_quantiles
    probs = [0.25, 0.5, 0.75, 0.9]
    df = spark.createDataFrame([(Decimal(c) / 100,) for c in cents], "x decimal(18,2)")
    want = df.agg(F.percentile(F.col("x").cast("double"), F.array(*[F.lit(p) for p in probs]))).first()[0]
    assert exact_quantiles(df, "x", probs, per_task) == pytest.approx(want, rel=1e-12, abs=1e-12)
