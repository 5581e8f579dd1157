"""Late-delivery scores: quality on orders whose outcome is known, and independence from it."""

import math

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans.risk import late_delivery_risk
from tests.conftest import sf_dir


def test_scores_rank_late_orders_first_and_ignore_what_happens_later(spark, scratch):
    orders = jobs.fct_orders(spark, sf_dir("sf0.01"), scratch)
    rows = late_delivery_risk(orders).collect()
    cutoff = orders.agg(F.date_sub(F.max("order_date"), 90)).first()[0]
    recent = orders.where(F.col("order_date") >= F.lit(cutoff))
    assert {r.order_id for r in rows} == {r.order_id for r in recent.collect()} and len(rows) == recent.count()
    late = [r.late_probability for r in rows if r.was_late]
    timely = [r.late_probability for r in rows if r.was_late is False]
    assert len(late) >= 30
    pairs = sum((a > b) + (a == b) / 2 for a in late for b in timely)
    assert pairs / (len(late) * len(timely)) >= 0.8
    past = orders.where((F.col("order_date") < F.lit(cutoff)) & (F.to_date("order_delivered_customer_date") < F.lit(cutoff)))
    share = past.where("is_delivered").agg(F.avg(F.col("is_late_delivery").cast("int"))).first()[0]
    loss = lambda p, q: -sum(map(math.log, p)) - sum(math.log(1 - v) for v in q)
    assert loss(late, timely) < loss([share] * len(late), [share] * len(timely))

    # made up: every recent order is delivered a year late
    is_recent = F.col("order_date") >= F.lit(cutoff)
    later = F.col("order_estimated_delivery_date") + F.expr("INTERVAL 365 DAYS")
    changed = {"order_status": F.lit("DELIVERED"), "is_delivered": F.lit(True), "is_late_delivery": F.lit(True),
               "order_delivered_customer_date": later, "order_approved_at": later, "days_to_deliver": F.lit(400)}
    other = orders.withColumns({c: F.when(is_recent, v).otherwise(F.col(c)) for c, v in changed.items()})
    again = {r.order_id: r for r in late_delivery_risk(other).collect()}
    assert all(again[r.order_id].was_late for r in rows)
    assert all(abs(again[r.order_id].late_probability - r.late_probability) < 1e-9 for r in rows)


def test_without_a_past_all_orders_share_one_score(spark, scratch):
    orders = jobs.fct_orders(spark, sf_dir("sf0.001"), scratch)
    newest = orders.agg(F.date_sub(F.max("order_date"), 30)).first()[0]
    few = late_delivery_risk(orders.where(F.col("order_date") > F.lit(newest)))
    assert {r.late_probability for r in few.collect()} == {0.5}
    assert late_delivery_risk(orders.limit(0)).count() == 0
