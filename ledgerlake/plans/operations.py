"""Reports on how payments, sellers and the exchange rate behave over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import MONEY, month_start, pct, rounded_ratio
from ledgerlake.operators.calendar import fill_calendar
from ledgerlake.plans.enrich import DELIVERED, FAILED_STATUSES
from ledgerlake.plans.finance import MART_CTES
from ledgerlake.plans.sqltext import days, ratio
from ledgerlake.plans.sqltext import pct as pct_sql


def payment_method_switching(enriched: DataFrame) -> DataFrame:
    """How often repeat payers change their primary payment method from one order to the next.

    Neighbouring orders are paired within each month first and the months are
    joined end to end afterwards, so a person with very many orders is spread
    over tasks.
    """
    orders = enriched.where(F.col("customer_unique_id").isNotNull()).select(
        F.col("customer_unique_id").alias("person"), "order_id", "order_purchased_at", "primary_payment_type",
        month_start("order_purchased_at").alias("month"))
    within = Window.partitionBy("person", "month").orderBy("order_purchased_at", "order_id")
    usable = F.col("order_purchased_at").isNotNull() & F.col("primary_payment_type").isNotNull()
    last = F.struct("order_purchased_at", "order_id", "primary_payment_type")
    months = (orders.where(usable).withColumn("before", F.lag("primary_payment_type").over(within))
              .groupBy("person", "month").agg(
                  F.count("before").alias("pairs"), F.count_if(F.col("before") != F.col("primary_payment_type")).alias("switched"),
                  F.min(last).alias("first"), F.max(last).alias("last")))
    across = F.lag("last.primary_payment_type").over(Window.partitionBy("person").orderBy("month"))
    persons = (months.withColumn("before", across).groupBy("person").agg(
        (F.sum("pairs") + F.count("before")).alias("pairs"),
        (F.sum("switched") + F.count_if(F.col("before") != F.col("first.primary_payment_type"))).alias("switched")))
    repeat = orders.groupBy("person").agg(F.count("*").alias("orders")).where("orders > 1")
    total = repeat.join(persons, "person", "left").agg(
        F.count("*").alias("repeat_payers"), F.count_if(F.col("switched") > 0).alias("switching_payers"),
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("order_pairs"),
        F.coalesce(F.sum("switched"), F.lit(0)).alias("switched_pairs"))
    return total.select("repeat_payers", "switching_payers", pct("switching_payers", "repeat_payers").alias("switching_rate_pct"),
                        "order_pairs", "switched_pairs", pct("switched_pairs", "order_pairs").alias("pair_switch_rate_pct"))


def seller_fulfilment_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: orders, items, revenue and how many shipped items reached the carrier too late."""
    shipped = F.col("order_delivered_carrier_date")
    each = (items.join(orders.select("order_id", "order_delivered_carrier_date"), "order_id")
            .groupBy("seller_id", "order_id").agg(  # one row per order, so that orders can be counted without a distinct
                F.count("*").alias("items"), F.sum("item_price").alias("revenue"), F.count(shipped).alias("shipped"),
                F.count_if(shipped > F.col("shipping_limit_at")).alias("late")))
    sellers = each.groupBy("seller_id").agg(
        F.count("*").alias("orders"), F.sum("items").alias("items"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue_brl"),
        F.sum("shipped").alias("shipped_items"), F.sum("late").alias("late_items"))
    return sellers.withColumn("late_share_pct", pct("late_items", "shipped_items"))


def fx_exposure_daily(daily_revenue: DataFrame, fx_calendar: DataFrame) -> DataFrame:
    """Daily revenue with each change in USD split into the effect of sales and that of the rate.

    The window orders days, one row each, whatever the number of orders.
    """
    days = (daily_revenue.where(F.col("order_date").isNotNull())
            .join(fx_calendar.select(F.col("rate_date").alias("order_date"), "exchange_rate_to_usd"), "order_date", "left")
            .select("order_date", "gross_revenue_brl", "exchange_rate_to_usd", "gross_revenue_usd"))
    before = lambda c: F.lag(c).over(Window.orderBy("order_date"))
    rate = before("exchange_rate_to_usd")
    known = F.col("exchange_rate_to_usd").isNotNull() & rate.isNotNull()
    change = F.when(known, F.col("gross_revenue_usd") - before("gross_revenue_usd")).cast(MONEY)
    volume = F.when(known, F.round((F.col("gross_revenue_brl") - before("gross_revenue_brl")) * rate, 2)).cast(MONEY)
    return (days.withColumn("usd_change", change).withColumn("volume_effect_usd", volume)
            .withColumn("currency_effect_usd", (F.col("usd_change") - F.col("volume_effect_usd")).cast(MONEY)))


def installment_receivables_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """What falls due per month and payment type when plans are paid in equal monthly parts."""
    sold = orders.where(F.col("order_purchased_at").isNotNull()
                        & ~F.coalesce(F.col("order_status").isin(*FAILED_STATUSES), F.lit(False)))
    plans = payments.join(sold.select("order_id", month_start("order_purchased_at").alias("month")), "order_id").select(
        "payment_type", "month", F.greatest("payment_installments", F.lit(1)).alias("n"),
        (F.col("payment_value") * 100).cast("long").alias("cents"))
    part = F.expr("cents div n")  # cut toward zero
    # equal plans of a month are summed before they are spread over their months
    plans = plans.groupBy("payment_type", "month", "n").agg(
        F.count("*").alias("plans"), F.sum(part).alias("part"), F.sum(F.col("cents") - part * (F.col("n") - 1)).alias("rest"))
    due = plans.select("payment_type", "n", "plans", "part", "rest", "month", F.explode(F.sequence(F.lit(1), "n")).alias("k"))
    cents = F.when(F.col("k") == F.col("n"), F.col("rest")).otherwise(F.col("part"))
    money = lambda c: (F.coalesce(c, F.lit(0)).cast("decimal(20,0)") / 100).cast(MONEY)
    return due.groupBy(F.add_months("month", F.col("k") - 1).alias("due_month"), "payment_type").agg(
        F.sum("plans").alias("parts_due"), money(F.sum(cents)).alias("due_brl"),
        money(F.sum(F.when(F.col("n") > 1, cents))).alias("plan_brl"))


def pending_payments_daily(enriched: DataFrame, overdue_after_days: int = 2) -> DataFrame:
    """Per day and payment type, the orders that wait for payment approval.

    An order adds to the counts on the day it is placed, becomes overdue and
    is approved; running sums of these changes give every day's state. So the
    work follows the number of orders, not of days they wait.
    """
    status, bought, approved = F.col("order_status"), F.to_date("order_purchased_at"), F.to_date("order_approved_at")
    last = enriched.agg(F.max(bought).alias("last_day"))
    waiting = enriched.where(
        bought.isNotNull() & ~F.coalesce(status.isin(*FAILED_STATUSES), F.lit(False))
        & ~F.coalesce((status == DELIVERED) & approved.isNull(), F.lit(False)) & (approved.isNull() | (approved > bought)))
    late = F.date_add(bought, overdue_after_days + 1)
    is_late, never = approved.isNull() | (approved > late), approved.isNull()
    paid, none = F.col("total_paid_brl"), F.lit(0).cast(MONEY)

    def change(day, orders, brl, overdue, never_orders, never_brl):
        return F.struct(day.alias("day"), orders.alias("pending_orders"), brl.cast(MONEY).alias("pending_brl"),
                        overdue.alias("overdue_orders"), never_orders.alias("never_approved_orders"),
                        never_brl.cast(MONEY).alias("never_approved_brl"))

    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    changes = F.array(
        change(bought, one, paid, zero, never.cast("long"), F.when(never, paid).otherwise(none)),
        change(F.when(is_late, late), zero, none, one, zero, none),
        change(approved, -one, -paid, -is_late.cast("long"), zero, none))
    sums = ["pending_orders", "pending_brl", "overdue_orders", "never_approved_orders", "never_approved_brl"]
    by_day = (waiting.select("primary_payment_type", F.explode(changes).alias("c")).select("primary_payment_type", "c.*")
              .where(F.col("day").isNotNull()).groupBy("primary_payment_type", "day").agg(*[F.sum(c).alias(c) for c in sums]))
    so_far = Window.partitionBy("primary_payment_type").orderBy("day")
    state = by_day.crossJoin(F.broadcast(last)).where("day <= last_day").select(
        "primary_payment_type", "day", "last_day",
        *[F.sum(c).over(so_far).cast(MONEY if c.endswith("brl") else "long").alias(c) for c in sums])
    days = fill_calendar(state, "day", [*sums, "last_day"], keys=["primary_payment_type"], end=F.col("last_day"))
    return days.where("pending_orders > 0").select("day", "primary_payment_type", *sums)


def profile_columns(views: dict[str, DataFrame]) -> DataFrame:
    """Row, null and exact distinct counts of every column of some DataFrames.

    The values of all columns of a view are counted in one pass, as text.
    """
    profiles = None
    for view, df in views.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
        found = (df.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value")
                 .agg(F.count("*").alias("n")).groupBy("column_name").agg(
                     F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
                     F.count("value").alias("distinct_count")))
        names = df.sparkSession.createDataFrame([(view, c) for c in df.columns], "view_name string, column_name string")
        own = names.join(found, "column_name", "left").select(
            "view_name", "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                          ("row_count", "null_count", "distinct_count")])
        profiles = own if profiles is None else profiles.unionByName(own)
    return profiles


def delivery_estimate_bias(fact: DataFrame) -> DataFrame:
    """Per customer state and purchase month, how many days deliveries lie after their estimate; negative is early."""
    error = F.date_diff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    known = fact.select("customer_state", "order_month", error.alias("days")).where("days IS NOT NULL")
    return known.groupBy("customer_state", "order_month").agg(
        F.count("*").alias("deliveries"), rounded_ratio(F.sum("days"), F.count("*")).alias("mean_error_days"),
        F.median("days").alias("median_error_days"),
        rounded_ratio(F.sum(F.abs("days")), F.count("*")).alias("mean_abs_error_days"),
        F.count_if(F.col("days") > 0).alias("late_deliveries"))


def tpv_revenue_bridge_monthly(enriched: DataFrame) -> DataFrame:
    """Per purchase month, the steps that lead from gross revenue to total payment volume.

    The amounts of the first six steps add up to the last one to the cent.
    """
    failed = F.coalesce("is_failed_transaction", F.lit(False))
    paid, due = F.col("total_paid_brl"), F.col("order_total_brl")
    reason = (F.when(F.col("payment_method_used") == 0, "not_paid").when(F.col("total_items") == 0, "no_items")
              .when(paid > due, "paid_more").when(paid < due, "paid_less"))
    difference = lambda currency: F.col(f"total_paid_{currency}") - F.col(f"order_total_{currency}")
    steps = {"gross_revenue": (~failed, lambda c: F.col(f"order_total_{c}"))}
    steps |= {name: (~failed & (reason == name), difference) for name in ("not_paid", "no_items", "paid_more", "paid_less")}
    steps |= {"failed": (failed, lambda c: F.col(f"total_paid_{c}")), "tpv": (F.lit(True), lambda c: F.col(f"total_paid_{c}"))}
    total = lambda belongs, amount: F.coalesce(F.sum(F.when(belongs, amount)), F.lit(0)).cast(MONEY)
    months = enriched.where(F.col("order_purchased_at").isNotNull()).groupBy(
        month_start("order_purchased_at").alias("order_month")).agg(F.array(*[F.struct(
            F.lit(name).alias("step"), F.count_if(belongs).alias("orders"), total(belongs, amount("brl")).alias("amount_brl"),
            total(belongs, amount("usd")).alias("amount_usd")) for name, (belongs, amount) in steps.items()]).alias("steps"))
    return months.select("order_month", F.explode("steps").alias("step")).select("order_month", "step.*")


def voucher_dependence(enriched: DataFrame, payments: DataFrame) -> DataFrame:
    """How many persons come to pay mostly by voucher, and what they pay afterwards; one row.

    Payments so far are summed by month first and then within the month, so a
    person with very many orders is spread over their months.
    """
    value = F.coalesce("payment_value", F.lit(0))
    paid = payments.groupBy("order_id").agg(
        F.sum(value).alias("paid"), F.sum(F.when(F.col("payment_type") == "VOUCHER", value).otherwise(0)).alias("voucher"))
    orders = enriched.where("customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL").select(
        F.col("customer_unique_id").alias("person"), month_start("order_purchased_at").alias("month"),
        F.struct("order_purchased_at", "order_id").alias("place"), "order_id").join(paid, "order_id")
    earlier = Window.partitionBy("person").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("person", "month").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = orders.groupBy("person", "month").agg(F.sum("paid").alias("paid_in"), F.sum("voucher").alias("voucher_in")).select(
        "person", "month", *[F.coalesce(F.sum(f"{c}_in").over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("paid", "voucher")])
    total = lambda c: F.col(f"{c}_before") + F.sum(c).over(so_far)
    states = orders.join(months, ["person", "month"]).withColumn(
        "mostly", (total("voucher") > 0) & (2 * total("voucher") > total("paid")))
    persons = states.groupBy("person").agg(F.min(F.when(F.col("mostly"), F.col("place"))).alias("since"))
    later = orders.join(persons.where("since IS NOT NULL"), "person").where("place > since").groupBy("person").agg(
        F.count("*").alias("orders"), F.sum("paid").alias("paid"), F.sum("voucher").alias("voucher"))
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
    found = persons.agg(F.count("*").alias("persons"), F.count("since").alias("dependent_persons"))
    after = later.agg(F.count("*").alias("returning_persons"), F.coalesce(F.sum("orders"), F.lit(0)).alias("later_orders"),
                      amount("paid").alias("later_paid_brl"), amount("voucher").alias("later_voucher_brl"))
    return found.crossJoin(F.broadcast(after)).select(
        "persons", "dependent_persons", pct("dependent_persons", "persons").alias("dependent_share_pct"),
        "returning_persons", "later_orders", "later_paid_brl", "later_voucher_brl")


# SQL statements of the results (DuckDB, over the raw tables).

DELIVERY_ESTIMATE_BIAS_SQL = f"""WITH {MART_CTES},
e AS (SELECT customer_state, order_month, {days('order_estimated_delivery_date', 'order_delivered_customer_date')} AS d
      FROM fct_orders WHERE order_estimated_delivery_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL)
SELECT customer_state, order_month, count(*) AS deliveries, {ratio('sum(d)', 'count(*)')} AS mean_error_days,
       median(d) AS median_error_days, {ratio('sum(abs(d))', 'count(*)')} AS mean_abs_error_days,
       count_if(d > 0) AS late_deliveries
FROM e GROUP BY ALL
"""

TPV_REVENUE_BRIDGE_MONTHLY_SQL = f"""WITH {MART_CTES},
o AS (SELECT CAST(date_trunc('month', order_purchased_at) AS DATE) AS order_month, *,
             CASE WHEN is_failed_transaction THEN 'failed' WHEN payment_method_used = 0 THEN 'not_paid'
                  WHEN total_items = 0 THEN 'no_items' WHEN total_paid_brl > order_total_brl THEN 'paid_more'
                  WHEN total_paid_brl < order_total_brl THEN 'paid_less' END AS reason
      FROM int_orders_enriched WHERE order_purchased_at IS NOT NULL),
amounts AS (
  SELECT order_month, 'gross_revenue' AS step, order_total_brl AS brl, order_total_usd AS usd FROM o
  WHERE NOT is_failed_transaction
  UNION ALL SELECT order_month, 'tpv', total_paid_brl, total_paid_usd FROM o
  UNION ALL SELECT order_month, 'failed', total_paid_brl, total_paid_usd FROM o WHERE reason = 'failed'
  UNION ALL SELECT order_month, reason, total_paid_brl - order_total_brl, total_paid_usd - order_total_usd FROM o
  WHERE reason <> 'failed'),
grid AS (SELECT DISTINCT order_month, step FROM o,
         (SELECT unnest(['gross_revenue', 'not_paid', 'no_items', 'paid_more', 'paid_less', 'failed', 'tpv']) AS step))
SELECT g.order_month, g.step, count(a.brl) AS orders, CAST(coalesce(sum(a.brl), 0) AS DECIMAL(18,2)) AS amount_brl,
       CAST(coalesce(sum(a.usd), 0) AS DECIMAL(18,2)) AS amount_usd
FROM grid g LEFT JOIN amounts a USING (order_month, step) GROUP BY ALL
"""

VOUCHER_DEPENDENCE_SQL = f"""WITH {MART_CTES},
p AS (SELECT order_id, sum(payment_value) AS paid, coalesce(sum(payment_value) FILTER (payment_type = 'VOUCHER'), 0) AS v
      FROM stg_payments GROUP BY order_id),
o AS (SELECT customer_unique_id AS person, paid, v, row_number() OVER w AS n,
             sum(v) OVER w > 0 AND 2 * sum(v) OVER w > sum(paid) OVER w AS mostly
      FROM int_orders_enriched JOIN p USING (order_id)
      WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL
      WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchased_at, order_id ROWS UNBOUNDED PRECEDING)),
s AS (SELECT *, min(n) FILTER (mostly) OVER (PARTITION BY person) AS since FROM o)
SELECT count(DISTINCT person) AS persons, count(DISTINCT person) FILTER (since IS NOT NULL) AS dependent_persons,
       {pct_sql('count(DISTINCT person) FILTER (since IS NOT NULL)', 'count(DISTINCT person)')} AS dependent_share_pct,
       count(DISTINCT person) FILTER (n > since) AS returning_persons, count_if(n > since) AS later_orders,
       CAST(coalesce(sum(paid) FILTER (n > since), 0) AS DECIMAL(18,2)) AS later_paid_brl,
       CAST(coalesce(sum(v) FILTER (n > since), 0) AS DECIMAL(18,2)) AS later_voucher_brl
FROM s
"""
