"""Analytical reports over the marts.

Slices of the payment-operations and customer-KPI marts, cohort retention,
a rolling revenue anomaly check, category translation and revenue, and the
approximate variants of the global statistics for data too large for exact
answers. Whole-table totals that a share divides by are one-row aggregates
broadcast to the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import MONEY, month_start, normalize_label, pct, rounded_ratio, trim_space
from ledgerlake.plans.finance import MART_CTES
from ledgerlake.plans.sqltext import money_pct as money_pct_sql
from ledgerlake.plans.sqltext import norm as norm_sql
from ledgerlake.plans.sqltext import pct as pct_sql
from ledgerlake.plans.sqltext import ratio as ratio_sql
from ledgerlake.plans.staging import STAGING_CTES


def _total(df: DataFrame, expr, name: str) -> DataFrame:
    return F.broadcast(df.agg(expr.alias(name)))


def report_payment_kpis(ops: DataFrame,
                        by: Sequence[str] = ("transaction_month", "primary_payment_type")) -> DataFrame:
    """Volume, installment use, plan length, success and late rates for any slice."""
    by = list(by)
    g = ops.groupBy(*by).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("transaction_value_usd").cast(MONEY).alias("tpv_usd"),
        F.count_if("is_installment_payment").alias("_inst"),
        F.sum("max_installments").alias("_inst_sum"),
        F.count("max_installments").alias("_inst_n"),
        F.count_if("is_delivered").alias("_ok"),
        F.count_if("is_late_delivery").alias("_late"))
    return g.select(*by, "orders", "tpv_usd",
                    pct("_inst", "orders").alias("installment_rate_pct"),
                    rounded_ratio("_inst_sum", "_inst_n").alias("avg_installments"),
                    pct("_ok", "orders").alias("success_rate_pct"),
                    pct("_late", "orders").alias("late_rate_pct"))


def report_sla_by_payment_type(ops: DataFrame) -> DataFrame:
    """Approval SLA breach rate and share of all orders per primary method."""
    g = ops.groupBy("primary_payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_approval_sla_breached").alias("breached"))
    total = _total(ops, F.count(F.lit(1)), "_all")
    return g.crossJoin(total).select(
        "primary_payment_type", "orders", "breached",
        pct("breached", "orders").alias("breach_rate_pct"),
        pct("orders", "_all").alias("share_of_orders_pct"))


def report_clv_by_risk_tier(kpis: DataFrame) -> DataFrame:
    """Mean lifetime value and persons per installment risk tier."""
    k = kpis.where(F.col("customer_unique_id").isNotNull())
    return k.groupBy("payment_risk_tier").agg(
        F.count(F.lit(1)).alias("persons"),
        (F.sum("clv_usd").cast("double") / F.count("clv_usd")).alias("mean_clv_usd"))


def report_tpv_concentration(kpis: DataFrame) -> DataFrame:
    """Share of total payment volume held by each lifetime-value tier."""
    g = kpis.groupBy("clv_percentile_tier").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("clv_usd").alias("_tpv"))
    total = _total(kpis, F.sum("clv_usd"), "_all")
    return g.crossJoin(total).select(
        "clv_percentile_tier", "persons",
        F.coalesce(F.col("_tpv"), F.lit(0)).cast(MONEY).alias("tpv_usd"),
        pct(F.coalesce(F.col("_tpv"), F.lit(0)), "_all").alias("share_of_tpv_pct"))


def report_repeat_payer_rate(kpis: DataFrame) -> DataFrame:
    """Share of paying persons with more than one order."""
    k = kpis.where(F.col("customer_unique_id").isNotNull())
    g = k.agg(F.count(F.lit(1)).alias("persons"),
              F.count_if("is_repeat_payer").alias("repeat_payers"))
    return g.select("persons", "repeat_payers",
                    pct("repeat_payers", "persons").alias("repeat_payer_rate_pct"))


def report_cohort_retention(enriched: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort active in each later month.

    Person-months are deduplicated first (one row per person and active
    month), the cohort of each person is an aggregate, and the dense grid of
    (cohort, offset) rows comes from the cohort table alone, whose size is
    bounded by months squared.
    """
    o = enriched.where(F.col("customer_unique_id").isNotNull()
                       & F.col("order_purchased_at").isNotNull())
    active = o.select("customer_unique_id",
                      month_start("order_purchased_at").alias("active_month")).distinct()
    cohort_of = active.groupBy("customer_unique_id").agg(F.min("active_month").alias("cohort_month"))
    sizes = cohort_of.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = enriched.agg(F.max(month_start("order_purchased_at")).alias("_last"))
    grid = (sizes.crossJoin(F.broadcast(last))
            .select("cohort_month", "cohort_size",
                    F.explode(F.sequence(F.lit(0),
                                         F.months_between("_last", "cohort_month").cast("int")))
                    .alias("month_offset")))
    counts = (active.join(cohort_of, "customer_unique_id")
              .select("cohort_month",
                      F.months_between("active_month", "cohort_month").cast("int").alias("month_offset"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_persons")))
    out = grid.join(counts, ["cohort_month", "month_offset"], "left")
    act = F.coalesce(F.col("active_persons"), F.lit(0).cast("long"))
    return out.select("cohort_month", F.col("month_offset").cast("int"), "cohort_size",
                      act.alias("active_persons"), pct(act, F.col("cohort_size")).alias("retention_pct"))


def report_rolling_revenue_anomalies(daily: DataFrame, window_days: int = 30, threshold: float = 3.0,
                                     excluded: Sequence = ()) -> DataFrame:
    """Revenue anomalies against the previous window_days days, known dates left out.

    Each day is paired with the days of its baseline by expanding the day
    into the dates it is a baseline for, then an equi-join: the work is
    distributed over days instead of one ordered pass.
    """
    d = daily.where(F.col("order_date").isNotNull())
    if excluded:
        d = d.where(~F.col("order_date").isin(*[F.lit(x).cast("date") for x in excluded]))
    d = d.select("order_date", F.col("gross_revenue_usd").alias("_g"))
    base = d.select(F.explode(F.sequence(F.date_add("order_date", 1),
                                         F.date_add("order_date", window_days))).alias("order_date"),
                    F.col("_g").alias("_b"))
    stats = base.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("baseline_days"),
        (F.sum("_b").cast("double") / F.count("_b")).alias("mean_revenue"),
        F.stddev_samp(F.col("_b").cast("double")).alias("stddev_revenue"))
    j = d.join(stats, "order_date", "inner").where(
        (F.col("baseline_days") >= 2) & (F.col("stddev_revenue") != 0))
    g = F.col("_g").cast("double")
    z = F.floor(F.abs(g - F.col("mean_revenue")) / F.col("stddev_revenue") * 100 + 0.5) / 100.0
    return (j.select("order_date", g.alias("gross_revenue_usd"), "baseline_days", "mean_revenue",
                     "stddev_revenue", z.alias("z_score"))
            .where(F.col("z_score") > threshold))


BOM = "\ufeff"


def category_lookup(translation: DataFrame) -> DataFrame:
    """Normalised category key to one English name (alphabetically first)."""
    key = normalize_label(F.regexp_replace("product_category_name", f"^{BOM}", ""))
    return (translation.select(key.alias("_key"),
                               trim_space("product_category_name_english").alias("_en"))
            .groupBy("_key").agg(F.min("_en").alias("product_category_name_english")))


def report_translate_categories(dim_products: DataFrame, translation: DataFrame) -> DataFrame:
    """English category names for the product dimension (NULL where unknown).

    The lookup has one row per category name, so Spark broadcasts it by size.
    """
    lookup = category_lookup(translation)
    named = ~dim_products["product_category_name"].isin("", "UNKNOWN")
    j = dim_products.join(lookup, named & (dim_products["product_category_name"] == lookup["_key"]),
                          "left")
    return j.select("product_id", "product_category_name", "product_category_name_english")


def category_revenue_monthly(items: DataFrame, orders: DataFrame, translated: DataFrame) -> DataFrame:
    """Item count, distinct orders and BRL item revenue per month and English category."""
    it = (items.select("order_id", "product_id", "item_price")
          .join(orders.select("order_id", "order_purchased_at"), "order_id", "inner")
          .join(translated, "product_id", "left"))
    cat = F.coalesce("product_category_name_english", "product_category_name")
    return (it.groupBy(month_start("order_purchased_at").alias("month"), cat.alias("category"))
            .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
                 F.coalesce(F.sum("item_price"), F.lit(0)).cast(MONEY).alias("revenue_brl")))


def state_delivery_performance(ops: DataFrame) -> DataFrame:
    """Delivered orders, mean delivery days, late rate and SLA breaches per state."""
    g = ops.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_delivered").alias("delivered"),
        F.sum("days_to_deliver").alias("_dd"), F.count("days_to_deliver").alias("_dn"),
        F.count_if("is_late_delivery").alias("_late"),
        F.count_if("is_approval_sla_breached").alias("sla_breaches"))
    return g.select("customer_state", "orders", "delivered",
                    rounded_ratio("_dd", "_dn").alias("avg_delivery_days"),
                    pct("_late", "delivered").alias("late_rate_pct"), "sla_breaches")


def customer_segment_summary(dim: DataFrame) -> DataFrame:
    """Persons, orders and lifetime value per lifecycle segment."""
    g = dim.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("total_transactions").cast("long").alias("orders"),
        F.sum("lifetime_value_usd").cast(MONEY).alias("lifetime_value_usd"))
    total = _total(dim, F.count(F.lit(1)), "_all")
    return g.crossJoin(total).select("customer_segment", "persons", "orders", "lifetime_value_usd",
                                     pct("persons", "_all").alias("share_of_persons_pct"))


def payment_mix_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows, orders and BRL value per purchase month and method, with month share."""
    p = payments.join(orders.select("order_id", "order_purchased_at"), "order_id", "inner") \
        .withColumn("month", month_start("order_purchased_at"))
    g = p.groupBy("month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast(MONEY).alias("value_brl"))
    month_total = g.groupBy("month").agg(F.sum("value_brl").alias("_month_total"))
    j = g.join(F.broadcast(month_total), g["month"].eqNullSafe(month_total["month"]), "left") \
        .drop(month_total["month"])
    return j.select("month", "payment_type", "payments", "orders", "value_brl",
                    pct("value_brl", "_month_total").alias("share_of_month_pct"))


def installment_distribution(payments: DataFrame) -> DataFrame:
    """Payments and BRL value per method and installment count, with the type share."""
    g = payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast(MONEY).alias("value_brl"))
    per_type = g.groupBy("payment_type").agg(F.sum("payments").alias("_type_rows"))
    j = g.join(per_type, g["payment_type"].eqNullSafe(per_type["payment_type"]), "left") \
        .drop(per_type["payment_type"])
    return j.select("payment_type", "payment_installments", "payments", "value_brl",
                    pct("payments", "_type_rows").alias("share_of_type_pct"))


def order_status_monthly(stg_orders: DataFrame) -> DataFrame:
    """Current orders per purchase month and normalised status."""
    return (stg_orders.groupBy(month_start("order_purchased_at").alias("month"), "order_status")
            .agg(F.count(F.lit(1)).alias("orders")))


def payment_reconciliation(enriched: DataFrame) -> DataFrame:
    """Orders whose paid total differs from items plus freight."""
    return (enriched.where(F.col("total_paid_brl") != F.col("order_total_brl"))
            .select("order_id", "order_total_brl", "total_paid_brl",
                    (F.col("total_paid_brl") - F.col("order_total_brl")).cast(MONEY)
                    .alias("difference_brl"), "order_status"))


def daily_unique_customers_approx(fct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and HyperLogLog++ distinct persons per day of non-failed orders."""
    return (fct.where(~F.col("is_failed_transaction")).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.approx_count_distinct("customer_key", rsd).alias("unique_customers_approx")))


def payment_value_quantiles_approx(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and p90 of payment value per method."""
    p = payments.where(F.col("payment_value").isNotNull())
    g = p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("payment_value", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_q"))
    return g.select("payment_type", "payments", F.col("_q")[0].cast(MONEY).alias("p50"),
                    F.col("_q")[1].cast(MONEY).alias("p90"))


# SQL statements of the report results (DuckDB, over the raw tables).

REPORT_SLA_BY_PAYMENT_TYPE_SQL = f"""WITH {MART_CTES}
SELECT primary_payment_type, count(*) AS orders, count_if(is_approval_sla_breached) AS breached,
       {pct_sql('count_if(is_approval_sla_breached)', 'count(*)')} AS breach_rate_pct,
       {pct_sql('count(*)', '(SELECT count(*) FROM fct_payment_operations)')} AS share_of_orders_pct
FROM fct_payment_operations GROUP BY primary_payment_type
"""

REPORT_CLV_BY_RISK_TIER_SQL = f"""WITH {MART_CTES}
SELECT payment_risk_tier, count(*) AS persons, sum(clv_usd)::DOUBLE / count(clv_usd) AS mean_clv_usd
FROM fct_customer_kpis WHERE customer_unique_id IS NOT NULL GROUP BY payment_risk_tier
"""

REPORT_TPV_CONCENTRATION_SQL = f"""WITH {MART_CTES}
SELECT clv_percentile_tier, count(*) AS persons,
       CAST(coalesce(sum(clv_usd), 0) AS DECIMAL(18,2)) AS tpv_usd,
       {money_pct_sql('coalesce(sum(clv_usd), 0)', '(SELECT sum(clv_usd) FROM fct_customer_kpis)')}
         AS share_of_tpv_pct
FROM fct_customer_kpis GROUP BY clv_percentile_tier
"""

REPORT_REPEAT_PAYER_RATE_SQL = f"""WITH {MART_CTES}
SELECT count(*) AS persons, count_if(is_repeat_payer) AS repeat_payers,
       {pct_sql('count_if(is_repeat_payer)', 'count(*)')} AS repeat_payer_rate_pct
FROM fct_customer_kpis WHERE customer_unique_id IS NOT NULL
"""

STATE_DELIVERY_PERFORMANCE_SQL = f"""WITH {MART_CTES}
SELECT customer_state, count(*) AS orders, count_if(is_delivered) AS delivered,
       {ratio_sql('sum(days_to_deliver)', 'count(days_to_deliver)')} AS avg_delivery_days,
       {pct_sql('count_if(is_late_delivery)', 'count_if(is_delivered)')} AS late_rate_pct,
       count_if(is_approval_sla_breached) AS sla_breaches
FROM fct_payment_operations GROUP BY customer_state
"""

CUSTOMER_SEGMENT_SUMMARY_SQL = f"""WITH {MART_CTES}
SELECT customer_segment, count(*) AS persons, sum(total_transactions)::BIGINT AS orders,
       CAST(sum(lifetime_value_usd) AS DECIMAL(18,2)) AS lifetime_value_usd,
       {pct_sql('count(*)', '(SELECT count(*) FROM dim_customers)')} AS share_of_persons_pct
FROM dim_customers GROUP BY customer_segment
"""

PAYMENT_MIX_MONTHLY_SQL = f"""WITH {STAGING_CTES},
g AS (SELECT CAST(date_trunc('month', o.order_purchased_at) AS DATE) AS month, p.payment_type,
             count(*) AS payments, count(DISTINCT p.order_id) AS orders,
             CAST(sum(p.payment_value) AS DECIMAL(18,2)) AS value_brl
      FROM stg_payments p JOIN stg_orders o ON p.order_id = o.order_id GROUP BY 1, 2),
t AS (SELECT month, sum(value_brl) AS total FROM g GROUP BY month)
SELECT g.month, g.payment_type, g.payments, g.orders, g.value_brl,
       {money_pct_sql('g.value_brl', 't.total')} AS share_of_month_pct
FROM g JOIN t ON g.month IS NOT DISTINCT FROM t.month
"""

INSTALLMENT_DISTRIBUTION_SQL = f"""WITH {STAGING_CTES},
g AS (SELECT payment_type, payment_installments, count(*) AS payments,
             CAST(sum(payment_value) AS DECIMAL(18,2)) AS value_brl
      FROM stg_payments GROUP BY 1, 2),
t AS (SELECT payment_type, sum(payments) AS n FROM g GROUP BY 1)
SELECT g.payment_type, g.payment_installments, g.payments, g.value_brl,
       {pct_sql('g.payments', 't.n')} AS share_of_type_pct
FROM g JOIN t ON g.payment_type IS NOT DISTINCT FROM t.payment_type
"""

ORDER_STATUS_MONTHLY_SQL = f"""WITH {STAGING_CTES}
SELECT CAST(date_trunc('month', order_purchased_at) AS DATE) AS month, order_status,
       count(*) AS orders
FROM stg_orders GROUP BY 1, 2
"""

PAYMENT_RECONCILIATION_SQL = f"""WITH {MART_CTES}
SELECT order_id, order_total_brl, total_paid_brl,
       CAST(total_paid_brl - order_total_brl AS DECIMAL(18,2)) AS difference_brl, order_status
FROM int_orders_enriched WHERE total_paid_brl <> order_total_brl
"""

REPORT_PAYMENT_KPIS_SQL = f"""WITH {MART_CTES}
SELECT transaction_month, primary_payment_type, count(*) AS orders,
       CAST(sum(transaction_value_usd) AS DECIMAL(18,2)) AS tpv_usd,
       {pct_sql('count_if(is_installment_payment)', 'count(*)')} AS installment_rate_pct,
       {ratio_sql('sum(max_installments)', 'count(max_installments)')} AS avg_installments,
       {pct_sql('count_if(is_delivered)', 'count(*)')} AS success_rate_pct,
       {pct_sql('count_if(is_late_delivery)', 'count(*)')} AS late_rate_pct
FROM fct_payment_operations GROUP BY 1, 2
"""

_LOOKUP_SQL = f"""
SELECT {norm_sql("regexp_replace(product_category_name, '^' || chr(65279), '')")} AS k,
       min(trim(product_category_name_english, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))
         AS product_category_name_english
FROM category_translation GROUP BY 1
"""

REPORT_TRANSLATE_CATEGORIES_SQL = f"""WITH {MART_CTES}, lookup AS ({_LOOKUP_SQL})
SELECT d.product_id, d.product_category_name, l.product_category_name_english
FROM dim_products d LEFT JOIN lookup l
  ON d.product_category_name = l.k AND d.product_category_name NOT IN ('', 'UNKNOWN')
"""

CATEGORY_REVENUE_MONTHLY_SQL = f"""WITH {MART_CTES}, lookup AS ({_LOOKUP_SQL}),
tr AS (SELECT d.product_id, d.product_category_name, l.product_category_name_english
       FROM dim_products d LEFT JOIN lookup l
         ON d.product_category_name = l.k AND d.product_category_name NOT IN ('', 'UNKNOWN'))
SELECT CAST(date_trunc('month', o.order_purchased_at) AS DATE) AS month,
       coalesce(tr.product_category_name_english, tr.product_category_name) AS category,
       count(*) AS items, count(DISTINCT i.order_id) AS orders,
       CAST(coalesce(sum(i.item_price), 0) AS DECIMAL(18,2)) AS revenue_brl
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN tr ON i.product_id = tr.product_id
GROUP BY 1, 2
"""

REPORT_COHORT_RETENTION_SQL = f"""WITH {MART_CTES},
active AS (SELECT DISTINCT customer_unique_id,
                  CAST(date_trunc('month', order_purchased_at) AS DATE) AS m
           FROM int_orders_enriched
           WHERE customer_unique_id IS NOT NULL AND order_purchased_at IS NOT NULL),
coh AS (SELECT customer_unique_id, min(m) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
last AS (SELECT max(CAST(date_trunc('month', order_purchased_at) AS DATE)) AS l FROM int_orders_enriched),
grid AS (SELECT s.cohort_month, s.cohort_size, k AS month_offset
         FROM sizes s, last,
              range(0, CAST(date_diff('month', s.cohort_month, last.l) + 1 AS BIGINT)) r(k)),
cnt AS (SELECT c.cohort_month, date_diff('month', c.cohort_month, a.m) AS month_offset,
               count(*) AS n
        FROM active a JOIN coh c ON a.customer_unique_id = c.customer_unique_id GROUP BY 1, 2)
SELECT g.cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset, g.cohort_size,
       coalesce(cnt.n, 0) AS active_persons,
       {pct_sql('coalesce(cnt.n, 0)', 'g.cohort_size')} AS retention_pct
FROM grid g LEFT JOIN cnt ON g.cohort_month = cnt.cohort_month AND g.month_offset = cnt.month_offset
"""

REPORT_ROLLING_REVENUE_ANOMALIES_SQL = f"""WITH {MART_CTES},
d AS (SELECT order_date, gross_revenue_usd FROM fct_daily_revenue WHERE order_date IS NOT NULL),
s AS (SELECT a.order_date, count(*) AS baseline_days, sum(b.gross_revenue_usd)::DOUBLE / count(*) AS m,
             stddev_samp(b.gross_revenue_usd::DOUBLE) AS sd
      FROM d a JOIN d b ON b.order_date BETWEEN a.order_date - 30 AND a.order_date - 1
      GROUP BY a.order_date),
z AS (SELECT d.order_date, d.gross_revenue_usd::DOUBLE AS gross_revenue_usd, s.baseline_days,
             s.m AS mean_revenue, s.sd AS stddev_revenue,
             floor(abs(d.gross_revenue_usd::DOUBLE - s.m) / s.sd * 100 + 0.5) / 100.0 AS z_score
      FROM d JOIN s ON d.order_date = s.order_date
      WHERE s.baseline_days >= 2 AND s.sd <> 0)
SELECT * FROM z WHERE z_score > 3
"""
