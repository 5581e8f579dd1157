"""Finance marts: per-order payment operations and per-person customer KPIs.

Period context (month totals, cohort sizes, global percentile cuts) is
aggregated first and joined back. The joined-back tables have one row per
month, per cohort month or a single row, so they are broadcast: their size
is bounded by the calendar, not by the number of orders or persons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import (MONEY, approx_percentiles, flag, month_start, pct,
                                  rounded_ratio, tier, year_start)
from ledgerlake.operators.quantiles import exact_quantiles
from ledgerlake.plans.core import (DIM_CUSTOMERS_BODY_SQL, DIM_PRODUCTS_BODY_SQL,
                                   FCT_DAILY_REVENUE_BODY_SQL, FCT_ORDERS_BODY_SQL, late_delivery)
from ledgerlake.plans.enrich import ENRICHED_CTES
from ledgerlake.plans.sqltext import days, money_pct, ratio
from ledgerlake.plans.sqltext import pct as pct_sql

PAYMENT_OPERATIONS_COLUMNS = [
    "order_id", "customer_unique_id", "customer_city", "customer_state",
    "customer_zip_code_prefix", "order_purchased_at", "order_approved_at",
    "order_delivered_customer_date", "transaction_date", "transaction_month",
    "transaction_year", "order_status", "primary_payment_type", "max_installments",
    "is_installment_payment", "is_delivered", "is_failed_transaction", "transaction_value_usd",
    "transaction_value_brl", "processing_fee_usd", "processing_fee_pct", "service_revenue_usd",
    "days_to_approval", "is_approval_sla_breached", "days_to_deliver", "is_late_delivery",
    "is_success_int", "is_failure_int", "pct_of_monthly_tpv", "monthly_tpv_usd",
    "monthly_transaction_count", "monthly_success_rate_pct",
]


def monthly_payment_totals(enriched: DataFrame) -> DataFrame:
    """Payment volume, orders and delivered share per purchase month, failed included."""
    return (enriched.where(F.col("order_purchased_at").isNotNull())
            .groupBy(month_start("order_purchased_at").alias("transaction_month"))
            .agg(F.sum("total_paid_usd").cast(MONEY).alias("monthly_tpv_usd"),
                 F.count(F.lit(1)).alias("monthly_transaction_count"),
                 F.count_if("is_delivered").alias("monthly_successful_count"))
            .select("transaction_month", "monthly_tpv_usd", "monthly_transaction_count",
                    "monthly_successful_count",
                    pct("monthly_successful_count", "monthly_transaction_count")
                    .alias("monthly_success_rate_pct")))


def fct_payment_operations(enriched: DataFrame, approval_sla_days: int = 2) -> DataFrame:
    """One row per order with value, fee, SLA, delivery, outcome and month share."""
    months = monthly_payment_totals(enriched).drop("monthly_successful_count")
    ops = enriched.withColumn("transaction_month", month_start("order_purchased_at"))
    j = ops.join(F.broadcast(months), "transaction_month", "left")
    return j.select(
        "order_id", "customer_unique_id", "customer_city", "customer_state",
        "customer_zip_code_prefix", "order_purchased_at", "order_approved_at",
        "order_delivered_customer_date",
        F.to_date("order_purchased_at").alias("transaction_date"),
        "transaction_month",
        year_start("order_purchased_at").alias("transaction_year"),
        "order_status", "primary_payment_type", "max_installments", "is_installment_payment",
        "is_delivered", "is_failed_transaction",
        F.col("total_paid_usd").alias("transaction_value_usd"),
        F.col("total_paid_brl").alias("transaction_value_brl"),
        F.col("total_freight_usd").alias("processing_fee_usd"),
        pct("total_freight_usd", "total_paid_usd").alias("processing_fee_pct"),
        F.col("total_item_price_usd").alias("service_revenue_usd"),
        "days_to_approval",
        flag(F.col("days_to_approval") > approval_sla_days).alias("is_approval_sla_breached"),
        "days_to_deliver",
        late_delivery().alias("is_late_delivery"),
        F.col("is_delivered").cast("int").alias("is_success_int"),
        F.col("is_failed_transaction").cast("int").alias("is_failure_int"),
        pct("total_paid_usd", "monthly_tpv_usd").alias("pct_of_monthly_tpv"),
        "monthly_tpv_usd", "monthly_transaction_count", "monthly_success_rate_pct")


PROBS = (0.25, 0.5, 0.75, 0.9)


def clv_percentile_cuts(history: DataFrame, probs: Sequence[float] = PROBS,
                        max_values_per_task: int = 1_000_000) -> DataFrame:
    """Exact interpolated p25, p50, p75, p90 and the mean of lifetime payment volume.

    The cuts are selected by operators.quantiles.exact_quantiles, which never
    sorts more than about max_values_per_task distinct values in one task; the
    four cut values come back as a one-row DataFrame.
    """
    names = ["clv_p25", "clv_p50", "clv_p75", "clv_p90"]
    cuts = exact_quantiles(history, "total_payment_volume_usd", probs, max_values_per_task)
    row = history.sparkSession.createDataFrame(
        [tuple(cuts)], ", ".join(f"{n} double" for n in names))
    mean = history.agg(F.when(F.count("total_payment_volume_usd") > 0,
                              F.sum("total_payment_volume_usd").cast("double")
                              / F.count("total_payment_volume_usd")).alias("clv_avg"))
    return row.crossJoin(mean)


def clv_percentile_cuts_approx(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate cuts for data too large for the exact merge (rank error 1/accuracy)."""
    cuts = history.agg(approx_percentiles("total_payment_volume_usd", PROBS, accuracy).alias("_p"))
    names = ["clv_p25", "clv_p50", "clv_p75", "clv_p90"]
    return cuts.select(*[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)])


def cohort_sizes(history: DataFrame) -> DataFrame:
    """Paying persons per first-purchase month; the NULL person is not counted.

    The history has one row per person, so a plain count of the non-null
    person column is the distinct count without a second aggregation.
    """
    return (history.groupBy(month_start("first_transaction_date").alias("cohort_month"))
            .agg(F.count("customer_unique_id").alias("cohort_size")))


CUSTOMER_KPIS_COLUMNS = [
    "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix",
    "clv_usd", "clv_percentile_tier", "atv_usd", "total_transactions",
    "successful_transactions", "failed_transactions", "transaction_success_rate_pct",
    "installment_transaction_count", "installment_rate_pct", "payment_risk_tier",
    "avg_days_to_approval", "customer_tenure_days", "first_transaction_date",
    "last_transaction_date", "is_repeat_payer", "cohort_month", "cohort_size",
    "dominant_payment_type", "avg_installments", "customer_segment",
]


def fct_customer_kpis(history: DataFrame, cuts: DataFrame | None = None) -> DataFrame:
    """Per-person lifetime value tier, success and installment risk, tenure and cohort.

    The percentile cuts are a single row and the cohort sizes one row per
    month, so both are broadcast to the persons.
    """
    cuts = cuts if cuts is not None else clv_percentile_cuts(history)
    cohorts = cohort_sizes(history).where(F.col("cohort_month").isNotNull())
    h = history.withColumn("cohort_month", month_start("first_transaction_date"))
    j = (h.crossJoin(F.broadcast(cuts.select("clv_p25", "clv_p50", "clv_p75", "clv_p90")))
         .join(F.broadcast(cohorts), "cohort_month", "left"))
    clv = F.col("total_payment_volume_usd")
    clv_tier = tier([(clv >= F.col("clv_p90"), "Top 10%"), (clv >= F.col("clv_p75"), "Top 25%"),
                     (clv >= F.col("clv_p50"), "Above Median"),
                     (clv >= F.col("clv_p25"), "Below Median")], "Bottom 25%")
    rate = F.col("installment_rate_pct")
    risk = tier([(rate >= 75, "High Risk"), (rate >= 40, "Medium Risk")], "Low Risk")
    if "_appr_sum" in history.columns:
        appr = rounded_ratio(F.col("_appr_sum"), F.col("_appr_n"))
    else:
        appr = F.round(F.col("avg_days_to_approval"), 2)
    return j.select(
        "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix",
        clv.alias("clv_usd"), clv_tier.alias("clv_percentile_tier"),
        F.col("avg_transaction_value_usd").alias("atv_usd"),
        "total_transactions", "successful_transactions", "failed_transactions",
        "transaction_success_rate_pct", "installment_transaction_count", "installment_rate_pct",
        risk.alias("payment_risk_tier"),
        appr.alias("avg_days_to_approval"),
        "customer_tenure_days", "first_transaction_date", "last_transaction_date",
        (F.col("total_transactions") > 1).alias("is_repeat_payer"),
        "cohort_month", "cohort_size", "dominant_payment_type", "avg_installments",
        "customer_segment")


MONTHLY_PAYMENT_TOTALS_BODY_SQL = f"""
SELECT CAST(date_trunc('month', order_purchased_at) AS DATE) AS transaction_month,
       CAST(sum(total_paid_usd) AS DECIMAL(18,2)) AS monthly_tpv_usd,
       count(*) AS monthly_transaction_count,
       count_if(is_delivered) AS monthly_successful_count,
       {pct_sql('count_if(is_delivered)', 'count(*)')} AS monthly_success_rate_pct
FROM int_orders_enriched WHERE order_purchased_at IS NOT NULL
GROUP BY 1
"""

FCT_PAYMENT_OPERATIONS_BODY_SQL = f"""
SELECT e.order_id, e.customer_unique_id, e.customer_city, e.customer_state,
       e.customer_zip_code_prefix, e.order_purchased_at, e.order_approved_at,
       e.order_delivered_customer_date, CAST(e.order_purchased_at AS DATE) AS transaction_date,
       CAST(date_trunc('month', e.order_purchased_at) AS DATE) AS transaction_month,
       CAST(date_trunc('year', e.order_purchased_at) AS DATE) AS transaction_year,
       e.order_status, e.primary_payment_type, e.max_installments, e.is_installment_payment,
       e.is_delivered, e.is_failed_transaction,
       e.total_paid_usd AS transaction_value_usd, e.total_paid_brl AS transaction_value_brl,
       e.total_freight_usd AS processing_fee_usd,
       {money_pct('e.total_freight_usd', 'e.total_paid_usd')} AS processing_fee_pct,
       e.total_item_price_usd AS service_revenue_usd, e.days_to_approval,
       coalesce(e.days_to_approval > 2, false) AS is_approval_sla_breached,
       e.days_to_deliver,
       coalesce(e.days_to_deliver > {days('e.order_purchased_at', 'e.order_estimated_delivery_date')},
                false) AS is_late_delivery,
       e.is_delivered::INTEGER AS is_success_int, e.is_failed_transaction::INTEGER AS is_failure_int,
       {money_pct('e.total_paid_usd', 'm.monthly_tpv_usd')} AS pct_of_monthly_tpv,
       m.monthly_tpv_usd, m.monthly_transaction_count, m.monthly_success_rate_pct
FROM int_orders_enriched e
LEFT JOIN monthly_payment_totals m
  ON CAST(date_trunc('month', e.order_purchased_at) AS DATE) = m.transaction_month
"""

CLV_PERCENTILE_CUTS_BODY_SQL = """
WITH v AS (SELECT total_payment_volume_usd::DOUBLE AS x,
                  row_number() OVER (ORDER BY total_payment_volume_usd) - 1 AS i,
                  count(*) OVER () AS n
           FROM int_customer_payment_history),
p AS (SELECT * FROM (VALUES (1, 0.25), (2, 0.5), (3, 0.75), (4, 0.9)) t(k, p)),
pos AS (SELECT k, (n - 1) * p AS h, floor((n - 1) * p) AS lo, ceil((n - 1) * p) AS hi
        FROM p, (SELECT DISTINCT n FROM v)),
cut AS (SELECT pos.k, CASE WHEN pos.hi = pos.lo THEN vl.x
                      ELSE vl.x + (pos.h - pos.lo) * (vh.x - vl.x) END AS c
        FROM pos JOIN v vl ON vl.i = pos.lo JOIN v vh ON vh.i = pos.hi)
SELECT (SELECT c FROM cut WHERE k = 1) AS clv_p25, (SELECT c FROM cut WHERE k = 2) AS clv_p50,
       (SELECT c FROM cut WHERE k = 3) AS clv_p75, (SELECT c FROM cut WHERE k = 4) AS clv_p90,
       (SELECT sum(total_payment_volume_usd)::DOUBLE / count(*)
        FROM int_customer_payment_history) AS clv_avg
"""

COHORT_SIZES_BODY_SQL = """
SELECT CAST(date_trunc('month', first_transaction_date) AS DATE) AS cohort_month,
       count(DISTINCT customer_unique_id) AS cohort_size
FROM int_customer_payment_history GROUP BY 1
"""

FCT_CUSTOMER_KPIS_BODY_SQL = f"""
SELECT h.customer_unique_id, h.customer_city, h.customer_state, h.customer_zip_code_prefix,
       h.total_payment_volume_usd AS clv_usd,
       CASE WHEN h.total_payment_volume_usd >= c.clv_p90 THEN 'Top 10%'
            WHEN h.total_payment_volume_usd >= c.clv_p75 THEN 'Top 25%'
            WHEN h.total_payment_volume_usd >= c.clv_p50 THEN 'Above Median'
            WHEN h.total_payment_volume_usd >= c.clv_p25 THEN 'Below Median'
            ELSE 'Bottom 25%' END AS clv_percentile_tier,
       h.avg_transaction_value_usd AS atv_usd, h.total_transactions,
       h.successful_transactions, h.failed_transactions, h.transaction_success_rate_pct,
       h.installment_transaction_count, h.installment_rate_pct,
       CASE WHEN h.installment_rate_pct >= 75 THEN 'High Risk'
            WHEN h.installment_rate_pct >= 40 THEN 'Medium Risk' ELSE 'Low Risk' END
         AS payment_risk_tier,
       {ratio('h.appr_sum', 'h.appr_n')} AS avg_days_to_approval,
       h.customer_tenure_days, h.first_transaction_date, h.last_transaction_date,
       h.total_transactions > 1 AS is_repeat_payer,
       CAST(date_trunc('month', h.first_transaction_date) AS DATE) AS cohort_month,
       s.cohort_size, h.dominant_payment_type, h.avg_installments, h.customer_segment
FROM history_parts h
CROSS JOIN clv_percentile_cuts c
LEFT JOIN cohort_sizes s
  ON CAST(date_trunc('month', h.first_transaction_date) AS DATE) = s.cohort_month
"""

FINANCE_CTES = f"""{ENRICHED_CTES},
monthly_payment_totals AS ({MONTHLY_PAYMENT_TOTALS_BODY_SQL}),
fct_payment_operations AS ({FCT_PAYMENT_OPERATIONS_BODY_SQL}),
clv_percentile_cuts AS ({CLV_PERCENTILE_CUTS_BODY_SQL}),
cohort_sizes AS ({COHORT_SIZES_BODY_SQL}),
fct_customer_kpis AS ({FCT_CUSTOMER_KPIS_BODY_SQL})
"""

MONTHLY_PAYMENT_TOTALS_SQL = f"WITH {FINANCE_CTES} SELECT * FROM monthly_payment_totals"
FCT_PAYMENT_OPERATIONS_SQL = f"WITH {FINANCE_CTES} SELECT * FROM fct_payment_operations"
CLV_PERCENTILE_CUTS_SQL = f"WITH {FINANCE_CTES} SELECT * FROM clv_percentile_cuts"
COHORT_SIZES_SQL = f"WITH {FINANCE_CTES} SELECT * FROM cohort_sizes"
FCT_CUSTOMER_KPIS_SQL = f"WITH {FINANCE_CTES} SELECT * FROM fct_customer_kpis"

MART_CTES = f"""{FINANCE_CTES},
fct_orders AS ({FCT_ORDERS_BODY_SQL}),
fct_daily_revenue AS ({FCT_DAILY_REVENUE_BODY_SQL}),
dim_customers AS ({DIM_CUSTOMERS_BODY_SQL}),
dim_products AS ({DIM_PRODUCTS_BODY_SQL})
"""
