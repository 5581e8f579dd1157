"""Intermediate models: per-order rollups, the enriched order and the
per-person payment history.

Items and payments are rolled up to one row per order *before* they meet
the orders, so an order's items never multiply its payments. Both rollups
are grouped by order_id, the key of the following joins, so they arrive
hash-partitioned the way the joins need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import (MONEY, arg_max_payment, convert_currency, days_between,
                                  exact_mean, flag, pct, tier)
from ledgerlake.operators.ranking import dominant
from ledgerlake.plans.sqltext import days, mean, pct as pct_sql
from ledgerlake.plans.staging import STAGING_CTES

ENRICHED_COLUMNS = [
    "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state",
    "customer_zip_code_prefix", "order_status", "order_purchased_at", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "days_to_deliver", "days_to_approval", "total_items",
    "total_item_price_brl", "total_freight_brl", "order_total_brl", "total_paid_brl",
    "total_item_price_usd", "total_freight_usd", "order_total_usd", "total_paid_usd",
    "payment_method_used", "max_installments", "primary_payment_type",
    "is_installment_payment", "is_delivered", "is_failed_transaction",
]

DELIVERED = "DELIVERED"
FAILED_STATUSES = ("CANCELED", "UNAVAILABLE")


def order_item_rollup(stg_items: DataFrame) -> DataFrame:
    """Item count and BRL sums of price, freight and item total per order."""
    return stg_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("item_price").cast(MONEY).alias("total_item_price"),
        F.sum("freight_value").cast(MONEY).alias("total_freight"),
        F.sum("item_total").cast(MONEY).alias("order_total"))


def order_payment_rollup(stg_pay: DataFrame) -> DataFrame:
    """Paid total, distinct methods, largest plan and primary method per order.

    The distinct method count is the size of the per-order set of types: the
    set holds at most the handful of payment types, combines map-side, and
    saves the extra (order, type) shuffle that a distinct count plans.
    """
    return stg_pay.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY).alias("total_paid"),
        F.size(F.collect_set("payment_type")).cast("long").alias("payment_method_used"),
        F.max("payment_installments").alias("max_installments"),
        arg_max_payment("payment_type", "payment_value", "payment_sequence")
        .alias("primary_payment_type"))


def _zero_money() -> F.Column:
    return F.lit(0).cast(MONEY)


def _usd(brl: str) -> F.Column:
    return F.coalesce(convert_currency(F.col(brl), F.col("_rate")), _zero_money())


def int_orders_enriched(orders: DataFrame, customers: DataFrame, items: DataFrame,
                        payments: DataFrame, fx_calendar: DataFrame,
                        item_rollup: DataFrame | None = None,
                        payment_rollup: DataFrame | None = None) -> DataFrame:
    """One enriched row per order of `orders` (a stg_orders frame).

    The FX calendar holds one row per calendar day of the quoted range; Spark
    picks the join from its measured size.
    Precomputed rollups can be passed in (a stream enriching small batches of
    orders reuses them instead of re-aggregating every item and payment).
    """
    item_r = item_rollup if item_rollup is not None else order_item_rollup(items)
    pay_r = payment_rollup if payment_rollup is not None else order_payment_rollup(payments)
    fx = fx_calendar.select(F.col("rate_date").alias("_rate_date"),
                            F.col("exchange_rate_to_usd").alias("_rate"))
    joined = (orders
              .join(item_r, "order_id", "left")
              .join(pay_r, "order_id", "left")
              .join(customers.select("customer_id", "customer_unique_id", "customer_city",
                                     "customer_state", "customer_zip_code_prefix"),
                    "customer_id", "left")
              .join(fx, F.to_date("order_purchased_at") == F.col("_rate_date"), "left"))
    enriched = joined.select(
        "order_id", "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "customer_zip_code_prefix", "order_status", "order_purchased_at", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
        days_between("order_purchased_at", "order_delivered_customer_date").alias("days_to_deliver"),
        days_between("order_purchased_at", "order_approved_at").alias("days_to_approval"),
        F.coalesce("total_items", F.lit(0).cast("long")).alias("total_items"),
        F.coalesce("total_item_price", _zero_money()).alias("total_item_price_brl"),
        F.coalesce("total_freight", _zero_money()).alias("total_freight_brl"),
        F.coalesce("order_total", _zero_money()).alias("order_total_brl"),
        F.coalesce("total_paid", _zero_money()).alias("total_paid_brl"),
        "_rate",
        F.coalesce("payment_method_used", F.lit(0).cast("long")).alias("payment_method_used"),
        F.coalesce("max_installments", F.lit(1)).alias("max_installments"),
        "primary_payment_type")
    return enriched.select(
        *ENRICHED_COLUMNS[:19],
        _usd("total_item_price_brl").alias("total_item_price_usd"),
        _usd("total_freight_brl").alias("total_freight_usd"),
        _usd("order_total_brl").alias("order_total_usd"),
        _usd("total_paid_brl").alias("total_paid_usd"),
        "payment_method_used", "max_installments", "primary_payment_type",
        flag(F.col("max_installments") > 1).alias("is_installment_payment"),
        flag(F.col("order_status") == DELIVERED).alias("is_delivered"),
        flag(F.col("order_status").isin(*FAILED_STATUSES)).alias("is_failed_transaction"))


def person_payments(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments of known orders of known customer records, with the person.

    Orders that carry their person already, as the enriched ones do, are not joined to the customers again.
    """
    paid = payments.select("order_id", "payment_type", "payment_value")
    if "customer_unique_id" in orders.columns:
        known = orders.where(F.col("customer_unique_id").isNotNull())
        return paid.join(known.select("order_id", "customer_unique_id"), "order_id", "inner")
    return (paid.join(orders.select("order_id", "customer_id"), "order_id", "inner")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
            .where(F.col("customer_unique_id").isNotNull()))


def customer_dominant_payment_type(payments: DataFrame, orders: DataFrame,
                                   customers: DataFrame) -> DataFrame:
    """Per person, the method with the largest summed BRL value (ties alphabetical)."""
    pp = person_payments(payments, orders, customers)
    return dominant(pp, "customer_unique_id", "payment_type", "payment_value",
                    out_label="dominant_payment_type", out_value="dominant_value_brl",
                    out_count="methods").select(
        "customer_unique_id", "dominant_payment_type",
        F.col("dominant_value_brl").cast(MONEY).alias("dominant_value_brl"), "methods")


HISTORY_COLUMNS = [
    "customer_unique_id", "total_transactions", "successful_transactions",
    "failed_transactions", "total_payment_volume_usd", "avg_transaction_value_usd",
    "min_transaction_value_usd", "max_transaction_value_usd", "installment_transaction_count",
    "avg_installments", "first_transaction_date", "last_transaction_date",
    "avg_days_to_approval", "customer_state", "customer_city", "customer_zip_code_prefix",
    "customer_tenure_days", "dominant_payment_type", "transaction_success_rate_pct",
    "installment_rate_pct", "customer_segment",
]


def int_customer_payment_history(enriched: DataFrame, payments: DataFrame, orders: DataFrame,
                                 customers: DataFrame, keep_parts: bool = False) -> DataFrame:
    """Per-person order counts, USD volume, installments, dates, geography and segment.

    Orders whose person is unknown form one NULL-person row. keep_parts adds
    the exact sum and count behind avg_days_to_approval (_appr_sum, _appr_n)
    for consumers that round the mean.
    """
    agg = enriched.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if("is_delivered").alias("successful_transactions"),
        F.count_if("is_failed_transaction").alias("failed_transactions"),
        F.sum("total_paid_usd").alias("_paid_sum"),
        F.min("total_paid_usd").alias("min_transaction_value_usd"),
        F.max("total_paid_usd").alias("max_transaction_value_usd"),
        F.count_if("is_installment_payment").alias("installment_transaction_count"),
        F.sum("max_installments").alias("_inst_sum"),
        F.min("order_purchased_at").alias("first_transaction_date"),
        F.max("order_purchased_at").alias("last_transaction_date"),
        F.sum("days_to_approval").alias("_appr_sum"),
        F.count("days_to_approval").alias("_appr_n"),
        F.max("customer_state").alias("customer_state"),
        F.max("customer_city").alias("customer_city"),
        F.max("customer_zip_code_prefix").alias("customer_zip_code_prefix"))
    dom = dominant(person_payments(payments, orders, customers), "customer_unique_id",
                   "payment_type", "payment_value", out_label="dominant_payment_type")
    volume = F.col("_paid_sum")
    hist = agg.join(dom.select("customer_unique_id", "dominant_payment_type"),
                    "customer_unique_id", "left")
    return hist.select(
        "customer_unique_id", "total_transactions", "successful_transactions",
        "failed_transactions",
        volume.cast(MONEY).alias("total_payment_volume_usd"),
        exact_mean(volume, F.col("total_transactions")).alias("avg_transaction_value_usd"),
        "min_transaction_value_usd", "max_transaction_value_usd",
        "installment_transaction_count",
        exact_mean(F.col("_inst_sum"), F.col("total_transactions")).alias("avg_installments"),
        "first_transaction_date", "last_transaction_date",
        exact_mean(F.col("_appr_sum"), F.col("_appr_n")).alias("avg_days_to_approval"),
        "customer_state", "customer_city", "customer_zip_code_prefix",
        days_between("first_transaction_date", "last_transaction_date").alias("customer_tenure_days"),
        "dominant_payment_type",
        pct("successful_transactions", "total_transactions").alias("transaction_success_rate_pct"),
        pct("installment_transaction_count", "total_transactions").alias("installment_rate_pct"),
        tier([(volume >= 500, "High Value"), (volume >= 100, "Mid Value")], "Low Value")
        .alias("customer_segment"),
        *(["_appr_sum", "_appr_n"] if keep_parts else []))


ORDER_ITEM_ROLLUP_SQL = """
SELECT order_id, count(*) AS total_items,
       CAST(sum(item_price) AS DECIMAL(18,2)) AS total_item_price,
       CAST(sum(freight_value) AS DECIMAL(18,2)) AS total_freight,
       CAST(sum(item_total) AS DECIMAL(18,2)) AS order_total
FROM stg_order_items GROUP BY order_id
"""

ORDER_PAYMENT_ROLLUP_SQL = """
SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_paid,
       count(DISTINCT payment_type) AS payment_method_used,
       max(payment_installments) AS max_installments,
       first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequence ASC NULLS FIRST,
             payment_type ASC NULLS FIRST) AS primary_payment_type
FROM stg_payments GROUP BY order_id
"""

_USD = "coalesce(CAST(round({c} * fx.exchange_rate_to_usd, 2) AS DECIMAL(18,2)), 0::DECIMAL(18,2))"

INT_ORDERS_ENRICHED_BODY_SQL = f"""
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       c.customer_zip_code_prefix, o.order_status, o.order_purchased_at, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date,
       {days('o.order_purchased_at', 'o.order_delivered_customer_date')} AS days_to_deliver,
       {days('o.order_purchased_at', 'o.order_approved_at')} AS days_to_approval,
       coalesce(i.total_items, 0)::BIGINT AS total_items,
       coalesce(i.total_item_price, 0)::DECIMAL(18,2) AS total_item_price_brl,
       coalesce(i.total_freight, 0)::DECIMAL(18,2) AS total_freight_brl,
       coalesce(i.order_total, 0)::DECIMAL(18,2) AS order_total_brl,
       coalesce(p.total_paid, 0)::DECIMAL(18,2) AS total_paid_brl,
       {_USD.format(c='coalesce(i.total_item_price, 0)')} AS total_item_price_usd,
       {_USD.format(c='coalesce(i.total_freight, 0)')} AS total_freight_usd,
       {_USD.format(c='coalesce(i.order_total, 0)')} AS order_total_usd,
       {_USD.format(c='coalesce(p.total_paid, 0)')} AS total_paid_usd,
       coalesce(p.payment_method_used, 0)::BIGINT AS payment_method_used,
       coalesce(p.max_installments, 1)::INTEGER AS max_installments,
       p.primary_payment_type,
       coalesce(coalesce(p.max_installments, 1) > 1, false) AS is_installment_payment,
       coalesce(o.order_status = 'DELIVERED', false) AS is_delivered,
       coalesce(o.order_status IN ('CANCELED', 'UNAVAILABLE'), false) AS is_failed_transaction
FROM stg_orders o
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN ({ORDER_ITEM_ROLLUP_SQL}) i ON o.order_id = i.order_id
LEFT JOIN ({ORDER_PAYMENT_ROLLUP_SQL}) p ON o.order_id = p.order_id
LEFT JOIN fx_fill_calendar fx ON CAST(o.order_purchased_at AS DATE) = fx.rate_date
"""

PERSON_DOMINANT_SQL = """
SELECT customer_unique_id,
       first(payment_type ORDER BY s DESC NULLS LAST, payment_type ASC NULLS FIRST)
         AS dominant_payment_type,
       first(s ORDER BY s DESC NULLS LAST, payment_type ASC NULLS FIRST) AS dominant_value_brl,
       count(payment_type) AS methods
FROM (SELECT c.customer_unique_id, p.payment_type, sum(p.payment_value) AS s
      FROM stg_payments p
      JOIN stg_orders o ON p.order_id = o.order_id
      JOIN stg_customers c ON o.customer_id = c.customer_id
      WHERE c.customer_unique_id IS NOT NULL
      GROUP BY 1, 2)
GROUP BY customer_unique_id
"""

INT_CUSTOMER_PAYMENT_HISTORY_BODY_SQL = f"""
SELECT h.customer_unique_id, total_transactions, successful_transactions, failed_transactions,
       CAST(paid AS DECIMAL(18,2)) AS total_payment_volume_usd,
       {mean('paid', 'total_transactions')} AS avg_transaction_value_usd,
       min_transaction_value_usd, max_transaction_value_usd, installment_transaction_count,
       {mean('inst', 'total_transactions')} AS avg_installments,
       first_transaction_date, last_transaction_date,
       {mean('appr_sum', 'appr_n')} AS avg_days_to_approval,
       customer_state, customer_city, customer_zip_code_prefix,
       {days('first_transaction_date', 'last_transaction_date')} AS customer_tenure_days,
       d.dominant_payment_type,
       {pct_sql('successful_transactions', 'total_transactions')} AS transaction_success_rate_pct,
       {pct_sql('installment_transaction_count', 'total_transactions')} AS installment_rate_pct,
       CASE WHEN paid >= 500 THEN 'High Value' WHEN paid >= 100 THEN 'Mid Value'
            ELSE 'Low Value' END AS customer_segment,
       appr_sum, appr_n
FROM (SELECT customer_unique_id, count(*) AS total_transactions,
             count_if(is_delivered) AS successful_transactions,
             count_if(is_failed_transaction) AS failed_transactions,
             sum(total_paid_usd) AS paid,
             min(total_paid_usd) AS min_transaction_value_usd,
             max(total_paid_usd) AS max_transaction_value_usd,
             count_if(is_installment_payment) AS installment_transaction_count,
             sum(max_installments) AS inst,
             min(order_purchased_at) AS first_transaction_date,
             max(order_purchased_at) AS last_transaction_date,
             sum(days_to_approval) AS appr_sum, count(days_to_approval) AS appr_n,
             max(customer_state) AS customer_state, max(customer_city) AS customer_city,
             max(customer_zip_code_prefix) AS customer_zip_code_prefix
      FROM int_orders_enriched GROUP BY customer_unique_id) h
LEFT JOIN ({PERSON_DOMINANT_SQL}) d ON h.customer_unique_id = d.customer_unique_id
"""

ENRICHED_CTES = f"""{STAGING_CTES},
int_orders_enriched AS ({INT_ORDERS_ENRICHED_BODY_SQL}),
history_parts AS ({INT_CUSTOMER_PAYMENT_HISTORY_BODY_SQL}),
int_customer_payment_history AS (SELECT * EXCLUDE (appr_sum, appr_n) FROM history_parts)
"""

ORDER_ITEM_ROLLUP_REF_SQL = f"WITH {STAGING_CTES} {ORDER_ITEM_ROLLUP_SQL}"
ORDER_PAYMENT_ROLLUP_REF_SQL = f"WITH {STAGING_CTES} {ORDER_PAYMENT_ROLLUP_SQL}"
INT_ORDERS_ENRICHED_SQL = f"WITH {ENRICHED_CTES} SELECT * FROM int_orders_enriched"
INT_CUSTOMER_PAYMENT_HISTORY_SQL = f"WITH {ENRICHED_CTES} SELECT * FROM int_customer_payment_history"
CUSTOMER_DOMINANT_PAYMENT_TYPE_SQL = f"""WITH {STAGING_CTES}
SELECT customer_unique_id, dominant_payment_type,
       CAST(dominant_value_brl AS DECIMAL(18,2)) AS dominant_value_brl, methods
FROM ({PERSON_DOMINANT_SQL})"""
