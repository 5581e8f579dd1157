"""Core marts: the order fact, daily revenue and the two dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import (MONEY, days_between, exact_mean, flag, month_start,
                                  rounded_ratio, surrogate_key, tier, year_start)
from ledgerlake.plans.enrich import ENRICHED_CTES
from ledgerlake.plans.sqltext import cents, days, md5key, mean, ratio

FCT_ORDERS_COLUMNS = [
    "order_id", "customer_key", "customer_unique_id", "customer_city", "customer_state",
    "order_status", "primary_payment_type", "order_purchased_at", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "order_date", "order_month", "order_year", "total_items",
    "total_item_price_brl", "total_freight_brl", "order_total_brl", "total_paid_brl",
    "total_item_price_usd", "total_freight_usd", "order_total_usd", "total_paid_usd",
    "payment_method_used", "max_installments", "is_installment_payment", "days_to_deliver",
    "days_to_approval", "is_delivered", "is_failed_transaction", "is_late_delivery",
]


def late_delivery() -> Column:
    """Delivered after the estimated day (calendar days from purchase); unknown is on time."""
    return flag(F.col("days_to_deliver")
                > days_between("order_purchased_at", "order_estimated_delivery_date"))


def fct_orders(enriched: DataFrame) -> DataFrame:
    """Enriched orders with the hashed person key, date buckets and the late flag."""
    return enriched.select(
        "order_id",
        surrogate_key("customer_unique_id").alias("customer_key"),
        "customer_unique_id", "customer_city", "customer_state", "order_status",
        "primary_payment_type", "order_purchased_at", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.to_date("order_purchased_at").alias("order_date"),
        month_start("order_purchased_at").alias("order_month"),
        year_start("order_purchased_at").alias("order_year"),
        "total_items", "total_item_price_brl", "total_freight_brl", "order_total_brl",
        "total_paid_brl", "total_item_price_usd", "total_freight_usd", "order_total_usd",
        "total_paid_usd", "payment_method_used", "max_installments", "is_installment_payment",
        "days_to_deliver", "days_to_approval", "is_delivered", "is_failed_transaction",
        late_delivery().alias("is_late_delivery"))


def _rounded_mean(c: str) -> Column:
    return rounded_ratio(F.sum(c), F.count(c))


def daily_revenue_aggregates() -> list[Column]:
    """Aggregates of one day of non-failed orders (shared with the streaming job)."""
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_key").alias("unique_customers"),
        F.sum("total_items").cast("long").alias("total_items_sold"),
        F.sum("order_total_usd").cast(MONEY).alias("gross_revenue_usd"),
        F.sum("total_freight_usd").cast(MONEY).alias("processing_fee_revenue_usd"),
        F.sum("total_item_price_usd").cast(MONEY).alias("service_revenue_usd"),
        F.sum("order_total_brl").cast(MONEY).alias("gross_revenue_brl"),
        _rounded_mean("order_total_usd").alias("avg_transaction_value_usd"),
        _rounded_mean("total_items").alias("avg_items_per_transaction"),
        F.count_if("is_installment_payment").alias("installment_transactions"),
        _rounded_mean("max_installments").alias("avg_installments"),
        _rounded_mean("days_to_deliver").alias("avg_delivery_days"),
        _rounded_mean("days_to_approval").alias("avg_approval_days"),
        F.count_if("is_late_delivery").alias("late_deliveries"),
    ]


DAILY_REVENUE_COLUMNS = [
    "order_date", "total_orders", "unique_customers", "total_items_sold", "gross_revenue_usd",
    "processing_fee_revenue_usd", "service_revenue_usd", "gross_revenue_brl",
    "avg_transaction_value_usd", "avg_items_per_transaction", "installment_transactions",
    "avg_installments", "avg_delivery_days", "avg_approval_days", "late_deliveries",
]


def fct_daily_revenue(fct: DataFrame, sort: bool = True) -> DataFrame:
    """Daily counts, revenue and averages of non-failed orders, by purchase day.

    The result has one row per day, so the final sort is over a small table.
    """
    daily = (fct.where(~F.col("is_failed_transaction"))
             .groupBy("order_date").agg(*daily_revenue_aggregates())
             .select(*DAILY_REVENUE_COLUMNS))
    return daily.orderBy(F.asc_nulls_last("order_date")) if sort else daily


DIM_CUSTOMERS_COLUMNS = [
    "customer_key", "customer_unique_id", "customer_city", "customer_state",
    "customer_zip_code_prefix", "total_transactions", "lifetime_value_usd",
    "avg_transaction_value_usd", "avg_delivery_days", "avg_approval_days",
    "installment_transaction_count", "failed_transaction_count", "first_transaction_at",
    "last_transaction_at", "customer_tenure_days", "customer_segment",
]


def customer_segment(orders: Column, value_usd: Column) -> Column:
    """Lifecycle segment by number of orders and their summed value."""
    return tier([((orders >= 10) & (value_usd >= 1000), "VIP"), ((orders >= 5) & (value_usd >= 500), "LOYAL"),
                 (orders >= 1, "ACTIVE")], "PROSPECT")


def dim_customers(customers: DataFrame, enriched: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """One row per person of the customer records, with order metrics to as_of.

    Geography comes from the person's record with the smallest customer_id.
    Orders whose person is unknown count for no one.
    """
    geo = (customers.groupBy("customer_unique_id")
           .agg(F.min(F.struct("customer_id", "customer_city", "customer_state",
                               "customer_zip_code_prefix")).alias("_g"))
           .select("customer_unique_id", F.col("_g.customer_city").alias("customer_city"),
                   F.col("_g.customer_state").alias("customer_state"),
                   F.col("_g.customer_zip_code_prefix").alias("customer_zip_code_prefix")))
    metrics = (enriched.where(F.col("customer_unique_id").isNotNull())
               .groupBy("customer_unique_id").agg(
                   F.count(F.lit(1)).alias("total_transactions"),
                   F.sum("order_total_usd").alias("_ltv"),
                   F.sum("days_to_deliver").alias("_dd_sum"), F.count("days_to_deliver").alias("_dd_n"),
                   F.sum("days_to_approval").alias("_da_sum"), F.count("days_to_approval").alias("_da_n"),
                   F.count_if("is_installment_payment").alias("installment_transaction_count"),
                   F.count_if("is_failed_transaction").alias("failed_transaction_count"),
                   F.min("order_purchased_at").alias("first_transaction_at"),
                   F.max("order_purchased_at").alias("last_transaction_at")))
    j = geo.join(metrics, "customer_unique_id", "left")
    n = F.coalesce("total_transactions", F.lit(0).cast("long"))
    ltv = F.coalesce(F.col("_ltv"), F.lit(0)).cast(MONEY)
    zero = F.lit(0.0)
    return j.select(
        surrogate_key("customer_unique_id").alias("customer_key"),
        "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix",
        n.alias("total_transactions"),
        ltv.alias("lifetime_value_usd"),
        F.coalesce(exact_mean(F.col("_ltv"), F.col("total_transactions")), zero)
        .alias("avg_transaction_value_usd"),
        F.coalesce(exact_mean(F.col("_dd_sum"), F.col("_dd_n")), zero).alias("avg_delivery_days"),
        F.coalesce(exact_mean(F.col("_da_sum"), F.col("_da_n")), zero).alias("avg_approval_days"),
        F.coalesce("installment_transaction_count", F.lit(0).cast("long"))
        .alias("installment_transaction_count"),
        F.coalesce("failed_transaction_count", F.lit(0).cast("long"))
        .alias("failed_transaction_count"),
        "first_transaction_at", "last_transaction_at",
        days_between("first_transaction_at", as_of if isinstance(as_of, Column) else F.lit(as_of))
        .alias("customer_tenure_days"),
        customer_segment(n, ltv).alias("customer_segment"))


DIM_PRODUCTS_COLUMNS = [
    "product_key", "product_id", "product_category_name", "product_weight_grams",
    "product_length_cm", "product_height_cm", "product_width_cm", "product_volume_cm3",
    "times_ordered", "total_revenue",
]


def dim_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Cleaned products with volume, distinct orders and BRL item revenue.

    times_ordered is a distinct count per product; Spark first groups by
    (product, order), so a best-selling product is spread over many tasks.
    """
    metrics = items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("times_ordered"),
        F.sum("item_price").alias("_rev"))
    j = products.join(metrics, "product_id", "left")
    return j.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id", "product_category_name", "product_weight_grams", "product_length_cm",
        "product_height_cm", "product_width_cm",
        (F.col("product_length_cm").cast("long") * F.col("product_height_cm")
         * F.col("product_width_cm")).alias("product_volume_cm3"),
        F.coalesce("times_ordered", F.lit(0).cast("long")).alias("times_ordered"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY).alias("total_revenue"))


AS_OF_DEFAULT_SQL = ("(SELECT date_trunc('day', max(order_purchase_timestamp)) + INTERVAL 1 DAY "
                     "FROM raw_orders)")

FCT_ORDERS_BODY_SQL = f"""
SELECT order_id, {md5key('customer_unique_id')} AS customer_key, customer_unique_id,
       customer_city, customer_state, order_status, primary_payment_type, order_purchased_at,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, CAST(order_purchased_at AS DATE) AS order_date,
       CAST(date_trunc('month', order_purchased_at) AS DATE) AS order_month,
       CAST(date_trunc('year', order_purchased_at) AS DATE) AS order_year,
       total_items, total_item_price_brl, total_freight_brl, order_total_brl, total_paid_brl,
       total_item_price_usd, total_freight_usd, order_total_usd, total_paid_usd,
       payment_method_used, max_installments, is_installment_payment, days_to_deliver,
       days_to_approval, is_delivered, is_failed_transaction,
       coalesce(days_to_deliver > {days('order_purchased_at', 'order_estimated_delivery_date')},
                false) AS is_late_delivery
FROM int_orders_enriched
"""

_RMEAN_MONEY = "{r}".format(r=ratio(cents("sum(order_total_usd)"), "count(order_total_usd) * 100"))

FCT_DAILY_REVENUE_BODY_SQL = f"""
SELECT order_date, count(*) AS total_orders, count(DISTINCT customer_key) AS unique_customers,
       sum(total_items)::BIGINT AS total_items_sold,
       CAST(sum(order_total_usd) AS DECIMAL(18,2)) AS gross_revenue_usd,
       CAST(sum(total_freight_usd) AS DECIMAL(18,2)) AS processing_fee_revenue_usd,
       CAST(sum(total_item_price_usd) AS DECIMAL(18,2)) AS service_revenue_usd,
       CAST(sum(order_total_brl) AS DECIMAL(18,2)) AS gross_revenue_brl,
       {_RMEAN_MONEY} AS avg_transaction_value_usd,
       {ratio('sum(total_items)', 'count(total_items)')} AS avg_items_per_transaction,
       count_if(is_installment_payment) AS installment_transactions,
       {ratio('sum(max_installments)', 'count(max_installments)')} AS avg_installments,
       {ratio('sum(days_to_deliver)', 'count(days_to_deliver)')} AS avg_delivery_days,
       {ratio('sum(days_to_approval)', 'count(days_to_approval)')} AS avg_approval_days,
       count_if(is_late_delivery) AS late_deliveries
FROM fct_orders WHERE NOT is_failed_transaction
GROUP BY order_date
"""

DIM_CUSTOMERS_BODY_SQL = f"""
SELECT {md5key('g.customer_unique_id')} AS customer_key, g.customer_unique_id,
       g.customer_city, g.customer_state, g.customer_zip_code_prefix,
       coalesce(m.n, 0)::BIGINT AS total_transactions,
       CAST(coalesce(m.ltv, 0) AS DECIMAL(18,2)) AS lifetime_value_usd,
       coalesce({mean('m.ltv', 'm.n')}, 0.0) AS avg_transaction_value_usd,
       coalesce({mean('m.dd_sum', 'm.dd_n')}, 0.0) AS avg_delivery_days,
       coalesce({mean('m.da_sum', 'm.da_n')}, 0.0) AS avg_approval_days,
       coalesce(m.inst, 0)::BIGINT AS installment_transaction_count,
       coalesce(m.failed, 0)::BIGINT AS failed_transaction_count,
       m.first_at AS first_transaction_at, m.last_at AS last_transaction_at,
       {days('m.first_at', 'as_of.t')} AS customer_tenure_days,
       CASE WHEN coalesce(m.n, 0) >= 10 AND coalesce(m.ltv, 0) >= 1000 THEN 'VIP'
            WHEN coalesce(m.n, 0) >= 5 AND coalesce(m.ltv, 0) >= 500 THEN 'LOYAL'
            WHEN coalesce(m.n, 0) >= 1 THEN 'ACTIVE' ELSE 'PROSPECT' END AS customer_segment
FROM (SELECT customer_unique_id,
             first(customer_city ORDER BY customer_id ASC NULLS FIRST) AS customer_city,
             first(customer_state ORDER BY customer_id ASC NULLS FIRST) AS customer_state,
             first(customer_zip_code_prefix ORDER BY customer_id ASC NULLS FIRST)
               AS customer_zip_code_prefix
      FROM stg_customers GROUP BY customer_unique_id) g
LEFT JOIN (SELECT customer_unique_id, count(*) AS n, sum(order_total_usd) AS ltv,
                  sum(days_to_deliver) AS dd_sum, count(days_to_deliver) AS dd_n,
                  sum(days_to_approval) AS da_sum, count(days_to_approval) AS da_n,
                  count_if(is_installment_payment) AS inst,
                  count_if(is_failed_transaction) AS failed,
                  min(order_purchased_at) AS first_at, max(order_purchased_at) AS last_at
           FROM int_orders_enriched WHERE customer_unique_id IS NOT NULL
           GROUP BY customer_unique_id) m ON g.customer_unique_id = m.customer_unique_id
CROSS JOIN (SELECT {AS_OF_DEFAULT_SQL} AS t) as_of
"""

DIM_PRODUCTS_BODY_SQL = f"""
SELECT {md5key('p.product_id')} AS product_key, p.product_id, p.product_category_name,
       p.product_weight_grams, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       (p.product_length_cm::BIGINT * p.product_height_cm * p.product_width_cm)::BIGINT
         AS product_volume_cm3,
       coalesce(m.times_ordered, 0)::BIGINT AS times_ordered,
       CAST(coalesce(m.rev, 0) AS DECIMAL(18,2)) AS total_revenue
FROM stg_products p
LEFT JOIN (SELECT product_id, count(DISTINCT order_id) AS times_ordered, sum(item_price) AS rev
           FROM stg_order_items GROUP BY product_id) m ON p.product_id = m.product_id
"""

CORE_CTES = f"""{ENRICHED_CTES},
fct_orders AS ({FCT_ORDERS_BODY_SQL}),
fct_daily_revenue AS ({FCT_DAILY_REVENUE_BODY_SQL}),
dim_customers AS ({DIM_CUSTOMERS_BODY_SQL}),
dim_products AS ({DIM_PRODUCTS_BODY_SQL})
"""

FCT_ORDERS_SQL = f"WITH {CORE_CTES} SELECT * FROM fct_orders"
FCT_DAILY_REVENUE_SQL = f"WITH {CORE_CTES} SELECT * FROM fct_daily_revenue ORDER BY order_date NULLS LAST"
DIM_CUSTOMERS_SQL = f"WITH {CORE_CTES} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {CORE_CTES} SELECT * FROM dim_products"
