"""Staging: rename, type and clean each raw table.

Each function takes the raw DataFrame and returns the cleaned one. Nothing is
stored; the staging plans are inlined into every mart that reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import MONEY, RATE, normalize_label
from ledgerlake.operators.calendar import calendar_gaps, fill_calendar
from ledgerlake.operators.dedupe import distinct_rows, pick_one_per_key
from ledgerlake.plans.sqltext import norm

# Order of the raw columns that break ties between different versions landed
# at the same instant (the greatest wins).
ORDER_VERSION_COLUMNS = [
    "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def latest_order_versions(raw_orders: DataFrame) -> DataFrame:
    """The latest landed raw row of each order_id, landed_at kept."""
    cols = ["order_id", "landed_at", *ORDER_VERSION_COLUMNS]
    return pick_one_per_key(raw_orders.select(*cols), ["order_id"], ["landed_at"])


def clean_orders(versions: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Rename the timestamps and normalise the status of current order rows."""
    extra = [F.col("landed_at")] if keep_landed_at else []
    return versions.select(
        "order_id", "customer_id",
        F.col("order_purchase_timestamp").alias("order_purchased_at"),
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        normalize_label("order_status").alias("order_status"),
        *extra)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Current version of each order: the row with the latest landed_at."""
    return clean_orders(latest_order_versions(raw_orders))


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer record with normalised city and state."""
    one = pick_one_per_key(raw_customers, ["customer_id"])
    return one.select(
        "customer_id", "customer_unique_id",
        normalize_label("customer_city").alias("customer_city"),
        normalize_label("customer_state").alias("customer_state"),
        "customer_zip_code_prefix")


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """Distinct payment rows; type normalised, missing installments as 0."""
    return distinct_rows(raw_payments, "order_id").select(
        "order_id",
        F.col("payment_sequential").alias("payment_sequence"),
        normalize_label("payment_type").alias("payment_type"),
        F.coalesce("payment_installments", F.lit(0)).alias("payment_installments"),
        F.col("payment_value").cast(MONEY).alias("payment_value"))


def stg_order_items(raw_items: DataFrame) -> DataFrame:
    """Distinct item rows with an exact item total (NULL if either part is)."""
    return distinct_rows(raw_items, "order_id").select(
        "order_id",
        F.col("order_item_id").alias("line_item_number"),
        "product_id", "seller_id",
        F.col("shipping_limit_date").alias("shipping_limit_at"),
        F.col("price").cast(MONEY).alias("item_price"),
        F.col("freight_value").cast(MONEY),
        (F.col("price") + F.col("freight_value")).cast(MONEY).alias("item_total"))


def stg_products(raw_products: DataFrame) -> DataFrame:
    """One row per product; category normalised (NULL as UNKNOWN), measures 0-filled."""
    one = pick_one_per_key(raw_products, ["product_id"])
    return one.select(
        "product_id",
        F.coalesce(normalize_label("product_category_name"), F.lit("UNKNOWN"))
        .alias("product_category_name"),
        F.coalesce("product_weight_g", F.lit(0)).alias("product_weight_grams"),
        F.coalesce("product_length_cm", F.lit(0)).alias("product_length_cm"),
        F.coalesce("product_height_cm", F.lit(0)).alias("product_height_cm"),
        F.coalesce("product_width_cm", F.lit(0)).alias("product_width_cm"))


def stg_brl_usd_exchange_rate(raw_rates: DataFrame, currency: str = "BRL") -> DataFrame:
    """One quote per date for the currency; corrected quotes keep the highest rate."""
    code = normalize_label("currency_code")
    quotes = raw_rates.where((code == currency) & F.col("exchange_rate_to_usd").isNotNull())
    return (quotes.groupBy("rate_date")
            .agg(F.max("exchange_rate_to_usd").cast(RATE).alias("exchange_rate_to_usd"))
            .select("rate_date", F.lit(currency).alias("currency_code"), "exchange_rate_to_usd"))


def fx_fill_calendar(stg_rates: DataFrame) -> DataFrame:
    """Every day from the first to the last quote, each with the latest quote so far."""
    days = fill_calendar(stg_rates, "rate_date", ["exchange_rate_to_usd"], keys=["currency_code"])
    return days.select("rate_date", "currency_code", "exchange_rate_to_usd")


def fx_rate_gaps(stg_rates: DataFrame) -> DataFrame:
    """Runs of unquoted days inside the quoted range and the rate bridging each."""
    return calendar_gaps(stg_rates, "rate_date", "exchange_rate_to_usd", keys=["currency_code"]) \
        .select("gap_start", "gap_end", "gap_days", "filled_rate")


# SQL statements of each model's result over the raw tables, used by the
# tests to check the Spark plans. Ties between different rows of one key keep
# the greatest row, NULLs lowest, as the struct maximum above does.

STG_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_purchase_timestamp AS order_purchased_at,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, {norm('order_status')} AS order_status
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY landed_at DESC NULLS LAST, customer_id DESC NULLS LAST,
                 order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
                 order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
                 order_delivered_customer_date DESC NULLS LAST,
                 order_estimated_delivery_date DESC NULLS LAST) AS rn
      FROM raw_orders)
WHERE rn = 1
"""

STG_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, {norm('customer_city')} AS customer_city,
       {norm('customer_state')} AS customer_state, customer_zip_code_prefix
FROM (SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_unique_id DESC NULLS LAST, customer_city DESC NULLS LAST,
                 customer_state DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST) AS rn
      FROM raw_customers)
WHERE rn = 1
"""

STG_PAYMENTS_SQL = f"""
SELECT order_id, payment_sequential AS payment_sequence, {norm('payment_type')} AS payment_type,
       coalesce(payment_installments, 0) AS payment_installments, payment_value
FROM (SELECT DISTINCT * FROM raw_payments)
"""

STG_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id AS line_item_number, product_id, seller_id,
       shipping_limit_date AS shipping_limit_at, price AS item_price, freight_value,
       CAST(price + freight_value AS DECIMAL(18,2)) AS item_total
FROM (SELECT DISTINCT * FROM raw_order_items)
"""

STG_PRODUCTS_SQL = f"""
SELECT product_id, coalesce({norm('product_category_name')}, 'UNKNOWN') AS product_category_name,
       coalesce(product_weight_g, 0) AS product_weight_grams,
       coalesce(product_length_cm, 0) AS product_length_cm,
       coalesce(product_height_cm, 0) AS product_height_cm,
       coalesce(product_width_cm, 0) AS product_width_cm
FROM (SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_category_name DESC NULLS LAST, product_weight_g DESC NULLS LAST,
                 product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST,
                 product_width_cm DESC NULLS LAST) AS rn
      FROM raw_products)
WHERE rn = 1
"""

STG_BRL_USD_EXCHANGE_RATE_SQL = f"""
SELECT rate_date, 'BRL' AS currency_code, max(exchange_rate_to_usd) AS exchange_rate_to_usd
FROM raw_brl_usd_exchange_rate
WHERE {norm('currency_code')} = 'BRL' AND exchange_rate_to_usd IS NOT NULL
GROUP BY rate_date
"""

FX_FILL_CALENDAR_SQL = f"""
WITH q AS ({STG_BRL_USD_EXCHANGE_RATE_SQL}),
days AS (SELECT CAST(d AS DATE) AS rate_date
         FROM generate_series((SELECT min(rate_date) FROM q), (SELECT max(rate_date) FROM q),
                              INTERVAL 1 DAY) AS t(d))
SELECT days.rate_date, 'BRL' AS currency_code, q.exchange_rate_to_usd
FROM days ASOF JOIN q ON days.rate_date >= q.rate_date
"""

FX_RATE_GAPS_SQL = f"""
WITH q AS ({STG_BRL_USD_EXCHANGE_RATE_SQL}),
s AS (SELECT rate_date, exchange_rate_to_usd,
             lead(rate_date) OVER (ORDER BY rate_date) AS next_date FROM q)
SELECT CAST(rate_date + 1 AS DATE) AS gap_start, CAST(next_date - 1 AS DATE) AS gap_end,
       CAST(next_date - rate_date - 1 AS INTEGER) AS gap_days, exchange_rate_to_usd AS filled_rate
FROM s WHERE next_date - rate_date > 1
"""

STAGING_CTES = f"""
stg_orders AS ({STG_ORDERS_SQL}),
stg_customers AS ({STG_CUSTOMERS_SQL}),
stg_payments AS ({STG_PAYMENTS_SQL}),
stg_order_items AS ({STG_ORDER_ITEMS_SQL}),
stg_products AS ({STG_PRODUCTS_SQL}),
stg_brl_usd_exchange_rate AS ({STG_BRL_USD_EXCHANGE_RATE_SQL}),
fx_fill_calendar AS ({FX_FILL_CALENDAR_SQL})
"""
