"""Declared schemas of the raw business tables.

IDs and ZIP prefixes are text (so leading zeros survive), money is
decimal(18,2), rates decimal(12,6) and timestamps carry no time zone.
"""

from pyspark.sql import types as T

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()
_TS, _D = T.TimestampNTZType(), T.DateType()
_MONEY, _RATE = T.DecimalType(18, 2), T.DecimalType(12, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_ORDERS = _schema(
    ("order_id", _S), ("customer_id", _S), ("order_status", _S),
    ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS), ("landed_at", _TS))

RAW_CUSTOMERS = _schema(
    ("customer_id", _S), ("customer_unique_id", _S), ("customer_city", _S),
    ("customer_state", _S), ("customer_zip_code_prefix", _S))

RAW_ORDER_ITEMS = _schema(
    ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
    ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY))

RAW_PAYMENTS = _schema(
    ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
    ("payment_installments", _I), ("payment_value", _MONEY))

RAW_PRODUCTS = _schema(
    ("product_id", _S), ("product_category_name", _S), ("product_weight_g", _I),
    ("product_length_cm", _I), ("product_height_cm", _I), ("product_width_cm", _I))

RAW_BRL_USD_EXCHANGE_RATE = _schema(
    ("rate_date", _D), ("currency_code", _S), ("exchange_rate_to_usd", _RATE))

FX_PAYLOADS = _schema(("payload_id", _L), ("fetched_at", _TS), ("body", _S))

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", _S), ("product_category_name_english", _S))

RAW_TABLES = {
    "raw_orders": RAW_ORDERS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_payments": RAW_PAYMENTS,
    "raw_products": RAW_PRODUCTS,
    "raw_brl_usd_exchange_rate": RAW_BRL_USD_EXCHANGE_RATE,
}

ALL_TABLES = {**RAW_TABLES, "fx_payloads": FX_PAYLOADS,
              "category_translation": CATEGORY_TRANSLATION}
