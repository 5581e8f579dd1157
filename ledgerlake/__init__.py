"""Marketplace order and payment analytics on Spark.

Raw orders, customers, items, payments, products and BRL exchange rates are
cleaned into staging DataFrames, enriched per order, converted to USD with a
gap-filled daily rate calendar, and shaped into a star schema: an incrementally
maintained order fact, daily revenue, a customer and a product dimension,
per-order payment-operations KPIs and per-person lifetime-value KPIs.
Data-quality checks gate publication of the marts to Parquet and CSV.

Every transformation is a function from DataFrames to a DataFrame built on
Spark's built-in operators, so Catalyst plans the whole build as one query.
"""

from ledgerlake.config import BuildConfig

__all__ = ["BuildConfig"]
