"""A third of the rows on one key: results still equal the SQL statements.

The test derives skewed copies of the sf0.001 tables: one person owns a third
of the customer records, one customer record a third of the orders, and one
product a third of the item rows.
"""

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import core, enrich, finance
from ledgerlake.plans.models import Models
from ledgerlake.sources.raw import load_tables
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

CASES = {
    "int_customer_payment_history": enrich.INT_CUSTOMER_PAYMENT_HISTORY_SQL,
    "dim_customers": core.DIM_CUSTOMERS_SQL,
    "dim_products": core.DIM_PRODUCTS_SQL,
    "fct_daily_revenue": core.FCT_DAILY_REVENUE_SQL,
    "fct_customer_kpis": finance.FCT_CUSTOMER_KPIS_SQL,
}


@pytest.fixture(scope="module")
def skewed(spark):
    t = load_tables(spark, sf_dir("sf0.001"))
    third = (F.abs(F.hash("customer_id")) % 3 == 0)
    customers = t.raw_customers.withColumn(
        "customer_unique_id", F.when(third, F.lit("hot-person")).otherwise(F.col("customer_unique_id")))
    orders = t.raw_orders.withColumn(
        "customer_id", F.when(F.abs(F.hash("order_id")) % 3 == 0, F.lit("hot-customer"))
        .otherwise(F.col("customer_id")))
    customers = customers.unionByName(spark.createDataFrame(
        [("hot-customer", "hot-person-2", "cidade", "zz", "00001")], customers.schema))
    items = t.raw_order_items.withColumn(
        "product_id", F.when(F.abs(F.hash("order_id", "order_item_id")) % 3 == 0, F.lit("hot-product"))
        .otherwise(F.col("product_id")))
    products = t.raw_products.unionByName(spark.createDataFrame(
        [("hot-product", "cama", 1, 1, 1, 1)], t.raw_products.schema))
    tables = t.replace(raw_customers=customers, raw_orders=orders, raw_order_items=items,
                       raw_products=products)
    con = duckdb.connect()
    for name in ("raw_orders", "raw_customers", "raw_order_items", "raw_payments", "raw_products",
                 "raw_brl_usd_exchange_rate"):
        pdf = getattr(tables, name).toPandas()
        con.register(f"{name}_df", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_df")
    return Models(tables), con


@pytest.mark.parametrize("name", sorted(CASES))
def test_skewed_keys_give_same_results(skewed, name):
    models, con = skewed
    assert_same_rows(models.mart(name), con, CASES[name])
