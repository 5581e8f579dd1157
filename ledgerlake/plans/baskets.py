"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift.

    A lift above 1 means that the two are found together more often than if
    orders were filled by chance. Several units of a product in one order count
    once. Orders without an id hold no pairs, as their items may be unrelated.
    Pairs are counted before they are shuffled, so a best-selling product does
    not gather its orders in one task.
    """
    lines = items.where(F.col("order_id").isNotNull()).select("order_id", "product_id").distinct()
    bought = lines.where(F.col("product_id").isNotNull())
    a, b = (bought.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"))
    orders = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"),
                                         F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    every = lines.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together") * every.cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# SQL statement of the result (DuckDB, over the raw tables).

PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH
bought AS (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE order_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM bought GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM bought)::DOUBLE / (na.orders::DOUBLE * nb.orders) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
