"""How published figures change afterwards: late order versions, revised rates, moving customers, odd days."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import MONEY, convert_currency, flag, month_start
from ledgerlake.operators.dedupe import pick_one_per_key
from ledgerlake.operators.incremental import MonthPartitionedTable
from ledgerlake.plans.core import customer_segment
from ledgerlake.plans.enrich import FAILED_STATUSES, order_item_rollup
from ledgerlake.plans.incremental import only_orders
from ledgerlake.plans.models import Models
from ledgerlake.plans.quality import dq_revenue_anomalies
from ledgerlake.plans.staging import ORDER_VERSION_COLUMNS, clean_orders
from ledgerlake.sources.raw import RawTables


def revenue_restatement_ledger(raw_orders: DataFrame, items: DataFrame) -> DataFrame:
    """How orders and BRL revenue of each sales day changed with the order versions of each landing day.

    An order books its amount when it first lands; every later version takes
    the old booking back and books anew. Versions are reduced to the last one
    of each landing day before they are compared.
    """
    landed = raw_orders.where(F.col("landed_at").isNotNull()).withColumn("landed_date", F.to_date("landed_at"))
    versions = pick_one_per_key(landed.select("order_id", "landed_date", "landed_at", *ORDER_VERSION_COLUMNS),
                                ["order_id", "landed_date"], ["landed_at"])
    states = clean_orders(versions, keep_landed_at=True).join(
        order_item_rollup(items).select("order_id", "order_total"), "order_id", "left")
    counts = ~flag(F.col("order_status").isin(*FAILED_STATUSES))
    amount = F.when(counts, F.coalesce("order_total", F.lit(0))).otherwise(F.lit(0))

    def booking(day: Column, orders: Column, brl: Column) -> Column:
        return F.struct(day.alias("order_date"), orders.cast("long").alias("orders"), brl.cast(MONEY).alias("brl"))

    booked = states.select("order_id", F.to_date("landed_at").alias("landed_date"),
                           booking(F.to_date("order_purchased_at"), counts, amount).alias("now"))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("landed_date"))
    changes = (booked.withColumn("before", before)
               .where(~F.col("now").eqNullSafe(F.col("before")))
               .select("landed_date", F.explode(F.array("now", booking(
                   F.col("before.order_date"), -F.col("before.orders"), -F.col("before.brl")))).alias("change"))
               .where("change.orders != 0"))
    return (changes.groupBy("change.order_date", "landed_date").agg(
        F.sum("change.orders").alias("orders_change"), F.sum("change.brl").cast(MONEY).alias("revenue_change_brl"))
        .where("orders_change != 0 OR revenue_change_brl != 0")
        .withColumn("days_after", F.datediff("landed_date", "order_date").cast("long")))


def revenue_anomaly_drivers(fct: DataFrame, daily: DataFrame, items: DataFrame, products: DataFrame,
                            z: float = 3.0) -> DataFrame:
    """What each state, payment method and category sold on anomalous days, against its mean day.

    Item revenue is summed by day and product before the categories are
    looked up, so a best-selling product is a few rows by then.
    """
    sold = fct.where(F.col("order_date").isNotNull() & ~F.col("is_failed_transaction") & (F.col("total_items") > 0))
    by_order = sold.select("order_date", F.col("order_total_brl").alias("revenue"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in ("customer_state", "primary_payment_type")
    ])).alias("at")).select("order_date", "at.dimension", "at.value", "revenue")
    by_product = (items.join(sold.select("order_id", "order_date"), "order_id").groupBy("order_date", "product_id")
                  .agg(F.coalesce(F.sum("item_total"), F.lit(0)).alias("revenue")))
    by_category = by_product.join(products, "product_id", "left").select(
        "order_date", F.lit("category").alias("dimension"), F.col("product_category_name").alias("value"), "revenue")
    by_day = by_order.unionByName(by_category).groupBy("order_date", "dimension", "value").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"))

    odd_days = dq_revenue_anomalies(daily, z).select("order_date")
    calendar = daily.agg(F.count("order_date").cast("decimal(10,0)").alias("dates")).crossJoin(
        odd_days.agg(F.collect_set("order_date").alias("days")))  # one row
    values = (by_day.join(odd_days.withColumn("odd", F.lit(True)), "order_date", "left")
              .groupBy("dimension", "value").agg(
                  F.sum("revenue").alias("total"),
                  F.map_from_entries(F.collect_list(F.when(F.col("odd"), F.struct("order_date", "revenue")))).alias("on_day")))
    usual = F.round(F.col("total") / F.col("dates"), 2).cast(MONEY)
    return (values.crossJoin(F.broadcast(calendar))
            .select("dimension", "value", "on_day", usual.alias("usual_brl"), F.explode("days").alias("order_date"))
            .select("order_date", "dimension", "value",
                    F.coalesce(F.try_element_at("on_day", "order_date"), F.lit(0)).cast(MONEY).alias("revenue_brl"), "usual_brl")
            .withColumn("excess_brl", (F.col("revenue_brl") - F.col("usual_brl")).cast(MONEY)))


def dim_customers_history(enriched: DataFrame) -> DataFrame:
    """The periods in which a person's city, state and lifecycle segment stayed the same.

    Running totals and neighbouring orders with equal values are worked out
    within each month, and the months are joined end to end afterwards, so a
    person with very many orders is spread over tasks.
    """
    orders = enriched.where(F.col("customer_unique_id").isNotNull() & F.col("order_purchased_at").isNotNull()).select(
        "customer_unique_id", month_start("order_purchased_at").alias("month"), "order_purchased_at", "order_id",
        "customer_city", "customer_state", "order_total_usd")
    earlier = Window.partitionBy("customer_unique_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (orders.groupBy("customer_unique_id", "month").agg(F.count("*").alias("n"), F.sum("order_total_usd").alias("usd"))
              .select("customer_unique_id", "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                      F.coalesce(F.sum("usd").over(earlier), F.lit(0)).alias("usd_before")))
    in_month = Window.partitionBy("customer_unique_id", "month").orderBy("order_purchased_at", "order_id")
    so_far = in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segment = customer_segment(F.col("n_before") + F.row_number().over(in_month),
                               F.col("usd_before") + F.sum("order_total_usd").over(so_far))
    state = F.struct("customer_city", "customer_state", segment.alias("customer_segment"))
    stated = orders.join(months, ["customer_unique_id", "month"]).select(
        "customer_unique_id", "month", "order_purchased_at", "order_id", state.alias("state"))

    def number_runs(df: DataFrame, order: Window, number: str) -> DataFrame:
        """Count up at every row whose state differs from the one before."""
        changed = df.withColumn("new", (~F.col("state").eqNullSafe(F.lag("state").over(order))).cast("long"))
        return changed.withColumn(number, F.sum("new").over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("new")

    runs = number_runs(stated, in_month, "run").groupBy("customer_unique_id", "month", "run", "state").agg(
        F.min("order_purchased_at").alias("valid_from"), F.count("*").alias("orders"))
    by_run = Window.partitionBy("customer_unique_id").orderBy("month", "run")
    periods = number_runs(runs, by_run, "period_number").groupBy("customer_unique_id", "period_number", "state").agg(
        F.min("valid_from").alias("valid_from"), F.sum("orders").alias("orders"))
    by_period = Window.partitionBy("customer_unique_id").orderBy("period_number")
    return periods.select(
        "customer_unique_id", "period_number", "state.*", "valid_from", F.lead("valid_from").over(by_period).alias("valid_to"),
        F.lead("period_number").over(by_period).isNull().alias("is_current"), "orders")


USD_AMOUNTS = {"total_item_price_usd": "total_item_price_brl", "total_freight_usd": "total_freight_brl",
               "order_total_usd": "order_total_brl", "total_paid_usd": "total_paid_brl"}


def reprice_orders(fact: MonthPartitionedTable, old_rates: DataFrame, new_rates: DataFrame, report_path: str) -> DataFrame:
    """Bring the USD amounts of a stored order fact to revised daily rates; one row per order concerned.

    Only orders of days whose rate changed are read again, and those whose
    amounts differ are replaced, so repeating a revision changes nothing while
    each further one is applied. The report goes to a new folder, before the
    fact is changed, as it compares the fact with its former self.
    """
    rate = lambda rates, name: rates.select(F.col("rate_date").alias("order_date"), F.col("exchange_rate_to_usd").alias(name))
    revised = rate(old_rates, "old_rate").join(rate(new_rates, "new_rate"), "order_date").where(
        ~F.col("old_rate").eqNullSafe(F.col("new_rate")))
    concerned = fact.read().join(revised, "order_date")
    new = {usd: F.coalesce(convert_currency(brl, "new_rate"), F.lit(0)).cast(MONEY) for usd, brl in USD_AMOUNTS.items()}
    concerned.select(
        "order_id", "order_date", "old_rate", "new_rate",
        F.col("order_total_usd").alias("old_order_total_usd"), new["order_total_usd"].alias("new_order_total_usd"),
        F.col("total_paid_usd").alias("old_total_paid_usd"), new["total_paid_usd"].alias("new_total_paid_usd"),
    ).write.parquet(report_path)
    differs = reduce(or_, (~F.col(usd).eqNullSafe(amount) for usd, amount in new.items()))
    fact.upsert(concerned.where(differs).withColumns(new).select(*fact.columns), f"repricing-{uuid.uuid4().hex}")
    return fact.spark.read.parquet(report_path)


def busiest_landing_month(raw_orders: DataFrame) -> Column:
    """The month in which most order rows landed, the earlier of equals, as a scalar subquery."""
    months = raw_orders.groupBy(month_start("landed_at").alias("month")).count()
    return months.agg(F.min(F.struct(-F.col("count"), "month")).alias("best")).select("best.month").scalar()


def withdraw_landed_month(fact: MonthPartitionedTable, tables: RawTables, month: Column, report_path: str) -> DataFrame:
    """Take the order rows that landed in a month back out of the stored fact; one row per order that changes.

    An order falls back to its latest other version, or goes if it has none.
    Only orders with a row of that month are built again. The report is written
    to a new folder first, with the rows that the fact is then given.
    """
    faulty = month_start("landed_at").eqNullSafe(month)
    ids = tables.raw_orders.where(faulty).select("order_id").distinct()
    kept = only_orders(tables.replace(raw_orders=tables.raw_orders.where(~faulty)), ids)
    columns = [c for c in fact.columns if c != "order_id"]
    before = fact.read().join(ids, "order_id", "left_semi").select("order_id", F.struct(*columns).alias("old"))
    after = Models(kept).fct_orders.select("order_id", F.struct(*columns).alias("new"))
    changes = before.join(after, "order_id", "left").where(~F.col("old").eqNullSafe(F.col("new")))
    changes.write.parquet(report_path)
    changes = fact.spark.read.schema(changes.schema).parquet(report_path)
    restored = changes.where("new IS NOT NULL")
    fact.upsert(restored.select("order_id", "new.*").select(*fact.columns), f"withdrawal-{uuid.uuid4().hex}",
                gone=changes.where("new IS NULL"))
    revenue = lambda row: F.when(F.col(row).isNull() | F.col(f"{row}.is_failed_transaction"), 0).otherwise(
        F.coalesce(f"{row}.order_total_brl", F.lit(0)))
    return changes.select(
        "order_id", F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("outcome"),
        F.col("old.order_status").alias("old_status"), F.col("new.order_status").alias("new_status"),
        F.col("old.order_date").alias("old_order_date"), F.col("new.order_date").alias("new_order_date"),
        (revenue("new") - revenue("old")).cast(MONEY).alias("revenue_change_brl"))
