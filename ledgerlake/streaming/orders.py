"""Structured Streaming jobs over order versions landing as files.

The order versions are read with the file stream source. Each job keeps its
progress in a checkpoint folder, so a restarted job neither skips nor
repeats input, and its writes per micro-batch are idempotent (commit
markers keyed by the batch id), so a replayed batch changes nothing.

- run_order_fact_stream upserts the orders of each micro-batch into the
  month-partitioned order fact. The fact remembers which version of an
  order it holds, so a row that arrives out of order is told apart without any
  state that grows with the number of orders. With daily_path it
  also recomputes the daily revenue of the months those orders left or
  entered, so an order that fails or moves day leaves its old day.
- run_status_change_stream keeps one row per status transition, with the
  statuses of every order in the state store.
- run_freshness_stream maintains the newest purchase time and its verdict.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import month_start, normalize_label
from ledgerlake.operators.incremental import NULL_PARTITION, WAS, MonthPartitionedTable, is_in
from ledgerlake.plans import core, enrich
from ledgerlake.plans.incremental import only_orders
from ledgerlake.plans.models import Models
from ledgerlake.plans.quality import source_freshness
from ledgerlake.plans.staging import ORDER_VERSION_COLUMNS, clean_orders, latest_order_versions
from ledgerlake.sources.raw import RawTables
from ledgerlake.sources.schemas import RAW_ORDERS

def order_versions_stream(spark: SparkSession, landing_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order versions as a stream of the Parquet files landing in landing_dir."""
    reader = spark.readStream.schema(RAW_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query of a checkpoint folder when it first started."""
    return json.loads("".join(r[0] for r in spark.read.text(f"{checkpoint}/metadata").collect()))["id"]


def _daily_with_month(fact: DataFrame) -> DataFrame:
    daily = core.fct_daily_revenue(fact, sort=False)
    return daily.withColumn("order_month", month_start("order_date"))


def _sorted_by(df: DataFrame, key: str) -> DataFrame:
    """Rows dealt out by a key as shuffles do it, and sorted by it."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key).sortWithinPartitions(key)


def persisted_sides(base: Models) -> list[DataFrame]:
    """Items and payments per order, customers and the rate calendar, kept for many joins.

    They lie dealt out and sorted by the key that they are joined on, so a
    micro-batch shuffles and sorts only its own orders to meet them. Spark
    relies on that order once they are filled, hence the counts.
    """
    sides = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (
        _sorted_by(enrich.order_item_rollup(base.stg_order_items), "order_id"),
        _sorted_by(enrich.order_payment_rollup(base.stg_payments), "order_id"),
        _sorted_by(base.stg_customers, "customer_id"), base.fx_fill_calendar)]
    for df in sides:
        df.count()
    return sides


def order_fact_table(spark: SparkSession, path: str, tables: RawTables) -> MonthPartitionedTable:
    """The stored order fact of a stream; it remembers the version of each order.

    A micro-batch has orders of every part that an index could have, so there is none, except where a
    fact was stored with one.
    """
    version = F.struct("landed_at", *ORDER_VERSION_COLUMNS).alias("version")
    like = Models(tables).fct_orders.join(tables.raw_orders.select("order_id", version), "order_id")
    table = MonthPartitionedTable(spark, path, like, remembered=["version"], buckets=0)
    return table if table.current().index is None else MonthPartitionedTable(spark, path, like, remembered=["version"])


def daily_revenue_table(spark: SparkSession, path: str, tables: RawTables) -> MonthPartitionedTable:
    """The stored daily revenue of a stream, partitioned by month."""
    return MonthPartitionedTable(spark, path, _daily_with_month(Models(tables).fct_orders), key="order_date")


def run_order_fact_stream(versions: DataFrame, tables: RawTables | Callable[[], RawTables], fact_path: str,
                          checkpoint: str, daily_path: str | None = None,
                          available_now: bool = True) -> None:
    """Keep the order fact (and optionally daily revenue) current from the stream.

    Items, payments and customers are prepared once, and each micro-batch joins
    its own orders to them. Where these tables grow while the stream runs, pass
    a function that loads them: it is called for every micro-batch, of which
    only the orders concerned are read.
    """
    spark = versions.sparkSession
    first = tables() if callable(tables) else tables
    base = Models(first)
    static = [] if callable(tables) else persisted_sides(base)
    fact_table = order_fact_table(spark, fact_path, first)
    daily_table = daily_revenue_table(spark, daily_path, first) if daily_path else None

    def fact_rows(orders: DataFrame) -> DataFrame:
        if callable(tables):
            return Models(only_orders(tables(), orders.select("order_id")).replace(raw_orders=orders)).fct_orders
        items, payments, customers, calendar = static
        return Models(first, base.config, (items, payments)).preset(
            stg_orders=clean_orders(orders), stg_customers=customers, fx_fill_calendar=calendar).fct_orders

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{checkpoint_id(spark, checkpoint)}-{batch_id}"
        made = fact_table.committed(name)  # stopped after the fact was written, before the stream knew
        if made:
            touched = made.touched
        else:
            latest = latest_order_versions(batch).withColumn("version", F.struct("landed_at", *ORDER_VERSION_COLUMNS))
            newer = fact_table.newer(latest, "version").persist()
            touched = fact_table.upsert(fact_rows(newer.select(*RAW_ORDERS.fieldNames())).join(
                newer.select("order_id", "version", WAS), "order_id"), name)
            newer.unpersist()
        if daily_table is not None and touched:
            months = [p.split("=", 1)[1] for p in touched]
            values = [None if m == NULL_PARTITION else dt.date.fromisoformat(m) for m in months]
            daily_table.replace_partitions(
                _daily_with_month(fact_table.read().where(is_in(F.col("order_month"), values))), touched, name)

    query = versions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert_batch)
    query = query.trigger(availableNow=True) if available_now else query
    try:
        query.start().awaitTermination()
    finally:
        for df in static:
            df.unpersist()


def read_daily_revenue(spark: SparkSession, daily_path: str, tables: RawTables) -> DataFrame:
    """The streamed daily revenue without its partition column, sorted by day."""
    return daily_revenue_table(spark, daily_path, tables).read().select(*core.DAILY_REVENUE_COLUMNS).orderBy(
        F.asc_nulls_last("order_date"))


CHANGES_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("previous_status", T.StringType()),
    T.StructField("new_status", T.StringType()), T.StructField("changed_at", T.TimestampNTZType())])

def status_changes(versions: DataFrame) -> DataFrame:
    """One row per status transition from (order_id, versions), versions being all (landed_at, status) of an order."""
    ordered = versions.select("order_id", F.array_sort("versions").alias("now"))
    ordered = ordered.select("order_id", "now", F.concat(F.array(F.lit(None)), "now").alias("before"))
    pairs = ordered.select("order_id", F.posexplode(F.arrays_zip("now", "before")).alias("at", "pair"))
    changed = (F.col("at") == 0) | ~F.col("pair.before.status").eqNullSafe(F.col("pair.now.status"))
    return pairs.where(F.col("pair.now").isNotNull() & changed).select(
        "order_id", F.col("pair.before.status").alias("previous_status"), F.col("pair.now.status").alias("new_status"),
        F.col("pair.now.landed_at").alias("changed_at"))


def run_status_change_stream(versions: DataFrame, out_path: str, checkpoint: str,
                             available_now: bool = True) -> None:
    """Keep the status transitions of every order current under out_path.

    Spark's state store holds the distinct statuses of each order with their
    landing times, so a version that arrives late is put in its place. Each
    micro-batch writes the full transitions of its orders into a folder of its
    own, replacing it if the batch is repeated; read_status_changes takes the
    newest batch of each order.
    """
    seen = versions.groupBy("order_id").agg(F.collect_set(F.struct(
        "landed_at", normalize_label("order_status").alias("status"))).alias("versions"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        status_changes(batch).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    query = (seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write_changes))
    query = query.trigger(availableNow=True) if available_now else query
    query.start().awaitTermination()


def read_status_changes(spark: SparkSession, out_path: str) -> DataFrame:
    """The transitions written last for every order."""
    rows = spark.read.schema(T.StructType([*CHANGES_SCHEMA.fields, T.StructField("batch", T.LongType())])).parquet(out_path)
    last = rows.groupBy("order_id").agg(F.max("batch").alias("batch"))
    return rows.join(last, ["order_id", "batch"], "left_semi").select(*CHANGES_SCHEMA.fieldNames())


def run_freshness_stream(versions: DataFrame, as_of: dt.datetime, out_path: str, checkpoint: str,
                         warn_hours: float = 24.0, error_hours: float = 48.0,
                         available_now: bool = True) -> None:
    """Maintain the newest purchase time seen and its freshness verdict at out_path."""
    newest = versions.agg(F.max("order_purchase_timestamp").alias("order_purchase_timestamp"))

    def write_verdict(batch: DataFrame, batch_id: int) -> None:
        source_freshness(batch, as_of, warn_hours, error_hours) \
            .write.mode("overwrite").parquet(out_path)

    query = (newest.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint).foreachBatch(write_verdict))
    query = query.trigger(availableNow=True) if available_now else query
    query.start().awaitTermination()
