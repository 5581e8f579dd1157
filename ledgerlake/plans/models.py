"""The model graph of one build.

Models wires the staging, intermediate and mart functions together over one
set of raw tables and one BuildConfig. Each model is built once per Models
object and reused, so every mart that reads the enriched orders shares the
same logical plan. persist_shared() materialises the two intermediates that
several marts read, for a full build.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import BuildConfig
from ledgerlake.plans import core, enrich, finance, staging
from ledgerlake.sources.files import COMPRESSION, HadoopFiles
from ledgerlake.sources.raw import RawTables


def default_as_of(raw_orders: DataFrame) -> dt.datetime:
    """Start of the day after the newest purchase: the build as of data close.

    Falls back to the current time, truncated to the second, when there is no
    purchase time at all.
    """
    row = raw_orders.agg(F.max("order_purchase_timestamp").alias("m")).first()
    newest = row["m"] if row else None
    if newest is None:
        return dt.datetime.now().replace(microsecond=0)
    return dt.datetime.combine(newest.date(), dt.time()) + dt.timedelta(days=1)


def default_as_of_column(raw_orders: DataFrame) -> Column:
    """The same default as a scalar subquery, so no value passes through the driver."""
    newest = raw_orders.agg(F.max("order_purchase_timestamp").alias("m")).scalar()
    return F.coalesce(F.date_add(F.to_date(newest), 1).cast("timestamp_ntz"), F.localtimestamp())


class Models:
    """Lazily built staging views, intermediates and marts of one build."""

    def __init__(self, tables: RawTables, config: BuildConfig | None = None,
                 rollups: tuple[DataFrame, DataFrame] | None = None):
        self.tables = tables
        self.config = config or BuildConfig()
        self.rollups = rollups
        self._persisted: list[DataFrame] = []
        self._stored = False  # whether the enriched orders are materialised

    @property
    def spark(self) -> SparkSession:
        return self.tables.raw_orders.sparkSession

    @cached_property
    def as_of(self) -> dt.datetime:
        """as_of as a Python value (runs a small job when it is not configured)."""
        return self.config.as_of or default_as_of(self.tables.raw_orders)

    @cached_property
    def as_of_col(self) -> Column:
        """as_of as a column: the configured value, else the lazy data-close default."""
        if self.config.as_of is not None:
            return F.lit(self.config.as_of)
        return default_as_of_column(self.tables.raw_orders)

    # staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.tables.raw_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.tables.raw_customers)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.tables.raw_payments)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.tables.raw_order_items)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.tables.raw_products)

    @cached_property
    def stg_brl_usd_exchange_rate(self) -> DataFrame:
        return staging.stg_brl_usd_exchange_rate(self.tables.raw_brl_usd_exchange_rate,
                                                 self.config.currency)

    @cached_property
    def fx_fill_calendar(self) -> DataFrame:
        return staging.fx_fill_calendar(self.stg_brl_usd_exchange_rate)

    # intermediates
    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        item_r, pay_r = self.rollups or (None, None)
        return enrich.int_orders_enriched(self.stg_orders, self.stg_customers,
                                          self.stg_order_items, self.stg_payments,
                                          self.fx_fill_calendar, item_r, pay_r)

    @cached_property
    def history_with_parts(self) -> DataFrame:
        # once the enriched orders are stored, their persons are read from there
        orders = self.int_orders_enriched if self._stored else self.stg_orders
        return enrich.int_customer_payment_history(self.int_orders_enriched, self.stg_payments,
                                                   orders, self.stg_customers, keep_parts=True)

    @cached_property
    def int_customer_payment_history(self) -> DataFrame:
        return self.history_with_parts.select(*enrich.HISTORY_COLUMNS)

    # marts
    @cached_property
    def fct_orders(self) -> DataFrame:
        return core.fct_orders(self.int_orders_enriched)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        """Daily revenue in no particular order, for checks and joins."""
        return core.fct_daily_revenue(self.fct_orders, sort=False)

    @cached_property
    def fct_daily_revenue(self) -> DataFrame:
        return core.fct_daily_revenue(self.fct_orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return core.dim_customers(self.stg_customers, self.int_orders_enriched, self.as_of_col)

    @cached_property
    def dim_products(self) -> DataFrame:
        return core.dim_products(self.stg_products, self.stg_order_items)

    @cached_property
    def fct_payment_operations(self) -> DataFrame:
        return finance.fct_payment_operations(self.int_orders_enriched,
                                              self.config.approval_sla_days)

    @cached_property
    def clv_percentile_cuts(self) -> DataFrame:
        return finance.clv_percentile_cuts(self.int_customer_payment_history)

    @cached_property
    def fct_customer_kpis(self) -> DataFrame:
        return finance.fct_customer_kpis(self.history_with_parts, self.clv_percentile_cuts)

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)

    SHARED = ("int_orders_enriched", "history_with_parts")

    def preset(self, **frames: DataFrame) -> "Models":
        """Use the given DataFrames for the named models (e.g. prepared static sides)."""
        for name, df in frames.items():
            self.__dict__[name] = df
        return self

    def persist_shared(self, work_dir: str | None = None) -> "Models":
        """Materialise the enriched orders and the person history once per build.

        Both are read by several marts. With work_dir they are written there as
        Parquet and read back: the lineage is cut and an executor lost later in
        the build costs a re-read, not a recomputation of the order joins. That
        folder must be shared by the cluster (see ledgerlake.session); they lie in
        a new folder there, which release() removes. Without work_dir they are cached (memory, then disk).
        """
        work_dir = self._work_dir = f"{work_dir}/{uuid.uuid4().hex}" if work_dir else None
        for name in self.SHARED:
            df = getattr(self, name)
            if work_dir:
                path = f"{work_dir}/{name}"
                df.write.option("compression", COMPRESSION).parquet(path)
                df = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
            else:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
                self._persisted.append(df)
            self.__dict__[name] = df
            self._stored = True
        # the enriched orders hold every current order once, so later checks need not pick its version again
        self.__dict__["stg_orders"] = self.int_orders_enriched.select(*self.stg_orders.columns)
        self.__dict__.pop("int_customer_payment_history", None)
        return self

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
        work_dir = getattr(self, "_work_dir", None)
        if work_dir:
            HadoopFiles(self.spark, work_dir).delete(work_dir)
            self._work_dir = None


MART_NAMES = ("fct_orders", "fct_daily_revenue", "dim_customers", "dim_products",
              "fct_payment_operations", "fct_customer_kpis")
