"""Incremental maintenance of the order fact.

fct_orders_as_of(T) is the order fact built from the raw order rows landed
at or before T (all other tables whole): the fact as a run at time T saw it.
The incremental rules below select a batch of fact rows and merge it into a
stored, month-partitioned fact with MonthPartitionedTable.upsert.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.config import BuildConfig
from ledgerlake.operators.incremental import MonthPartitionedTable, run_batches
from ledgerlake.plans.core import FCT_ORDERS_BODY_SQL
from ledgerlake.plans.enrich import INT_ORDERS_ENRICHED_BODY_SQL, order_item_rollup, order_payment_rollup
from ledgerlake.plans.models import Models
from ledgerlake.plans.staging import STAGING_CTES, STG_ORDERS_SQL, stg_orders
from ledgerlake.sources.files import COMPRESSION
from ledgerlake.sources.raw import RawTables


def landed_by(tables: RawTables, cut: dt.datetime | None) -> RawTables:
    """The raw tables as of a landing cut (orders landed at or before it)."""
    if cut is None:
        return tables
    return tables.replace(raw_orders=tables.raw_orders.where(F.col("landed_at") <= F.lit(cut)))


def fct_orders_as_of(tables: RawTables, cut: dt.datetime | None, config: BuildConfig | None = None) -> DataFrame:
    return Models(landed_by(tables, cut), config).fct_orders


def landing_window(raw_orders: DataFrame, days: int = 30) -> tuple[dt.datetime, dt.datetime]:
    """Default (T1, T2): T1 is `days` days before the newest purchase, T2 the newest landing.

    The window then holds the last month of new orders, their later status
    versions and the rows that landed late.
    """
    row = raw_orders.agg(F.max("order_purchase_timestamp").alias("p"),
                         F.max("landed_at").alias("l")).first()
    return row["p"] - dt.timedelta(days=days), row["l"]


def landing_cuts(raw_orders: DataFrame, steps: int = 4) -> list[dt.datetime]:
    """Evenly spaced landing cuts T1 < ... < Tk, the last at the newest landing."""
    row = raw_orders.agg(F.min("landed_at").alias("a"), F.max("landed_at").alias("b")).first()
    lo, hi = row["a"], row["b"]
    return [lo + (hi - lo) * i / steps for i in range(1, steps)] + [hi]


def high_water_mark(fact: DataFrame) -> DataFrame:
    """One row: the fact's latest purchase time (NULL for an empty fact)."""
    return fact.agg(F.max("order_purchased_at").alias("_mark"))


def newer_than_mark(source: DataFrame, target: DataFrame, lookback: dt.timedelta | None = None) -> DataFrame:
    """Rows of source purchased after the target's mark (minus an optional look-back).

    An empty target has no mark and selects every source row. The mark is a
    one-row aggregate joined to the source, so no value passes through the
    driver.
    """
    mark = F.col("_mark")
    if lookback:
        mark = mark - F.lit(lookback)
    j = source.crossJoin(F.broadcast(high_water_mark(target)))
    return j.where(F.col("_mark").isNull() | (F.col("order_purchased_at") > mark)).drop("_mark")


def landed_between(raw_orders: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """order_id of orders with a raw row landed in (t1, t2]."""
    w = raw_orders.where((F.col("landed_at") > F.lit(t1)) & (F.col("landed_at") <= F.lit(t2)))
    return w.select("order_id").distinct()


def only_orders(tables: RawTables, ids: DataFrame) -> RawTables:
    """The raw tables cut down to some orders, so that a batch is all that later steps enrich."""
    few = lambda df: df.join(ids, "order_id", "left_semi")
    return tables.replace(raw_orders=few(tables.raw_orders), raw_order_items=few(tables.raw_order_items),
                          raw_payments=few(tables.raw_payments))


def changed_batch(tables: RawTables, t1: dt.datetime, t2: dt.datetime, sides: Models | None = None) -> DataFrame:
    """Fact rows as of t2 for the orders that landed a row in (t1, t2].

    The version that such an order has at t2 landed in the window too, so no
    other order rows are read. With `sides`, see store_sides, the other tables are not either.
    """
    landed = F.col("landed_at")
    window = tables.raw_orders.where((landed > F.lit(t1)) & (landed <= F.lit(t2)) & F.col("order_id").isNotNull())
    if sides is None:
        return Models(only_orders(tables, window.select("order_id").distinct()).replace(raw_orders=window)).fct_orders
    return Models(tables.replace(raw_orders=window), sides.config, sides.rollups).preset(
        stg_customers=sides.stg_customers, fx_fill_calendar=sides.fx_fill_calendar).fct_orders


def store_sides(tables: RawTables, path: str) -> Models:
    """Models whose items and payments per order and whose customers are stored under path, a new folder.

    Several batches then join their orders to these instead of preparing the raw tables each time.
    """
    spark, base = tables.raw_orders.sparkSession, Models(tables)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", COMPRESSION).parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    rollups = (stored(order_item_rollup(base.stg_order_items), "items"),
               stored(order_payment_rollup(base.stg_payments), "payments"))
    return Models(tables, base.config, rollups).preset(stg_customers=stored(base.stg_customers, "customers"))


def newer_orders(tables: RawTables, target: DataFrame, cut: dt.datetime | None = None,
                 lookback: dt.timedelta | None = None) -> DataFrame:
    """Fact rows as of a cut for the orders purchased after the target's mark.

    They are chosen among the staged orders, so only they are enriched.
    """
    staged = stg_orders(landed_by(tables, cut).raw_orders).select("order_id", "order_purchased_at")
    return fct_orders_as_of(only_orders(tables, newer_than_mark(staged, target, lookback).select("order_id")), cut)


def merge(target: DataFrame, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Target rows whose key is not in the batch, plus the batch (the upsert law)."""
    return target.join(batch.select(key), key, "left_anti").unionByName(batch)


def missed_orders(tables: RawTables, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Orders that landed in (t1, t2] but that a strict high-water mark would skip."""
    before = fct_orders_as_of(tables, t1)
    ids = landed_between(tables.raw_orders, t1, t2)
    mark = high_water_mark(before)
    cand = fct_orders_as_of(only_orders(tables, ids), t2).crossJoin(F.broadcast(mark))
    skipped = cand.where(F.col("_mark").isNotNull() & (F.col("order_purchased_at").isNull()
                                                        | (F.col("order_purchased_at") <= F.col("_mark"))))
    known = before.select("order_id", F.lit(True).alias("_known"))
    out = skipped.join(known, "order_id", "left")
    reason = F.when(F.col("_known"), "changed").otherwise("late")
    return out.select("order_id", "order_purchased_at", reason.alias("reason"), "order_status")


class OrderFactStore:
    """The stored order fact, partitioned by purchase month."""

    def __init__(self, tables: RawTables, path: str):
        self.tables = tables
        like = Models(tables).fct_orders
        self.table = MonthPartitionedTable(tables.raw_orders.sparkSession, path, like)

    def read(self) -> DataFrame:
        return self.table.read()

    def build_full(self, cut: dt.datetime | None = None) -> None:
        self.table.overwrite(fct_orders_as_of(self.tables, cut))

    def refresh(self, batch_id: str, lookback: dt.timedelta | None = None) -> list[str]:
        """The high-water-mark run: whole-input fact rows newer than the stored mark."""
        if not self.table.exists():
            self.build_full()
            return ["full"]
        return self.table.upsert(newer_orders(self.tables, self.read(), None, lookback), batch_id)

    def upsert_window(self, t1: dt.datetime, t2: dt.datetime, batch_id: str) -> list[str]:
        return self.table.upsert(changed_batch(self.tables, t1, t2), batch_id)

    def lookback_upsert(self, t1: dt.datetime, t2: dt.datetime, lookback: dt.timedelta,
                        batch_id: str) -> list[str]:
        return self.table.upsert(newer_orders(self.tables, self.read(), t2, lookback), batch_id)

    def replay(self, cuts: Sequence[dt.datetime], stop_at: int | None = None) -> int:
        """Upsert (T(i-1), Ti] for each cut from an empty fact; restart after a stop.

        stop_at is the 1-based batch at which the first attempt ends: its files
        are written, but do not count yet. The restart goes on from there.
        Returns the number of attempts.
        """
        prev = [dt.datetime.min] + list(cuts[:-1])
        work = f"{self.table.path}/work/{uuid.uuid4().hex}"
        try:
            sides = store_sides(self.tables, work)
            batches = [(f"window-{i + 1}", (lambda a=a, b=b: changed_batch(self.tables, a, b, sides)))
                       for i, (a, b) in enumerate(zip(prev, cuts))]
            if stop_at:
                run_batches(self.table, batches[:stop_at - 1])
                self.table.prepare(batches[stop_at - 1][1]())
            run_batches(self.table, batches)
        finally:
            self.table.fs.delete(work)
        return 2 if stop_at else 1

    def backfill_by_month(self, source_path: str) -> list[str]:
        """From empty, merge the fact one purchase month at a time, oldest first, then NULL.

        The whole-input fact is built once and written to source_path,
        partitioned by month, so each month's batch is a pruned read of one
        partition rather than a rebuild.
        """
        built = Models(self.tables).fct_orders
        built.write.mode("overwrite").option("compression", COMPRESSION).partitionBy("order_month").parquet(source_path)
        fact = self.table.spark.read.schema(built.schema).parquet(source_path).select(*built.columns)
        months = [r[0] for r in fact.select("order_month").distinct().collect()]
        ordered = sorted([m for m in months if m is not None]) + ([None] if None in months else [])
        batches = []
        for m in ordered:
            cond = F.col("order_month").isNull() if m is None else (F.col("order_month") == F.lit(m))
            name = "month-null" if m is None else f"month-{m.isoformat()}"
            batches.append((name, (lambda c=cond: fact.where(c))))
        return run_batches(self.table, batches)


# SQL statements of the incremental results (DuckDB, over the raw tables). The
# default window is T1 = newest purchase - 30 days, T2 = newest landing, as
# landing_window computes; fct_orders as of a cut is the fact SQL over the
# orders staged from the rows landed by then.

def _staged_orders_landed_by(cut_sql: str) -> str:
    return STG_ORDERS_SQL.replace("FROM raw_orders)", f"FROM raw_orders WHERE landed_at <= {cut_sql})")


def _fact_from(orders_cte: str) -> str:
    enriched = INT_ORDERS_ENRICHED_BODY_SQL.replace("FROM stg_orders o", f"FROM {orders_cte} o")
    return FCT_ORDERS_BODY_SQL.replace("FROM int_orders_enriched", f"FROM ({enriched}) e")


_WINDOW_CTES = f"""{STAGING_CTES},
params AS (SELECT max(order_purchase_timestamp) - INTERVAL 30 DAY AS t1, max(landed_at) AS t2
           FROM raw_orders),
stg_t1 AS ({_staged_orders_landed_by('(SELECT t1 FROM params)')}),
stg_t2 AS ({_staged_orders_landed_by('(SELECT t2 FROM params)')}),
fct_t1 AS ({_fact_from('stg_t1')}),
fct_t2 AS ({_fact_from('stg_t2')}),
mark AS (SELECT max(order_purchased_at) AS m FROM fct_t1),
landed_ids AS (SELECT DISTINCT order_id FROM raw_orders, params
               WHERE landed_at > params.t1 AND landed_at <= params.t2)
"""

FCT_ORDERS_NEWER_THAN_TARGET_SQL = f"""WITH {_WINDOW_CTES}
SELECT f.* FROM fct_t2 f, mark
WHERE mark.m IS NULL OR f.order_purchased_at > mark.m
"""

FCT_ORDERS_UPSERT_SQL = f"""WITH {_WINDOW_CTES},
batch AS (SELECT * FROM fct_t2 WHERE order_id IN (SELECT order_id FROM landed_ids))
SELECT * FROM fct_t1 WHERE order_id NOT IN (SELECT order_id FROM batch)
UNION ALL SELECT * FROM batch
"""

FCT_ORDERS_LOOKBACK_UPSERT_SQL = f"""WITH {_WINDOW_CTES},
batch AS (SELECT f.* FROM fct_t2 f, mark
          WHERE mark.m IS NULL OR f.order_purchased_at > mark.m - INTERVAL 3 DAY)
SELECT * FROM fct_t1 WHERE order_id NOT IN (SELECT order_id FROM batch)
UNION ALL SELECT * FROM batch
"""

FCT_ORDERS_INCREMENTAL_REFRESH_SQL = f"""WITH {_WINDOW_CTES},
fct_all AS ({_fact_from('stg_orders')}),
batch AS (SELECT f.* FROM fct_all f, mark WHERE mark.m IS NULL OR f.order_purchased_at > mark.m)
SELECT * FROM fct_t1 WHERE order_id NOT IN (SELECT order_id FROM batch)
UNION ALL SELECT * FROM batch
"""

INCREMENTAL_MISSED_ORDERS_SQL = f"""WITH {_WINDOW_CTES}
SELECT f.order_id, f.order_purchased_at,
       CASE WHEN f.order_id IN (SELECT order_id FROM fct_t1) THEN 'changed' ELSE 'late' END AS reason,
       f.order_status
FROM fct_t2 f, mark
WHERE f.order_id IN (SELECT order_id FROM landed_ids) AND mark.m IS NOT NULL
  AND (f.order_purchased_at IS NULL OR f.order_purchased_at <= mark.m)
"""
