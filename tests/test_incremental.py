"""Upsert laws of the month-partitioned order fact, on rows the test builds."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from ledgerlake.plans.incremental import OrderFactStore, fct_orders_as_of
from ledgerlake.plans.models import Models
from ledgerlake.session import shared_root
from ledgerlake.sources.raw import load_tables
from tests.conftest import sf_dir

SCHEMA = "order_id string, order_month date, v int"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replay_and_backfill_equal_full_build(spark):
    tables = load_tables(spark, sf_dir("sf0.001"))
    full = Models(tables).fct_orders
    root = f"{shared_root(spark)}/tests/fact-{uuid.uuid4().hex[:8]}"
    store = OrderFactStore(tables, f"{root}/replay")
    row = tables.raw_orders.agg(F.min("landed_at"), F.max("landed_at")).first()
    cuts = [row[0] + (row[1] - row[0]) * i / 3 for i in (1, 2)] + [row[1]]
    assert store.replay(cuts, stop_at=2) == 2
    got = store.read()
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    back = OrderFactStore(tables, f"{root}/backfill")
    back.backfill_by_month(f"{root}/source")
    got = back.read()
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_fact_as_of_cut_excludes_later_landings(spark):
    tables = load_tables(spark, sf_dir("sf0.001"))
    first = tables.raw_orders.agg(F.min("landed_at")).first()[0]
    assert fct_orders_as_of(tables, first - dt.timedelta(seconds=1)).count() == 0


def test_batches_join_stored_items_and_payments(spark, scratch):
    from ledgerlake.plans.incremental import changed_batch, landing_cuts, store_sides
    tables = load_tables(spark, sf_dir("sf0.001"))
    t1, t2 = landing_cuts(tables.raw_orders, 2)
    batch = changed_batch(tables, t1, t2, store_sides(tables, f"{scratch}/sides"))
    assert not any(name in file for file in batch.inputFiles() for name in ("raw_order_items", "raw_payments", "raw_customers"))
    want = changed_batch(tables, t1, t2)
    assert 0 < batch.count() == want.count() and batch.exceptAll(want).count() == 0
