"""Streaming jobs restart from their checkpoint and end where the batch marts are."""

import re
import uuid

from pyspark.sql import functions as F

from ledgerlake.plans.models import Models
from ledgerlake.session import shared_root
from ledgerlake.sources.raw import load_tables
from ledgerlake.streaming import orders as streams
from tests.conftest import sf_dir


def _text(row):
    return tuple(str(x) for x in row)


def _land(raw, folder, cut=None, after=False):
    part = raw if cut is None else raw.where((F.col("landed_at") > cut) if after else (F.col("landed_at") <= cut))
    part.coalesce(1).write.mode("append").parquet(folder)


def test_fact_stream_restarts_without_loss_or_repeat(spark):
    tables = load_tables(spark, sf_dir("sf0.001"))
    root = f"{shared_root(spark)}/tests/stream-{uuid.uuid4().hex[:8]}"
    raw = tables.raw_orders
    lo, hi = raw.agg(F.min("landed_at"), F.max("landed_at")).first()
    cut = lo + (hi - lo) / 2
    _land(raw, f"{root}/landing", cut)
    versions = streams.order_versions_stream(spark, f"{root}/landing", max_files_per_trigger=1)
    streams.run_order_fact_stream(versions, tables, f"{root}/fact", f"{root}/ckpt", daily_path=f"{root}/daily")
    # the job stops here; more versions land (including late ones), then it restarts
    _land(raw, f"{root}/landing", cut, after=True)
    versions = streams.order_versions_stream(spark, f"{root}/landing", max_files_per_trigger=1)
    streams.run_order_fact_stream(versions, tables, f"{root}/fact", f"{root}/ckpt", daily_path=f"{root}/daily")
    models = Models(tables)
    full = models.fct_orders
    got = streams.order_fact_table(spark, f"{root}/fact", tables).read()
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    daily = streams.read_daily_revenue(spark, f"{root}/daily", tables)
    want = models.fct_daily_revenue
    assert daily.exceptAll(want).count() == 0 and want.exceptAll(daily).count() == 0


def test_status_changes_match_ordered_versions(spark):
    tables = load_tables(spark, sf_dir("sf0.001"))
    root = f"{shared_root(spark)}/tests/changes-{uuid.uuid4().hex[:8]}"
    _land(tables.raw_orders, f"{root}/landing")
    versions = streams.order_versions_stream(spark, f"{root}/landing")
    streams.run_status_change_stream(versions, f"{root}/out", f"{root}/ckpt")
    got = streams.read_status_changes(spark, f"{root}/out")
    rows = {}
    for r in tables.raw_orders.select("order_id", "landed_at", F.upper(F.trim("order_status"))).distinct().collect():
        rows.setdefault(r[0], []).append((r[1], r[2]))
    want = []
    for oid, vs in rows.items():
        prev = None
        for i, (landed, status) in enumerate(sorted(vs, key=lambda v: (v[0], v[1] or ""))):
            if i == 0 or status != prev:
                want.append((oid, prev, status, landed))
            prev = status
    assert sorted((tuple(r) for r in got.collect()), key=_text) == sorted(want, key=_text)


def test_a_batch_joins_the_other_tables_without_sorting_them_again(spark, capsys):
    base = Models(load_tables(spark, sf_dir("sf0.001")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    items, payments, customers, _ = sides = streams.persisted_sides(base)
    try:
        batch = Models(base.tables, base.config, (items, payments)).preset(stg_customers=customers)
        batch.int_orders_enriched.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for df in sides:
            df.unpersist()
    above, parents = [], []
    plan = capsys.readouterr().out.split("\n\n\n")[0]
    for depth, step in re.findall(r"^([ :+*-]*)(\w+).*\(\d+\)$", plan, re.M):
        parents = [p for p in parents if p[0] < len(depth)]
        if step == "InMemoryTableScan":
            above.append(parents[-1][1])
        if step not in ("Filter", "Project"):
            parents.append((len(depth), step))
    assert above == ["SortMergeJoin"] * 3 + ["Exchange"]  # only the calendar, which is small, is dealt out again
