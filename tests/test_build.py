"""Full build, CSV round trip, publication gate and FX payload parsing."""

import os
import uuid

import duckdb
import pytest

from ledgerlake import jobs
from ledgerlake.plans.models import MART_NAMES
from ledgerlake.session import shared_root
from tests.conftest import sf_dir


def test_full_build_counts_match_marts(spark):
    out = f"{shared_root(spark)}/tests/build-{uuid.uuid4().hex[:8]}"
    counts = {r[0]: r[1] for r in jobs.full_build(spark, sf_dir("sf0.001"), out_dir=out).collect()}
    assert set(counts) == set(MART_NAMES)
    for name in MART_NAMES:
        assert counts[name] == getattr(jobs, name)(spark, sf_dir("sf0.001")).count()


def test_export_round_trips(spark):
    out = f"{shared_root(spark)}/tests/csv-{uuid.uuid4().hex[:8]}"
    counts = {r[0]: r[1] for r in jobs.export_marts_csv(spark, sf_dir("sf0.001"), out_dir=out).collect()}
    assert counts["fct_daily_revenue"] == jobs.fct_daily_revenue(spark, sf_dir("sf0.001")).count()


def test_an_export_computes_its_marts_once(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrame

    from ledgerlake.plans import build
    monkeypatch.setattr(type(spark.range(1)), "exceptAll", None)  # only for exports that do not read back alike
    counts = jobs.export_marts_csv(spark, sf_dir("sf0.001"), out_dir=scratch)
    assert isinstance(counts, DataFrame) and counts.count() == 4
    monkeypatch.undo()
    monkeypatch.setattr(build, "read_csv_export", lambda spark, path, schema: spark.createDataFrame([], schema))
    with pytest.raises(AssertionError, match="does not round-trip"):
        jobs.export_marts_csv(spark, sf_dir("sf0.001"), out_dir=f"{scratch}/lost")


def test_differing_rows_are_counted_with_repeats(spark, monkeypatch):
    from ledgerlake.operators.digest import differing_rows
    rows = [("a", None, 1.5), (None, "a", 1.5), ("b", "b", None), ("b", "b", None)]
    table = lambda r: spark.createDataFrame(r, "x string, y string, z double")
    assert differing_rows(table(rows), table(rows[:3])) == 1
    assert differing_rows(table(rows), table([("a", None, 1.5)] * 2 + rows[2:])) == 2
    monkeypatch.setattr(type(spark.range(1)), "exceptAll", None)  # equal tables are told by their digests
    assert differing_rows(table(rows), table(rows[::-1]).repartition(3)) == 0


def test_gate_blocks_and_keeps_previous_publication(spark):
    out = f"{shared_root(spark)}/tests/publish-{uuid.uuid4().hex[:8]}"
    report = {r[0]: r for r in jobs.gated_publish(spark, sf_dir("sf0.001"), publish_dir=out).collect()}
    blocking = sum(1 for r in report.values() if r[1] == "block" and r[3] == "fail")
    assert report["publish"][2] == blocking
    assert report["publish"][3] == ("pass" if blocking == 0 else "fail")


def test_rebuild_is_reproducible(spark):
    out = f"{shared_root(spark)}/tests/rebuild-{uuid.uuid4().hex[:8]}"
    diffs = jobs.as_of_rebuild_reproducible(spark, sf_dir("sf0.001"), out_dir=out).collect()
    assert len(diffs) == 6 and all(r[1] == 0 for r in diffs)


def test_fx_flatten_matches_duckdb_json(spark):
    folder = sf_dir("sf0.01")
    got = sorted((r[0], r[3], r[4], r[5]) for r in jobs.fx_flatten_quotes(spark, folder).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW p AS SELECT * FROM read_parquet('{folder}/fx_payloads.parquet')")
    want = sorted(con.execute("""
        WITH ok AS (SELECT * FROM p WHERE json_valid(body) AND json_type(body, '$.rates') = 'OBJECT'),
        d AS (SELECT payload_id, body, unnest(json_keys(body, '$.rates')) AS k FROM ok),
        c AS (SELECT payload_id, body, k, unnest(json_keys(body -> 'rates' -> k)) AS cur FROM d)
        SELECT payload_id, cur, CAST(k AS DATE), CAST(body -> 'rates' -> k ->> cur AS DECIMAL(12,6))
        FROM c""").fetchall())
    assert got == want
    dense = jobs.fx_rates_ingest(spark, folder, out_dir=f"{shared_root(spark)}/tests/fx-{uuid.uuid4().hex[:8]}")
    days = dense.count()
    span = dense.selectExpr("datediff(max(rate_date), min(rate_date)) + 1").first()[0]
    assert days == span


def test_gate_publishes_clean_data_and_keeps_it_on_failure(spark):
    import datetime as dt
    from decimal import Decimal as D

    from ledgerlake.plans import build
    from ledgerlake.plans.build import gated_publish, published_version
    from ledgerlake.plans.models import Models
    from ledgerlake.sources import schemas
    from ledgerlake.sources.raw import RawTables

    def stop(*_):
        raise OSError("made-up failure while exporting")

    T = dt.datetime
    mk = spark.createDataFrame
    # made-up rows that pass every blocking check
    orders = [("o1", "c1", "delivered", T(2020, 1, 2, 10), T(2020, 1, 2, 11), None, T(2020, 1, 5),
               T(2020, 1, 9), T(2020, 1, 6)),
              ("o2", "c2", "shipped", T(2020, 1, 3, 10), T(2020, 1, 3, 12), None, None,
               T(2020, 1, 9), T(2020, 1, 6))]
    tables = RawTables(
        raw_orders=mk(orders, schemas.RAW_ORDERS),
        raw_customers=mk([("c1", "u1", "a", "sp", "01000"), ("c2", "u2", "b", "rj", "02000")],
                         schemas.RAW_CUSTOMERS),
        raw_order_items=mk([("o1", 1, "p1", "s", T(2020, 1, 3), D("10.00"), D("1.00")),
                            ("o2", 1, "p1", "s", T(2020, 1, 4), D("20.00"), D("2.00"))],
                           schemas.RAW_ORDER_ITEMS),
        raw_payments=mk([("o1", 1, "boleto", 1, D("11.00")), ("o2", 1, "credit_card", 2, D("22.00"))],
                        schemas.RAW_PAYMENTS),
        raw_products=mk([("p1", "cama", 1, 1, 1, 1)], schemas.RAW_PRODUCTS),
        raw_brl_usd_exchange_rate=mk([(dt.date(2020, 1, 1), "BRL", D("0.25")),
                                      (dt.date(2020, 1, 3), "BRL", D("0.24"))],
                                     schemas.RAW_BRL_USD_EXCHANGE_RATE))
    out = f"{shared_root(spark)}/tests/gate-{uuid.uuid4().hex[:8]}"
    report = {r[0]: r for r in gated_publish(Models(tables), out, "ok").collect()}
    assert report["publish"][3] == "pass", report
    published = published_version(spark, out)
    assert spark.read.parquet(f"{published}/marts/fct_orders").count() == 2
    assert spark.read.option("header", True).csv(f"{published}/csv/dim_customers").count() == 2
    # a later run with a delivered order lacking items must not touch the publication
    bad = tables.replace(raw_orders=tables.raw_orders.unionByName(mk(
        [("o3", "c1", "delivered", T(2020, 1, 4), T(2020, 1, 4), None, T(2020, 1, 6),
          T(2020, 1, 9), T(2020, 1, 7))], schemas.RAW_ORDERS)))
    report = {r[0]: r for r in gated_publish(Models(bad), out, "bad").collect()}
    assert report["publish"][3] == "fail"
    assert published_version(spark, out) == published
    assert spark.read.parquet(f"{published}/marts/fct_orders").count() == 2
    assert os.listdir(f"{out}/versions") == ["ok"]  # nothing is left of the version that failed
    # a run that stops while it publishes leaves the former version current
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(build, "export_csv", stop)
        build.gated_publish(Models(tables), out, "stopped")
    assert published_version(spark, out) == published
    build.gated_publish(Models(tables), out, "again")
    assert published_version(spark, out) == f"{out}/versions/again"


def test_ids_are_compared_in_half_their_length(spark):
    from types import SimpleNamespace

    from pyspark.sql import functions as F

    from ledgerlake.plans.quality import _key_values, dq_unique_keys
    ids = ["0123456789abcdef" * 2] * 2 + ["AB", "AB", "ab", "abc", "abc", "", "", "é", "é", "«", None, None]  # made up for the test
    orders = spark.createDataFrame([(i,) for i in ids], "order_id string")
    models, columns = SimpleNamespace(tables=SimpleNamespace(raw_orders=orders)), [("raw_orders", "order_id")]
    found = {tuple(r) for r in dq_unique_keys(models, columns).collect()}
    assert found == {("raw_orders", "order_id", i, 2) for i in (ids[0], "AB", "abc", "", "é")}
    assert _key_values(models, columns, lambda model, df: df).agg(F.max(F.length("value"))).first()[0] == 16


def test_checks_read_the_stored_orders(spark, scratch):
    from ledgerlake.plans.models import Models
    from ledgerlake.sources.raw import load_tables
    models = Models(load_tables(spark, sf_dir("sf0.001")))
    want = models.stg_orders
    models.persist_shared(scratch)
    assert not any("raw_orders" in file for file in models.stg_orders.inputFiles())
    assert models.stg_orders.schema.names == want.schema.names and models.stg_orders.count() == want.count()
    assert models.stg_orders.exceptAll(want).count() == 0
    models.release()
