"""Second runs, stops between two commits, tied values and odd inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators.quantiles import exact_quantiles
from ledgerlake.plans.models import Models
from ledgerlake.plans.quality import source_freshness
from ledgerlake.sources import sinks
from ledgerlake.sources.files import HadoopFiles
from ledgerlake.sources.fx_payloads import flatten_fx_quotes, quarantined_payloads
from ledgerlake.sources.raw import load_tables
from ledgerlake.streaming import orders as streams
from tests.conftest import sf_dir


def test_tied_values_are_their_own_cut(spark):
    assert exact_quantiles(spark.createDataFrame([(1.51,)] * 3, "x double"), "x", [0.25, 0.9]) == [1.51, 1.51]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("seconds, status", [(86400.0, "pass"), (86400.9, "warn"), (172800.0, "warn"), (172800.5, "error")])
def test_freshness_is_exact_in_any_time_zone(spark, zone, seconds, status):
    bought = dt.datetime(2021, 3, 13, 12)  # New York's clocks change the day after
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        orders = spark.sql(f"SELECT TIMESTAMP_NTZ '{bought}' AS order_purchase_timestamp")
        row = source_freshness(orders, bought + dt.timedelta(seconds=seconds)).first()
        assert (row.status, round(row.age_hours * 3600, 6)) == (status, seconds)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_invalid_rate_responses_are_set_aside(spark):
    bodies = ['{"base":"BRL","rates":{"2020-01-01":{"USD":0.2}}}', '{"rates":{"USD":0.2}}',
              '{"rates":{"latest":{"USD":0.2}}}', '{"rates":{"2020-02-31":{"USD":0.2}}}', "{broken", '{"rates":[1]}']
    payloads = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "payload_id int, body string").withColumn(
        "fetched_at", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    assert [r.payload_id for r in flatten_fx_quotes(payloads).collect()] == [0]
    assert {r.payload_id for r in quarantined_payloads(payloads).collect()} == {1, 2, 3, 4, 5}


def test_odd_text_survives_an_export(spark, scratch):
    texts = ["", None, "  padded  ", "two\nlines", 'a "quoted" word', "ends in \\", ",", "\\N"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, city string")
    sinks.export_csv(df, f"{scratch}/csv")
    back = sinks.read_csv_export(spark, f"{scratch}/csv", df.schema)
    assert dict(back.collect()) == dict(enumerate(texts))


def test_tables_load_from_csv_folders(spark, scratch):
    source = load_tables(spark, sf_dir("sf0.001"))
    for name, df in source.__dict__.items():
        df.write.options(**sinks.CSV_WRITE).csv(f"{scratch}/{name}")
    again = load_tables(spark, f"file://{scratch}")
    assert again.raw_orders.exceptAll(source.raw_orders).count() == 0
    assert again.raw_order_items.count() == source.raw_order_items.count()


def test_a_status_that_lands_late_is_put_in_its_place(spark, scratch):
    def land(*rows):
        some = [(o, s, dt.datetime(2020, 1, day)) for o, s, day in rows]
        df = spark.createDataFrame(some, "order_id string, order_status string, landed_at timestamp_ntz")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in streams.RAW_ORDERS.fields if f.name not in df.columns]
        df.select("*", *missing).select(*streams.RAW_ORDERS.fieldNames()).coalesce(1).write.mode("append").parquet(
            f"{scratch}/landing")

    def changes():
        streams.run_status_change_stream(streams.order_versions_stream(spark, f"{scratch}/landing"),
                                         f"{scratch}/out", f"{scratch}/checkpoint")
        return {tuple(r)[1:3] for r in streams.read_status_changes(spark, f"{scratch}/out").where("order_id = 'a'").collect()}

    land(("a", "created", 1), ("a", "delivered", 5), ("b", "created", 1))
    assert changes() == {(None, "CREATED"), ("CREATED", "DELIVERED")}
    land(("a", "shipped", 3), ("a", "delivered", 5))
    assert changes() == {(None, "CREATED"), ("CREATED", "SHIPPED"), ("SHIPPED", "DELIVERED")}


@pytest.mark.parametrize("table, moment", [("fact", "during"), ("fact", "after"), ("daily", "before")])
def test_a_stream_stopped_around_a_commit_goes_on(spark, scratch, monkeypatch, table, moment):
    tables = load_tables(spark, sf_dir("sf0.001"))
    streams_of = tables.raw_orders.repartitionByRange(2, "landed_at")
    streams_of.write.parquet(f"{scratch}/landing")

    def run():
        streams.run_order_fact_stream(streams.order_versions_stream(spark, f"{scratch}/landing", 1), tables,
                                      f"{scratch}/fact", f"{scratch}/checkpoint", daily_path=f"{scratch}/daily")

    create = HadoopFiles.create

    def stop(self, path, text=""):
        if f"/{table}/versions/000000002" not in path:
            return create(self, path, text)
        if moment != "before":
            create(self, path, text if moment == "after" else text[:len(text) // 2])
        raise RuntimeError("the machine went away")

    with monkeypatch.context() as patch:
        patch.setattr(HadoopFiles, "create", stop)
        with pytest.raises(Exception, match="the machine went away"):
            run()
    run()
    models = Models(tables)
    fact = streams.order_fact_table(spark, f"{scratch}/fact", tables).read()
    assert fact.exceptAll(models.fct_orders).count() == 0 and fact.count() == models.fct_orders.count()
    daily = streams.read_daily_revenue(spark, f"{scratch}/daily", tables)
    assert daily.exceptAll(models.fct_daily_revenue).count() == 0 and daily.count() == models.fct_daily_revenue.count()


def test_items_that_arrive_while_a_stream_runs_are_seen(spark, scratch):
    tables = load_tables(spark, sf_dir("sf0.001"))
    tables.raw_orders.write.parquet(f"{scratch}/landing")
    loads = iter([tables.replace(raw_order_items=tables.raw_order_items.limit(0)), tables])
    streams.run_order_fact_stream(streams.order_versions_stream(spark, f"{scratch}/landing"), lambda: next(loads),
                                  f"{scratch}/fact", f"{scratch}/checkpoint")
    assert streams.order_fact_table(spark, f"{scratch}/fact", tables).read().exceptAll(Models(tables).fct_orders).count() == 0
