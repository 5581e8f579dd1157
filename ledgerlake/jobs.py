"""Runnable jobs: one function per query, reading the raw tables from a folder.

Each job takes the SparkSession and the folder holding the raw tables
(<name>.parquet, or a folder per table) and returns the result DataFrame.
Optional keyword arguments carry the job's parameters; their defaults are
derived from the data (see ledgerlake.plans.models.default_as_of and
landing_window), so a rerun on the same input gives the same answer.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import BuildConfig
from ledgerlake.plans import (
    activity,
    baskets,
    core,
    enrich,
    finance,
    forecasts,
    history,
    operations,
    quality,
    reports,
    risk,
    staging,
)
from ledgerlake.plans.models import Models
from ledgerlake.sources import fx_payloads
from ledgerlake.sources.raw import load_tables


def models_for(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> Models:
    return Models(load_tables(spark, source_dir), BuildConfig(as_of=as_of))


# staging and FX ------------------------------------------------------------

def stg_orders(spark, source_dir):
    return models_for(spark, source_dir).stg_orders


def stg_customers(spark, source_dir):
    return models_for(spark, source_dir).stg_customers


def stg_payments(spark, source_dir):
    return models_for(spark, source_dir).stg_payments


def stg_order_items(spark, source_dir):
    return models_for(spark, source_dir).stg_order_items


def stg_products(spark, source_dir):
    return models_for(spark, source_dir).stg_products


def stg_brl_usd_exchange_rate(spark, source_dir):
    return models_for(spark, source_dir).stg_brl_usd_exchange_rate


def fx_fill_calendar(spark, source_dir):
    return models_for(spark, source_dir).fx_fill_calendar


def fx_rate_gaps(spark, source_dir):
    return staging.fx_rate_gaps(models_for(spark, source_dir).stg_brl_usd_exchange_rate)


def fx_flatten_quotes(spark, source_dir):
    return fx_payloads.flatten_fx_quotes(load_tables(spark, source_dir).fx_payloads)


# intermediates and marts ---------------------------------------------------

def order_item_rollup(spark, source_dir):
    return enrich.order_item_rollup(models_for(spark, source_dir).stg_order_items)


def order_payment_rollup(spark, source_dir):
    return enrich.order_payment_rollup(models_for(spark, source_dir).stg_payments)


def int_orders_enriched(spark, source_dir):
    return models_for(spark, source_dir).int_orders_enriched


def int_customer_payment_history(spark, source_dir):
    return models_for(spark, source_dir).int_customer_payment_history


def customer_dominant_payment_type(spark, source_dir):
    m = models_for(spark, source_dir)
    return enrich.customer_dominant_payment_type(m.stg_payments, m.stg_orders, m.stg_customers)


def fct_orders(spark, source_dir, out_dir=None):
    """Build the order fact, store it partitioned by purchase month, return the stored table."""
    from ledgerlake.operators.incremental import MonthPartitionedTable
    fact = models_for(spark, source_dir).fct_orders
    table = MonthPartitionedTable(spark, f"{_out(spark, out_dir, 'fct_orders')}/fct_orders", fact)
    table.overwrite(fact)
    return table.read()


def fct_daily_revenue(spark, source_dir):
    return models_for(spark, source_dir).fct_daily_revenue


def dim_customers(spark, source_dir, as_of=None):
    return models_for(spark, source_dir, as_of).dim_customers


def dim_products(spark, source_dir):
    return models_for(spark, source_dir).dim_products


def fct_payment_operations(spark, source_dir):
    return models_for(spark, source_dir).fct_payment_operations


def fct_customer_kpis(spark, source_dir):
    return models_for(spark, source_dir).fct_customer_kpis


def clv_percentile_cuts(spark, source_dir):
    return models_for(spark, source_dir).clv_percentile_cuts


def clv_percentile_cuts_approx(spark, source_dir):
    return finance.clv_percentile_cuts_approx(models_for(spark, source_dir).int_customer_payment_history)


def cohort_sizes(spark, source_dir):
    return finance.cohort_sizes(models_for(spark, source_dir).int_customer_payment_history)


def monthly_payment_totals(spark, source_dir):
    return finance.monthly_payment_totals(models_for(spark, source_dir).int_orders_enriched)


# checks ---------------------------------------------------------------------

def dq_unique_keys(spark, source_dir):
    return quality.dq_unique_keys(models_for(spark, source_dir))


def dq_not_null(spark, source_dir):
    return quality.dq_not_null(models_for(spark, source_dir))


def dq_accepted_values(spark, source_dir):
    return quality.dq_accepted_values(models_for(spark, source_dir))


def dq_relationships(spark, source_dir):
    return quality.dq_relationships(models_for(spark, source_dir))


def dq_orphan_payments(spark, source_dir):
    m = models_for(spark, source_dir)
    return quality.dq_orphan_payments(m.stg_payments, m.stg_orders)


def dq_delivered_without_items(spark, source_dir):
    m = models_for(spark, source_dir)
    return quality.dq_delivered_without_items(m.stg_orders, m.tables.raw_order_items)


def dq_non_positive_payments(spark, source_dir):
    return quality.dq_non_positive_payments(models_for(spark, source_dir).stg_payments)


def dq_revenue_anomalies(spark, source_dir):
    m = models_for(spark, source_dir)
    return quality.dq_revenue_anomalies(m.daily_revenue)


def dq_missing_fx_orders(spark, source_dir):
    m = models_for(spark, source_dir)
    return quality.dq_missing_fx_orders(m.stg_orders, m.fx_fill_calendar)


def source_freshness(spark, source_dir, as_of=None):
    m = models_for(spark, source_dir, as_of)
    return quality.source_freshness(m.tables.raw_orders, m.as_of_col)


def dq_quality_report(spark, source_dir, as_of=None, work_dir=None):
    """One verdict row per check. The enriched orders and person history, which
    most checks read, are written once to a work folder (removed afterwards)."""
    m = models_for(spark, source_dir, as_of).persist_shared(_out(spark, work_dir, "quality"))
    try:
        return quality.quality_report(m)
    finally:
        m.release()


# reports --------------------------------------------------------------------

def report_payment_kpis(spark, source_dir, by=("transaction_month", "primary_payment_type")):
    return reports.report_payment_kpis(models_for(spark, source_dir).fct_payment_operations, by)


def report_sla_by_payment_type(spark, source_dir):
    return reports.report_sla_by_payment_type(models_for(spark, source_dir).fct_payment_operations)


def report_clv_by_risk_tier(spark, source_dir):
    return reports.report_clv_by_risk_tier(models_for(spark, source_dir).fct_customer_kpis)


def report_tpv_concentration(spark, source_dir):
    return reports.report_tpv_concentration(models_for(spark, source_dir).fct_customer_kpis)


def report_repeat_payer_rate(spark, source_dir):
    return reports.report_repeat_payer_rate(models_for(spark, source_dir).fct_customer_kpis)


def report_cohort_retention(spark, source_dir):
    return reports.report_cohort_retention(models_for(spark, source_dir).int_orders_enriched)


def report_rolling_revenue_anomalies(spark, source_dir, window_days=30, threshold=3.0, excluded=()):
    m = models_for(spark, source_dir)
    return reports.report_rolling_revenue_anomalies(m.daily_revenue,
                                                    window_days, threshold, excluded)


def report_translate_categories(spark, source_dir):
    m = models_for(spark, source_dir)
    return reports.report_translate_categories(m.dim_products, m.tables.category_translation)


def category_revenue_monthly(spark, source_dir):
    m = models_for(spark, source_dir)
    translated = reports.report_translate_categories(m.dim_products, m.tables.category_translation)
    return reports.category_revenue_monthly(m.stg_order_items, m.stg_orders, translated)


def state_delivery_performance(spark, source_dir):
    return reports.state_delivery_performance(models_for(spark, source_dir).fct_payment_operations)


def customer_segment_summary(spark, source_dir, as_of=None):
    return reports.customer_segment_summary(models_for(spark, source_dir, as_of).dim_customers)


def payment_mix_monthly(spark, source_dir):
    m = models_for(spark, source_dir)
    return reports.payment_mix_monthly(m.stg_payments, m.stg_orders)


def installment_distribution(spark, source_dir):
    return reports.installment_distribution(models_for(spark, source_dir).stg_payments)


def order_status_monthly(spark, source_dir):
    return reports.order_status_monthly(models_for(spark, source_dir).stg_orders)


def payment_reconciliation(spark, source_dir):
    return reports.payment_reconciliation(models_for(spark, source_dir).int_orders_enriched)


def daily_unique_customers_approx(spark, source_dir):
    return reports.daily_unique_customers_approx(models_for(spark, source_dir).fct_orders)


def payment_value_quantiles_approx(spark, source_dir):
    return reports.payment_value_quantiles_approx(models_for(spark, source_dir).stg_payments)


def flagship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue in USD: staging, FX gap fill, enrichment, order fact, daily rollup."""
    return fct_daily_revenue(spark, source_dir)


# builds and publication -------------------------------------------------------

def _out(spark, out_dir, job):
    from ledgerlake.session import new_run_dir
    return out_dir or new_run_dir(spark, job)


def raw_load_validate(spark, source_dir):
    from ledgerlake.plans.build import raw_load_validate as validate
    return validate(load_tables(spark, source_dir))


def full_build(spark, source_dir, out_dir=None, as_of=None):
    from ledgerlake.plans.build import full_build as build
    return build(models_for(spark, source_dir, as_of), _out(spark, out_dir, "full_build"))


def export_marts_csv(spark, source_dir, out_dir=None, as_of=None):
    from ledgerlake.plans.build import export_marts_csv as export
    return export(models_for(spark, source_dir, as_of), _out(spark, out_dir, "export_marts_csv"))


def gated_publish(spark, source_dir, publish_dir=None, as_of=None):
    from ledgerlake.plans.build import gated_publish as publish
    return publish(models_for(spark, source_dir, as_of), _out(spark, publish_dir, "publish"),
                   uuid.uuid4().hex[:12])


def as_of_rebuild_reproducible(spark, source_dir, out_dir=None, as_of=None):
    from ledgerlake.plans.build import rebuild_differences
    tables = load_tables(spark, source_dir)
    m = Models(tables, BuildConfig(as_of=as_of))
    root = _out(spark, out_dir, "rebuild")
    return rebuild_differences(tables, m.as_of, f"{root}/a", f"{root}/b")


def fx_rates_ingest(spark, source_dir, out_dir=None):
    """Dense daily rates from the landed responses; unparseable ones are quarantined."""
    from ledgerlake.operators.calendar import fill_calendar
    from ledgerlake.sources.sinks import write_mart
    payloads = load_tables(spark, source_dir).fx_payloads
    root = _out(spark, out_dir, "fx_rates_ingest")
    write_mart(fx_payloads.quarantined_payloads(payloads), f"{root}/quarantine")
    quotes = fx_payloads.latest_quotes(payloads)
    days = fill_calendar(quotes, "rate_date", ["exchange_rate_to_usd"], keys=["currency_code"])
    like = days.select("rate_date", "currency_code", "exchange_rate_to_usd")
    write_mart(like, f"{root}/rates")
    return spark.read.schema(like.schema).parquet(f"{root}/rates").select(*like.columns)


# incremental ------------------------------------------------------------------

def _store(spark, source_dir, out_dir, job):
    from ledgerlake.plans.incremental import OrderFactStore
    tables = load_tables(spark, source_dir)
    return tables, OrderFactStore(tables, f"{_out(spark, out_dir, job)}/fct_orders")


def _window(tables, t1, t2):
    from ledgerlake.plans.incremental import landing_window
    if t1 is None or t2 is None:
        d1, d2 = landing_window(tables.raw_orders)
        t1, t2 = t1 or d1, t2 or d2
    return t1, t2


def fct_orders_newer_than_target(spark, source_dir, t1=None, t2=None):
    from ledgerlake.plans.incremental import landed_by, newer_orders
    tables = load_tables(spark, source_dir)
    t1, t2 = _window(tables, t1, t2)
    # the fact holds every staged order, so these have its latest purchase time
    return newer_orders(tables, staging.stg_orders(landed_by(tables, t1).raw_orders), t2)


def fct_orders_upsert(spark, source_dir, t1=None, t2=None, out_dir=None):
    tables, store = _store(spark, source_dir, out_dir, "fct_orders_upsert")
    t1, t2 = _window(tables, t1, t2)
    store.build_full(t1)
    store.upsert_window(t1, t2, "window-1")
    return store.read()


def fct_orders_lookback_upsert(spark, source_dir, t1=None, t2=None, lookback_days=3, out_dir=None):
    tables, store = _store(spark, source_dir, out_dir, "fct_orders_lookback_upsert")
    t1, t2 = _window(tables, t1, t2)
    store.build_full(t1)
    store.lookback_upsert(t1, t2, dt.timedelta(days=lookback_days), "lookback-1")
    return store.read()


def fct_orders_restart_replay(spark, source_dir, cuts=None, stop_at=2, out_dir=None):
    from ledgerlake.plans.incremental import landing_cuts
    tables, store = _store(spark, source_dir, out_dir, "fct_orders_restart_replay")
    store.replay(cuts or landing_cuts(tables.raw_orders), stop_at=stop_at)
    return store.read()


def incremental_monthly_backfill(spark, source_dir, out_dir=None):
    tables, store = _store(spark, source_dir, out_dir, "incremental_monthly_backfill")
    store.backfill_by_month(store.table.path.rsplit("/", 1)[0] + "/fct_orders_source")
    return store.read()


def fct_orders_incremental_refresh(spark, source_dir, stored_cut=None, out_dir=None):
    """Refresh a stored fact from the whole input; the stored fact is the one
    built from the rows landed up to stored_cut (default: 30 days before the
    newest landing), standing for the previous run's output."""
    tables, store = _store(spark, source_dir, out_dir, "fct_orders_incremental_refresh")
    cut = stored_cut or _window(tables, None, None)[0]
    store.build_full(cut)
    store.refresh("refresh-1")
    return store.read()


def incremental_missed_orders(spark, source_dir, t1=None, t2=None):
    from ledgerlake.plans.incremental import missed_orders
    tables = load_tables(spark, source_dir)
    t1, t2 = _window(tables, t1, t2)
    return missed_orders(tables, t1, t2)


# operations -----------------------------------------------------------------

def payment_method_switching(spark, source_dir):
    return operations.payment_method_switching(models_for(spark, source_dir).int_orders_enriched)


def seller_fulfilment_performance(spark, source_dir):
    m = models_for(spark, source_dir)
    return operations.seller_fulfilment_performance(m.stg_order_items, m.stg_orders)


def fx_exposure_daily(spark, source_dir):
    m = models_for(spark, source_dir)
    return operations.fx_exposure_daily(m.fct_daily_revenue, m.fx_fill_calendar)


def installment_receivables_monthly(spark, source_dir):
    m = models_for(spark, source_dir)
    return operations.installment_receivables_monthly(m.stg_payments, m.stg_orders)


def pending_payments_daily(spark, source_dir):
    return operations.pending_payments_daily(models_for(spark, source_dir).int_orders_enriched)


def seed_csv_staging_views(spark, source_dir, out_dir=None):
    """Write the six raw business tables as headed CSV folders, build the staging views from these and profile them."""
    from ledgerlake.sources.raw import register_staging_views
    from ledgerlake.sources.sinks import export_csv
    folder = _out(spark, out_dir, "seeds")
    for name, df in load_tables(spark, source_dir).__dict__.items():
        if name.startswith("raw_"):
            export_csv(df, f"{folder}/{name}", timestamps="yyyy-MM-dd HH:mm:ss.SSSSSS")
    return operations.profile_columns(register_staging_views(models_for(spark, folder)))


def delivery_estimate_bias(spark, source_dir):
    return operations.delivery_estimate_bias(models_for(spark, source_dir).fct_orders)


def tpv_revenue_bridge_monthly(spark, source_dir):
    return operations.tpv_revenue_bridge_monthly(models_for(spark, source_dir).int_orders_enriched)


def voucher_dependence(spark, source_dir):
    m = models_for(spark, source_dir)
    return operations.voucher_dependence(m.int_orders_enriched, m.stg_payments)


def active_customers_rolling(spark, source_dir, out_dir=None):
    """Store a small summary of each day's customers, then count all windows from these."""
    folder = f"{_out(spark, out_dir, 'active_customers')}/daily-{uuid.uuid4().hex[:12]}"
    daily = activity.daily_customers(models_for(spark, source_dir).fct_orders)
    daily.write.parquet(folder)
    return activity.active_customers(spark.read.schema(daily.schema).parquet(folder))


def late_delivery_risk(spark, source_dir, out_dir=None):
    """Store the order fact, learn from its past deliveries and score the orders of the last 90 days."""
    return risk.late_delivery_risk(fct_orders(spark, source_dir, _out(spark, out_dir, "late_delivery_risk")))


def products_bought_together(spark, source_dir):
    return baskets.products_bought_together(models_for(spark, source_dir).stg_order_items)


def daily_revenue_forecast(spark, source_dir):
    return forecasts.daily_revenue_forecast(models_for(spark, source_dir).daily_revenue)


def customer_spend_forecast(spark, source_dir):
    return forecasts.customer_spend_forecast(models_for(spark, source_dir).int_orders_enriched)


# how published figures change afterwards --------------------------------------

def revenue_restatement_ledger(spark, source_dir):
    m = models_for(spark, source_dir)
    return history.revenue_restatement_ledger(m.tables.raw_orders, m.stg_order_items)


def revenue_anomaly_drivers(spark, source_dir):
    m = models_for(spark, source_dir)
    return history.revenue_anomaly_drivers(m.fct_orders, m.daily_revenue,
                                           m.stg_order_items, m.stg_products)


def dim_customers_history(spark, source_dir):
    return history.dim_customers_history(models_for(spark, source_dir).int_orders_enriched)


def fct_orders_fx_repricing(spark, source_dir, out_dir=None):
    """Store the order fact at the rates first quoted, then reprice it with the latest quotes."""
    from ledgerlake.operators.incremental import MonthPartitionedTable
    tables, root = load_tables(spark, source_dir), _out(spark, out_dir, "fct_orders_fx_repricing")
    rates = {}
    run = uuid.uuid4().hex[:12]
    for name in ("original", "revised"):
        quotes = fx_payloads.latest_quotes(tables.fx_payloads, original=name == "original").where("currency_code = 'BRL'")
        days = staging.fx_fill_calendar(quotes)
        days.write.parquet(f"{root}/rates-{run}/{name}")
        rates[name] = spark.read.schema(days.schema).parquet(f"{root}/rates-{run}/{name}")
    fct = Models(tables).preset(fx_fill_calendar=rates["original"]).fct_orders
    fact = MonthPartitionedTable(spark, f"{root}/fct_orders", fct)
    fact.overwrite(fct)
    return history.reprice_orders(fact, rates["original"], rates["revised"], f"{root}/repriced-{run}")


def landed_batch_withdrawal(spark, source_dir, batch_month=None, out_dir=None):
    """Store the order fact, then take the rows that landed in a faulty month back out of it."""
    tables, store = _store(spark, source_dir, out_dir, "landed_batch_withdrawal")
    store.build_full()
    month = F.lit(batch_month) if batch_month else history.busiest_landing_month(tables.raw_orders)
    return history.withdraw_landed_month(store.table, tables, month, f"{store.table.path}-withdrawn-{uuid.uuid4().hex[:12]}")
