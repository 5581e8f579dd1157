"""Data-quality checks.

Every check returns a DataFrame of violations (or, for not_null, one count
row per declared column); an empty result passes. quality_report folds them
into one verdict row per check with its severity, which gates publication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlake.plans.core import AS_OF_DEFAULT_SQL
from ledgerlake.plans.finance import MART_CTES
from ledgerlake.plans.models import Models
from ledgerlake.plans.staging import STAGING_CTES

Watch = Callable[[str, DataFrame], DataFrame]

UNIQUE_COLUMNS = [
    ("raw_orders", "order_id"), ("raw_customers", "customer_id"),
    ("raw_products", "product_id"), ("raw_brl_usd_exchange_rate", "rate_date"),
    ("stg_orders", "order_id"), ("stg_customers", "customer_id"),
    ("stg_products", "product_id"), ("stg_brl_usd_exchange_rate", "rate_date"),
    ("dim_customers", "customer_key"), ("dim_customers", "customer_unique_id"),
    ("dim_products", "product_key"), ("fct_orders", "order_id"),
    ("fct_daily_revenue", "order_date"), ("fct_payment_operations", "order_id"),
    ("fct_customer_kpis", "customer_unique_id"),
]

NOT_NULL_COLUMNS = [
    ("raw_orders", "order_id"), ("raw_orders", "order_purchase_timestamp"),
    ("raw_customers", "customer_id"), ("raw_customers", "customer_unique_id"),
    ("raw_products", "product_id"), ("raw_payments", "order_id"),
    ("raw_order_items", "order_id"), ("raw_order_items", "product_id"),
    ("raw_brl_usd_exchange_rate", "rate_date"), ("raw_brl_usd_exchange_rate", "exchange_rate_to_usd"),
    ("stg_orders", "order_id"), ("stg_customers", "customer_id"), ("stg_products", "product_id"),
    ("stg_payments", "order_id"), ("stg_order_items", "order_id"),
    ("stg_order_items", "product_id"), ("stg_brl_usd_exchange_rate", "rate_date"),
    ("stg_brl_usd_exchange_rate", "exchange_rate_to_usd"),
    ("dim_customers", "customer_key"), ("dim_customers", "customer_unique_id"),
    ("dim_products", "product_key"), ("fct_orders", "order_id"), ("fct_orders", "customer_key"),
    ("fct_orders", "customer_unique_id"), ("fct_daily_revenue", "order_date"),
    ("fct_payment_operations", "order_id"), ("fct_payment_operations", "transaction_value_usd"),
    ("fct_customer_kpis", "customer_unique_id"),
]

ORDER_STATUSES = ("DELIVERED", "SHIPPED", "CANCELED", "UNAVAILABLE", "INVOICED", "PROCESSING",
                  "CREATED", "APPROVED")
CUSTOMER_SEGMENTS = ("VIP", "LOYAL", "ACTIVE", "PROSPECT")
CLV_TIERS = ("Top 10%", "Top 25%", "Above Median", "Below Median", "Bottom 25%")
RISK_TIERS = ("High Risk", "Medium Risk", "Low Risk")

ACCEPTED_VALUES = [
    ("stg_orders", "order_status", ORDER_STATUSES),
    ("dim_customers", "customer_segment", CUSTOMER_SEGMENTS),
    ("fct_customer_kpis", "clv_percentile_tier", CLV_TIERS),
    ("fct_customer_kpis", "payment_risk_tier", RISK_TIERS),
]


def _frame(models: Models, name: str) -> DataFrame:
    if name.startswith("raw_"):
        return getattr(models.tables, name)
    if name == "fct_daily_revenue":
        return models.daily_revenue
    return models.mart(name)


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-null values of one column that occur more than once, as text."""
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col("_v").cast("string").alias("value"), "occurrences"))


def _key_values(models: Models, columns: Sequence[tuple[str, str]], watch: Watch) -> DataFrame:
    """(place, digits, value) rows of every listed column that is not null.

    `place` is the column's position in the list and `value` its text as bytes.
    Texts of hexadecimal digits, as most ids are, are packed two digits a byte
    and marked by `digits`, which halves what is shuffled.
    """
    by_model: dict[str, list[int]] = {}
    for place, (m, _) in enumerate(columns):
        by_model.setdefault(m, []).append(place)
    parts = []
    for m, places in by_model.items():
        df = watch(m, _frame(models, m))
        pairs = ", ".join(f"{place}, CAST(`{columns[place][1]}` AS STRING)" for place in places)
        parts.append(df.selectExpr(f"stack({len(places)}, {pairs}) AS (place, text)").where(F.col("text").isNotNull()))
    packed = F.unhex("text")
    digits = F.coalesce(F.lower(F.hex(packed)) == F.col("text"), F.lit(False))
    return _union(parts).select("place", digits.alias("digits"), F.when(digits, packed).otherwise(F.col("text").cast("binary")).alias("value"))


def faults(model: str) -> dict[str, Column]:
    """What the checks look for in the rows of a model: nulls, and labels that are not allowed."""
    nulls = {f"null {c}": F.col(c).isNull() for m, c in NOT_NULL_COLUMNS if m == model}
    return nulls | {f"label {c}": F.col(c).isNotNull() & ~F.col(c).isin(*allowed)
                    for m, c, allowed in ACCEPTED_VALUES if m == model}


def faulty_rows(df: DataFrame, model: str) -> DataFrame:
    """The rows of a model with any fault. Spark drops the others before it looks for repeated rows."""
    return df.where(reduce(or_, faults(model).values()))


def row_counts(model: str) -> dict[str, Column]:
    """The number of rows with each fault."""
    return {name: F.count_if(fault) for name, fault in faults(model).items()}


def dq_unique_keys(models: Models, columns: Sequence[tuple[str, str]] = UNIQUE_COLUMNS,
                   watch: Watch = lambda model, df: df) -> DataFrame:
    """Values occurring more than once, over all declared columns in one aggregation.

    Every model that is read passes through `watch`, which may observe its rows.

    The key columns of every model are stacked into rows of their own first, so
    the whole check is a single shuffle with map-side counting.
    """
    counted = _key_values(models, columns, watch).groupBy("place", "digits", "value") \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    named = lambda part: F.array(*[F.lit(names[part]) for names in columns])[F.col("place")]
    text = F.when(F.col("digits"), F.lower(F.hex("value"))).otherwise(F.col("value").cast("string"))
    return counted.where(F.col("occurrences") > 1).select(
        named(0).alias("model"), named(1).alias("column_name"), text.alias("value"), "occurrences")


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with its NULL count, from a single pass over df."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)") \
        .select(F.lit(model).alias("model"), "column_name", "null_rows")


def dq_not_null(models: Models, columns: Sequence[tuple[str, str]] = NOT_NULL_COLUMNS) -> DataFrame:
    by_model: dict[str, list[str]] = {}
    for m, c in columns:
        by_model.setdefault(m, []).append(c)
    return _union(null_counts(_frame(models, m), m, cs) for m, cs in by_model.items())


def unexpected_values(df: DataFrame, model: str, column: str, allowed: Sequence[str]) -> DataFrame:
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*allowed))
            .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                    F.col("value").cast("string").alias("value"), "occurrences"))


def dq_accepted_values(models: Models, rules=ACCEPTED_VALUES) -> DataFrame:
    return _union(unexpected_values(_frame(models, m), m, c, vals) for m, c, vals in rules)


def dq_relationships(models: Models) -> DataFrame:
    """Persons of the order fact missing from the customer dimension."""
    fct = models.fct_orders.where(F.col("customer_unique_id").isNotNull())
    dim = models.dim_customers.select("customer_unique_id")
    return (fct.join(dim, "customer_unique_id", "left_anti")
            .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("orders")))


def dq_orphan_payments(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    return (stg_payments.join(stg_orders.select("order_id"), "order_id", "left_anti")
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("orphaned_payment_records")))


def dq_delivered_without_items(stg_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    delivered = stg_orders.where(F.col("order_status") == "DELIVERED")
    return (delivered.join(raw_items.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_status"))


def dq_non_positive_payments(stg_payments: DataFrame) -> DataFrame:
    t = F.col("payment_type")
    return (stg_payments.where((F.col("payment_value") <= 0) & t.isNotNull()
                               & ~t.isin("VOUCHER", "NOT_DEFINED"))
            .select("order_id", "payment_value", "payment_type"))


def _round2_nonneg(x):
    """Half-up rounding of a non-negative double to 2 places, as floor(100x + 0.5) / 100."""
    return F.floor(x * 100 + 0.5) / 100.0


def dq_revenue_anomalies(daily: DataFrame, z: float = 3.0) -> DataFrame:
    """Days whose gross USD revenue is more than z sample deviations from the mean.

    The statistics are one row, broadcast to the days.
    """
    dated = daily.where(F.col("order_date").isNotNull()) \
        .select("order_date", F.col("gross_revenue_usd").cast("double").alias("g"),
                F.col("gross_revenue_usd").alias("_exact"))
    stats = dated.agg((F.sum("_exact").cast("double") / F.count("_exact")).alias("mean_revenue"),
                      F.stddev_samp("g").alias("stddev_revenue"))
    scored = dated.crossJoin(F.broadcast(stats)).where(
        F.col("stddev_revenue").isNotNull() & (F.col("stddev_revenue") != 0))
    zs = _round2_nonneg(F.abs(F.col("g") - F.col("mean_revenue")) / F.col("stddev_revenue"))
    return (scored.select("order_date", F.col("g").alias("gross_revenue_usd"), "mean_revenue",
                          "stddev_revenue", zs.alias("z_score"))
            .where(F.col("z_score") > z))


def dq_missing_fx_orders(stg_orders: DataFrame, fx_calendar: DataFrame) -> DataFrame:
    """Orders whose purchase date has no rate (or no purchase time): USD amounts are 0."""
    days = fx_calendar.select(F.col("rate_date").alias("_d")).distinct()
    o = stg_orders.select("order_id", "order_purchased_at")
    missing = o.join(days, F.to_date("order_purchased_at") == F.col("_d"), "left_anti")
    return missing.select("order_id", "order_purchased_at")


def source_freshness(raw_orders: DataFrame, as_of, warn_hours: float = 24.0,
                     error_hours: float = 48.0) -> DataFrame:
    """Age in hours of the newest purchase at as_of, with the pass/warn/error verdict.

    as_of is a timestamp or a timestamp column (such as a scalar subquery).
    """
    newest = raw_orders.agg(F.max("order_purchase_timestamp").alias("newest_purchase_at"))
    at = as_of if isinstance(as_of, Column) else F.lit(str(as_of))
    # both without time zone, so neither the session's zone nor a clock change alters the age
    span = at.cast("timestamp_ntz") - F.col("newest_purchase_at").cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), span)
    age = (((part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")) * 60 + part("SECOND")).cast("double") / 3600.0
    out = newest.select("newest_purchase_at", age.alias("age_hours"))
    status = (F.when(F.col("age_hours").isNull(), "error")
              .when(F.col("age_hours") > error_hours, "error")
              .when(F.col("age_hours") > warn_hours, "warn").otherwise("pass"))
    return out.select("newest_purchase_at", "age_hours", status.alias("status"))


def check_frames(models: Models) -> dict[str, DataFrame]:
    """The checks that look for rows, by name; nulls and labels are counted while these are read."""
    cfg = models.config
    return {
        "relationships": dq_relationships(models),
        "orphan_payments": dq_orphan_payments(models.stg_payments, models.stg_orders),
        "delivered_without_items": dq_delivered_without_items(models.stg_orders,
                                                              models.tables.raw_order_items),
        "non_positive_payments": dq_non_positive_payments(models.stg_payments),
        "revenue_anomalies": dq_revenue_anomalies(models.daily_revenue, cfg.anomaly_z),
        "missing_fx_rate": dq_missing_fx_orders(models.stg_orders, models.fx_fill_calendar),
    }


# check name -> severity, and the column whose sum is the number of violations, if it is not that of rows
CHECKS = {
    "unique": ("block", None),
    "not_null": ("block", None),
    "accepted_values": ("block", None),
    "relationships": ("block", "orders"),
    "orphan_payments": ("block", "orphaned_payment_records"),
    "delivered_without_items": ("block", None),
    "non_positive_payments": ("block", None),
    "revenue_anomalies": ("warn", None),
    "missing_fx_rate": ("warn", None),
    "freshness": ("alert", None),
}
REPORT = "check_name string, severity string, violations bigint, status string"


def quality_report(models: Models, counted: Mapping[str, Mapping[str, int]] | None = None) -> DataFrame:
    """One verdict row per check: severity, violations and pass/warn/fail status.

    `counted` holds, for models already stored, what was counted as they were
    written (see row_counts). The others are counted while their keys are read
    for the uniqueness check, so no model is read once more for nulls or labels.
    The checks are separate jobs that run side by side.
    """
    counts = dict(counted or {})
    watched: dict[str, Observation] = {}

    def watch(model: str, df: DataFrame) -> DataFrame:
        if model in counts or not row_counts(model):
            return df
        watched[model] = Observation()
        return df.observe(watched[model], *[c.alias(name) for name, c in row_counts(model).items()])

    keys = dq_unique_keys(models, watch=watch)
    keyless = [m for m in dict.fromkeys(m for m, _ in NOT_NULL_COLUMNS) if m not in counts and m not in watched]

    def count(df: DataFrame, measure: str | None) -> int:
        return int(df.agg(F.sum(measure) if measure else F.count("*")).first()[0] or 0)

    frames = check_frames(models)
    with ThreadPoolExecutor(max_workers=len(frames) + len(keyless) + 2) as pool:
        found = {"unique": pool.submit(count, keys, None)}
        found |= {name: pool.submit(count, df, CHECKS[name][1]) for name, df in frames.items()}
        rows = {m: pool.submit(lambda m=m: faulty_rows(_frame(models, m), m).agg(
            *[c.alias(name) for name, c in row_counts(m).items()]).first().asDict()) for m in keyless}
        freshness = pool.submit(source_freshness(
            models.tables.raw_orders, models.as_of_col, models.config.freshness_warn_hours,
            models.config.freshness_error_hours).first)
        violations = {name: job.result() for name, job in found.items()}
        counts |= {m: job.result() for m, job in rows.items()} | {m: obs.get for m, obs in watched.items()}
        fresh = freshness.result().status
    total = lambda kind: sum(int(n or 0) for c in counts.values() for name, n in c.items() if name.startswith(kind))
    violations |= {"not_null": total("null "), "accepted_values": total("label "), "freshness": int(fresh != "pass")}
    failed = {"block": "fail", "warn": "warn", "alert": fresh}
    return models.spark.createDataFrame([
        (name, severity, violations[name], "pass" if violations[name] == 0 else failed[severity])
        for name, (severity, _) in CHECKS.items()], REPORT)


# SQL statements of the check results (DuckDB, over the raw tables).

DQ_ORPHAN_PAYMENTS_SQL = f"""WITH {STAGING_CTES}
SELECT p.order_id, count(*) AS orphaned_payment_records
FROM stg_payments p
WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = p.order_id)
GROUP BY p.order_id
"""

DQ_DELIVERED_WITHOUT_ITEMS_SQL = f"""WITH {STAGING_CTES}
SELECT o.order_id, o.order_status FROM stg_orders o
WHERE o.order_status = 'DELIVERED'
  AND NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = o.order_id)
"""

DQ_NON_POSITIVE_PAYMENTS_SQL = f"""WITH {STAGING_CTES}
SELECT order_id, payment_value, payment_type FROM stg_payments
WHERE payment_value <= 0 AND payment_type IS NOT NULL
  AND payment_type NOT IN ('VOUCHER', 'NOT_DEFINED')
"""

DQ_MISSING_FX_ORDERS_SQL = f"""WITH {STAGING_CTES}
SELECT o.order_id, o.order_purchased_at FROM stg_orders o
WHERE NOT EXISTS (SELECT 1 FROM fx_fill_calendar f
                  WHERE f.rate_date = CAST(o.order_purchased_at AS DATE))
"""

DQ_RELATIONSHIPS_SQL = f"""WITH {MART_CTES}
SELECT f.customer_unique_id, count(*) AS orders FROM fct_orders f
WHERE f.customer_unique_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_unique_id = f.customer_unique_id)
GROUP BY f.customer_unique_id
"""

DQ_REVENUE_ANOMALIES_SQL = f"""WITH {MART_CTES},
d AS (SELECT order_date, gross_revenue_usd FROM fct_daily_revenue WHERE order_date IS NOT NULL),
s AS (SELECT sum(gross_revenue_usd)::DOUBLE / count(*) AS m,
             stddev_samp(gross_revenue_usd::DOUBLE) AS sd FROM d),
z AS (SELECT d.order_date, d.gross_revenue_usd::DOUBLE AS gross_revenue_usd, s.m AS mean_revenue,
             s.sd AS stddev_revenue,
             floor(abs(d.gross_revenue_usd::DOUBLE - s.m) / s.sd * 100 + 0.5) / 100.0 AS z_score
      FROM d CROSS JOIN s WHERE s.sd IS NOT NULL AND s.sd <> 0)
SELECT * FROM z WHERE z_score > 3
"""

SOURCE_FRESHNESS_SQL = f"""
WITH n AS (SELECT max(order_purchase_timestamp) AS newest_purchase_at FROM raw_orders),
a AS (SELECT newest_purchase_at,
             (epoch({AS_OF_DEFAULT_SQL}) - epoch(newest_purchase_at)) / 3600.0 AS age_hours FROM n)
SELECT newest_purchase_at, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error'
            WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

DQ_NOT_NULL_SQL = f"""WITH {MART_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count_if({c} IS NULL) AS null_rows FROM "
    + ("(SELECT * FROM fct_daily_revenue)" if m == "fct_daily_revenue" else m)
    for m, c in NOT_NULL_COLUMNS)

DQ_ACCEPTED_VALUES_SQL = f"""WITH {MART_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN ("
    + ", ".join("'" + v + "'" for v in vals) + f") GROUP BY {c}"
    for m, c, vals in ACCEPTED_VALUES)

DQ_UNIQUE_KEYS_SQL = f"""WITH {MART_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in UNIQUE_COLUMNS)

_CHECK_COUNTS = [
    ("unique", "block", f"SELECT count(*) FROM ({DQ_UNIQUE_KEYS_SQL})"),
    ("not_null", "block", f"SELECT coalesce(sum(null_rows), 0) FROM ({DQ_NOT_NULL_SQL})"),
    ("accepted_values", "block", f"SELECT coalesce(sum(occurrences), 0) FROM ({DQ_ACCEPTED_VALUES_SQL})"),
    ("relationships", "block", f"SELECT coalesce(sum(orders), 0) FROM ({DQ_RELATIONSHIPS_SQL})"),
    ("orphan_payments", "block",
     f"SELECT coalesce(sum(orphaned_payment_records), 0) FROM ({DQ_ORPHAN_PAYMENTS_SQL})"),
    ("delivered_without_items", "block", f"SELECT count(*) FROM ({DQ_DELIVERED_WITHOUT_ITEMS_SQL})"),
    ("non_positive_payments", "block", f"SELECT count(*) FROM ({DQ_NON_POSITIVE_PAYMENTS_SQL})"),
    ("revenue_anomalies", "warn", f"SELECT count(*) FROM ({DQ_REVENUE_ANOMALIES_SQL})"),
    ("missing_fx_rate", "warn", f"SELECT count(*) FROM ({DQ_MISSING_FX_ORDERS_SQL})"),
    ("freshness", "alert",
     f"SELECT CASE WHEN status = 'pass' THEN 0 ELSE 1 END FROM ({SOURCE_FRESHNESS_SQL})"),
]

DQ_QUALITY_REPORT_SQL = "WITH c AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, '{sev}' AS severity, CAST(({count}) AS BIGINT) AS violations"
    for name, sev, count in _CHECK_COUNTS) + f"""
)
SELECT check_name, severity, violations,
       CASE WHEN violations = 0 THEN 'pass' WHEN severity = 'block' THEN 'fail'
            WHEN severity = 'warn' THEN 'warn'
            ELSE (SELECT status FROM ({SOURCE_FRESHNESS_SQL})) END AS status
FROM c
"""
