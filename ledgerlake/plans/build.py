"""Full builds, gated publication, CSV export and source validation.

A build writes the six marts; the order fact is partitioned by purchase
month. The enriched orders and the person history are persisted for the
duration of a build because several marts read them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.digest import differing_rows, digest_of
from ledgerlake.plans.core import (DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FCT_DAILY_REVENUE_SQL,
                                   FCT_ORDERS_SQL)
from ledgerlake.plans.finance import FCT_CUSTOMER_KPIS_SQL, FCT_PAYMENT_OPERATIONS_SQL
from ledgerlake.plans.models import MART_NAMES, Models
from ledgerlake.plans.quality import DQ_QUALITY_REPORT_SQL, null_counts, quality_report, row_counts
from ledgerlake.sources.files import HadoopFiles
from ledgerlake.sources.raw import RawTables, register_views
from ledgerlake.sources.sinks import export_csv, export_csv_digested, read_counts, read_csv_export, write_counted

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("row_count", T.LongType())])

EXPORTED_MARTS = ("fct_payment_operations", "fct_customer_kpis", "fct_daily_revenue",
                  "dim_customers")


def write_marts(models: Models, out_dir: str, names: Sequence[str] = MART_NAMES,
                concurrent: bool = True) -> dict[str, int]:
    """Write each mart under out_dir/<name>, replacing earlier copies; rows per mart.

    The marts only share the materialised intermediates, so their writes are
    submitted as concurrent Spark jobs: the scheduler interleaves their
    stages instead of leaving cores idle between one mart's stages.
    """
    frames = {name: models.mart(name) for name in names}

    def write(name: str) -> int:
        partition = ("order_month",) if name == "fct_orders" else ()
        return write_counted(frames[name], f"{out_dir}/{name}", row_counts(name), partition)["rows"]

    if not concurrent or len(names) < 2:
        return {name: write(name) for name in names}
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        results = {name: pool.submit(write, name) for name in names}
        return {name: f.result() for name, f in results.items()}


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], COUNTS_SCHEMA)


def full_build(models: Models, out_dir: str) -> DataFrame:
    """Rebuild every mart from the raw tables and write it; rows written per mart.

    The shared intermediates are written once under out_dir/_work (removed
    after the build) and every mart reads them back.
    """
    models.persist_shared(f"{out_dir}/_work")
    try:
        counts = write_marts(models, out_dir)
    finally:
        models.release()
    return counts_frame(models.spark, counts)


def read_mart(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written mart back with its schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def export_marts_csv(models: Models, out_dir: str, verify: bool = True) -> DataFrame:
    """Headed CSV files of four marts; rows written per export.

    Daily revenue keeps its date order. With verify, each file is read back
    with the mart's schema and compared with the mart (no row may be missing on
    either side). The rows are digested as they are written, so each mart is
    computed once. The shared intermediates are written once under
    out_dir/_work and removed after the export.
    """
    spark = models.spark
    models.persist_shared(f"{out_dir}/_work")

    def export(name: str) -> int:
        df, path = frames[name], f"{out_dir}/{name}"
        if not verify:
            return export_csv(df, path)
        written = export_csv_digested(df, path)
        back = read_csv_export(spark, path, df.schema)
        if digest_of(back) != written:
            diff = back.exceptAll(df).count() + df.exceptAll(back).count()
            raise AssertionError(f"CSV export of {name} does not round-trip: {diff} rows differ")
        return written["rows"]

    try:
        frames = {name: models.mart(name) for name in EXPORTED_MARTS}
        # the four exports are independent, so they run as concurrent Spark jobs
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            futures = {name: pool.submit(export, name) for name in frames}
            counts = {name: f.result() for name, f in futures.items()}
    finally:
        models.release()
    return counts_frame(spark, counts)


def published_version(spark: SparkSession, publish_dir: str) -> str | None:
    """The folder of the current publication, with its marts and csv; None before the first."""
    markers = HadoopFiles(spark, publish_dir).names(f"{publish_dir}/_published")
    return f"{publish_dir}/versions/{max(markers).split('-', 1)[1]}" if markers else None


def gated_publish(models: Models, publish_dir: str, run_id: str) -> DataFrame:
    """Build a new version, run every check on it, and publish it only if nothing blocks.

    A version lies in publish_dir/versions/<run_id>, with Parquet marts and CSV
    exports. Publishing it is the creation of one marker file, so readers that
    ask published_version see either the former version whole or the new one,
    wherever a run stops. Former versions stay for their readers; a version
    that fails is removed.
    """
    spark = models.spark
    version = f"{publish_dir}/versions/{run_id}"
    models.persist_shared(f"{version}/_work")
    try:
        write_marts(models, f"{version}/marts")
        # what is checked is exactly what would be published, and no mart is computed twice
        stored = {name: read_mart(spark, f"{version}/marts/{name}", models.mart(name)) for name in MART_NAMES}
        models.preset(**stored, daily_revenue=stored["fct_daily_revenue"])
        counted = {name: read_counts(spark, f"{version}/marts/{name}") for name in MART_NAMES}
        report = quality_report(models, counted).collect()
    finally:
        models.release()
    files = HadoopFiles(spark, publish_dir)
    blocking = sum(1 for r in report if r["severity"] == "block" and r["status"] == "fail")
    if blocking == 0:
        def publish_csv(name: str) -> None:
            mart = models.mart(name)
            export_csv(mart.orderBy(F.asc_nulls_last("order_date")) if name == "fct_daily_revenue" else mart,
                       f"{version}/csv/{name}")

        with ThreadPoolExecutor(max_workers=len(EXPORTED_MARTS)) as pool:
            list(pool.map(publish_csv, EXPORTED_MARTS))
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        files.create(f"{publish_dir}/_published/{now}-{run_id}")
    else:
        files.delete(version)
    rows = [(r["check_name"], r["severity"], int(r["violations"]), r["status"]) for r in report]
    rows.append(("publish", "gate", blocking, "pass" if blocking == 0 else "fail"))
    schema = "check_name string, severity string, violations bigint, status string"
    return spark.createDataFrame(rows, schema)


def rebuild_differences(tables: RawTables, as_of: dt.datetime, out_a: str, out_b: str,
                        partitions: tuple[int, int] | None = None) -> DataFrame:
    """Build all marts twice with different shuffle partition counts; rows differing per mart.

    The counts default to the session's own and a third more.
    """
    from ledgerlake.config import BuildConfig

    spark = tables.raw_orders.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    partitions = partitions or (int(previous), int(previous) + int(previous) // 3 + 1)
    try:
        for n, out in zip(partitions, (out_a, out_b)):
            spark.conf.set("spark.sql.shuffle.partitions", str(n))
            full_build(Models(tables, BuildConfig(as_of=as_of)), out).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    like = Models(tables, BuildConfig(as_of=as_of))
    rows = []
    for name in MART_NAMES:
        a = read_mart(spark, f"{out_a}/{name}", like.mart(name))
        b = read_mart(spark, f"{out_b}/{name}", like.mart(name))
        rows.append((name, differing_rows(a, b)))
    return spark.createDataFrame(rows, "table_name string, differing_rows bigint")


SOURCE_TESTS = [
    ("raw_orders", "order_id", "unique"), ("raw_orders", "order_id", "not_null"),
    ("raw_orders", "order_purchase_timestamp", "not_null"),
    ("raw_customers", "customer_id", "unique"), ("raw_customers", "customer_id", "not_null"),
    ("raw_customers", "customer_unique_id", "not_null"),
    ("raw_products", "product_id", "unique"), ("raw_products", "product_id", "not_null"),
    ("raw_payments", "order_id", "not_null"),
    ("raw_order_items", "order_id", "not_null"), ("raw_order_items", "product_id", "not_null"),
    ("raw_brl_usd_exchange_rate", "rate_date", "unique"),
    ("raw_brl_usd_exchange_rate", "rate_date", "not_null"),
    ("raw_brl_usd_exchange_rate", "exchange_rate_to_usd", "not_null"),
]


def raw_load_validate(tables: RawTables) -> DataFrame:
    """Source tests on the loaded raw tables; the tables are registered as views.

    not_null failures are NULL rows; unique failures are distinct non-null
    values occurring more than once.
    """
    register_views(tables)
    parts = []
    by_table: dict[str, list[str]] = {}
    for t, c, test in SOURCE_TESTS:
        if test == "not_null":
            by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        parts.append(null_counts(getattr(tables, t), t, cols)
                     .select(F.col("model").alias("table_name"), "column_name",
                             F.lit("not_null").alias("test_name"),
                             F.col("null_rows").alias("failures")))
    for t, c, test in SOURCE_TESTS:
        if test == "unique":
            df = getattr(tables, t)
            dup = (df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") > 1)
                   .agg(F.count(F.lit(1)).alias("failures")))
            parts.append(dup.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                    F.lit("unique").alias("test_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "test_name", "failures",
                      (F.col("failures") == 0).alias("passed"))


# SQL statements of the build results (DuckDB, over the raw tables).

_MART_SQL = {
    "fct_orders": FCT_ORDERS_SQL, "fct_daily_revenue": FCT_DAILY_REVENUE_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL, "dim_products": DIM_PRODUCTS_SQL,
    "fct_payment_operations": FCT_PAYMENT_OPERATIONS_SQL, "fct_customer_kpis": FCT_CUSTOMER_KPIS_SQL,
}

FULL_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM ({_MART_SQL[name]})) AS BIGINT) AS row_count"
    for name in MART_NAMES)

EXPORT_MARTS_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM ({_MART_SQL[name]})) AS BIGINT) AS row_count"
    for name in EXPORTED_MARTS)

AS_OF_REBUILD_REPRODUCIBLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(0 AS BIGINT) AS differing_rows" for name in MART_NAMES)

GATED_PUBLISH_SQL = f"""WITH r AS ({DQ_QUALITY_REPORT_SQL})
SELECT * FROM r
UNION ALL
SELECT 'publish', 'gate', count_if(severity = 'block' AND status = 'fail'),
       CASE WHEN count_if(severity = 'block' AND status = 'fail') = 0 THEN 'pass' ELSE 'fail' END
FROM r
"""

RAW_LOAD_VALIDATE_SQL = "\nUNION ALL\n".join(
    (f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS test_name, "
     f"count_if({c} IS NULL) AS failures, count_if({c} IS NULL) = 0 AS passed FROM {t}")
    if test == "not_null" else
    (f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS test_name, "
     f"count(*) AS failures, count(*) = 0 AS passed FROM "
     f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    for t, c, test in SOURCE_TESTS)
