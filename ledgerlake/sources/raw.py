"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.sources.files import HadoopFiles
from ledgerlake.sources.schemas import ALL_TABLES
from ledgerlake.sources.sinks import CSV_READ


def read_raw(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Load one raw table with an explicit schema, never inferring types.

    Parquet is read with the schema as its read schema, so only the declared
    columns are scanned and filters are pushed to the files. A headed CSV
    (fmt='csv' or a .csv path) is parsed with the same schema; a byte-order
    mark and CRLF line ends are accepted.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_READ).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path)
    return reader.format(fmt).load(path)


@dataclass
class RawTables:
    """The raw inputs of one build, as lazily read DataFrames."""

    raw_orders: DataFrame
    raw_customers: DataFrame
    raw_order_items: DataFrame
    raw_payments: DataFrame
    raw_products: DataFrame
    raw_brl_usd_exchange_rate: DataFrame
    fx_payloads: DataFrame | None = None
    category_translation: DataFrame | None = None

    def replace(self, **frames: DataFrame) -> "RawTables":
        values = dict(self.__dict__)
        values.update(frames)
        return RawTables(**values)


def table_path(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    """Where a table lies under a folder, in any store that Spark reads, and its format.

    Looked for in this order: <name>.parquet, <name>.csv, and a folder <name>
    of Parquet or CSV files.
    """
    jvm, base = spark.sparkContext._jvm, source_dir.rstrip("/")
    path = jvm.org.apache.hadoop.fs.Path
    store = path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for fmt in ("parquet", "csv"):
        if store.exists(path(f"{base}/{name}.{fmt}")):
            return f"{base}/{name}.{fmt}", fmt
    folder = f"{base}/{name}"
    headed = store.exists(path(folder)) and any(
        f.getPath().getName().lower().endswith((".csv", ".csv.gz")) for f in store.listStatus(path(folder)))
    return folder, "csv" if headed else "parquet"


def load_tables(spark: SparkSession, source_dir: str) -> RawTables:
    """Read every raw table under source_dir with its declared schema.

    The rate responses and category names, which few jobs need, may be missing.
    """
    frames, files = {}, HadoopFiles(spark, source_dir)
    for name, schema in ALL_TABLES.items():
        path, fmt = table_path(spark, source_dir, name)
        if name.startswith("raw_") or files.exists(path):
            frames[name] = read_raw(spark, path, schema, fmt)
    return RawTables(**frames)


def register_views(tables: RawTables) -> None:
    """Expose each loaded table to SQL under its own name."""
    for name, df in tables.__dict__.items():
        if df is not None:
            df.createOrReplaceTempView(name)


STAGING_VIEWS = ("stg_orders", "stg_customers", "stg_payments", "stg_order_items", "stg_products",
                 "stg_brl_usd_exchange_rate")


def register_staging_views(models) -> dict[str, DataFrame]:
    """Expose the staging models of a build to SQL, each under its own name, without storing them."""
    views = {name: getattr(models, name) for name in STAGING_VIEWS}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
