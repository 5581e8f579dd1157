"""Writing marts: Parquet tables and headed CSV exports."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.digest import content_digest
from ledgerlake.sources.files import COMPRESSION, HadoopFiles

COUNTS_FILE = "_counts.json"  # readers of the table skip names that start so

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
}
# NULL is written as nothing and blank text as a pair of quotes. The reader hands out its
# nullValue for nothing, so that must be a text which no cell holds.
CSV_WRITE = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
                           "ignoreTrailingWhiteSpace": "false"}
CSV_READ = CSV_OPTIONS | {"nullValue": "\0", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def write_counted(df: DataFrame, path: str, counts: Mapping[str, Column], partition_by: Sequence[str] = ()) -> dict[str, int]:
    """Replace the table at path with df; returns its number of `rows` and the given counts.

    All are observed while writing, so the data is computed once. They are kept
    beside the data, see read_counts.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in counts.items()]) \
        .write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    found = {name: int(obs.get.get(name) or 0) for name in ("rows", *counts)}
    HadoopFiles(df.sparkSession, path).create(f"{path}/{COUNTS_FILE}", json.dumps(found))
    return found


def read_counts(spark: SparkSession, path: str) -> dict[str, int]:
    """What was counted when the table at path was written."""
    return json.loads(HadoopFiles(spark, path).read_text(f"{path}/{COUNTS_FILE}"))


def write_mart(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace the table at path with df and return the number of rows written."""
    return write_counted(df, path, {}, partition_by)["rows"]


def export_csv(df: DataFrame, path: str, single_file: bool = False,
               timestamps: str = CSV_OPTIONS["timestampNTZFormat"]) -> int:
    """Write df as headed CSV (plain decimals, text IDs) and return its row count."""
    return _export(df, path, single_file, timestamps, {"rows": F.count(F.lit(1))})["rows"]


def export_csv_digested(df: DataFrame, path: str) -> dict[str, int]:
    """Write df as headed CSV; returns its content_digest, taken from the rows as they are written."""
    return _export(df, path, False, CSV_OPTIONS["timestampNTZFormat"], content_digest(df.columns))


def _export(df: DataFrame, path: str, single_file: bool, timestamps: str, counts: Mapping[str, Column]) -> dict[str, int]:
    obs = Observation()
    out = df.coalesce(1) if single_file else df
    out.observe(obs, *[c.alias(name) for name, c in counts.items()]).write.mode("overwrite") \
        .options(**CSV_WRITE).option("timestampNTZFormat", timestamps).csv(path)
    return {name: int(obs.get.get(name) or 0) for name in counts}


def read_csv_export(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the mart's schema."""
    return spark.read.schema(schema).options(**CSV_READ).csv(path)
