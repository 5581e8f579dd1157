"""Reading text tables, and the small steps that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import new_run_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder, through Spark's own reader."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame once to the cluster's shared folder and read it back.

    Later steps read the files instead of repeating the work, and losing an
    executor costs no more than reading them again.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def with_columns(batch: pa.RecordBatch, keep: list[str], **added: pa.Array) -> pa.RecordBatch:
    """The kept columns of a batch followed by new ones."""
    return pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + list(added.values()),
                                      names=keep + list(added))


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most `rows` rows, which bounds the memory of one step."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
