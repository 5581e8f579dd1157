"""Top-1 per group by a summed value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dominant(df: DataFrame, key: str, label: str, value: str,
             out_label: str = "dominant_label", out_value: str = "dominant_value",
             out_count: str | None = None) -> DataFrame:
    """Per key, the label with the largest summed value; ties to the first label.

    Two aggregates: sums per (key, label), then the minimum of
    (sum is NULL, -sum, label) per key, so a NULL sum ranks last. Both combine map-side, so a key with many rows is
    pre-reduced before each shuffle.
    """
    sums = df.groupBy(key, label).agg(F.sum(value).alias("_sum"))
    aggs = [F.min(F.struct(F.col("_sum").isNull().alias("none"), (-F.col("_sum")).alias("neg"),
                           F.col(label).alias("lab"))).alias("_best")]
    if out_count:
        aggs.append(F.count(F.col(label)).alias(out_count))
    best = sums.groupBy(key).agg(*aggs)
    cols = [key, F.col("_best.lab").alias(out_label), (-F.col("_best.neg")).alias(out_value)]
    if out_count:
        cols.append(F.col(out_count))
    return best.select(*cols)
