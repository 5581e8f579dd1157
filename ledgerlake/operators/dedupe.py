"""Keeping one row per key.

All picks are aggregates (the max of a struct) rather than a row_number
window: an aggregate combines map-side, so a key holding a large share of the
rows is reduced on every executor before the shuffle instead of landing whole
in one task, and the pick does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest by `order`, then by the remaining columns.

    NULL sorts below any value, so a non-null ordering value wins. Rows equal
    in every column collapse to one.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ordered = list(order) + rest
    picked = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in ordered]).select(*df.columns)


def distinct_rows(df: DataFrame, near: str) -> DataFrame:
    """Rows equal in every column count once.

    The rows are dealt out by the column `near`, which is what later steps
    group and join by, so these need no shuffle of their own.
    """
    return df.repartition(near).distinct()
