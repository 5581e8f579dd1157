"""Exact interpolated quantiles without gathering every value in one task.

Spark's exact `percentile` aggregate merges a map of all distinct values in a
single final task. Here the distinct values are first counted (a map-side
combined aggregate), cut into value buckets at approximate quantiles of the
distinct values, and counted per bucket. Only the per-bucket totals (one
number per bucket) reach the driver, which finds the buckets holding the
required ranks; the exact values at those ranks are then picked from those
few buckets. The bucket count follows the number of distinct values, so no
task sorts more than about max_values_per_task of them.

With n values sorted ascending and h = (n - 1) * p, the cut is x[floor(h)] +
(h - floor(h)) * (x[ceil(h)] - x[floor(h)]). Written so, equal neighbours give
exactly their value, and nobody at a cut falls below it.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_of(v: Column, bounds: list[float], lo: int = 0, hi: int | None = None) -> Column:
    """Number of bounds at or below v (0..len(bounds)), as a balanced comparison tree.

    Each row takes about log2(len(bounds)) comparisons.
    """
    hi = len(bounds) if hi is None else hi
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(v < F.lit(bounds[mid]), _bucket_of(v, bounds, lo, mid)) \
        .otherwise(_bucket_of(v, bounds, mid + 1, hi))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                    max_values_per_task: int = 1_000_000) -> list[float | None]:
    """Exact interpolated quantiles of a numeric column (NULLs ignored).

    The distinct values are cut into ceil(distinct / max_values_per_task)
    buckets, so the final pick never sorts more than about that many distinct
    values in one task; small inputs need no bucketing at all.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    # The distinct-value counts feed three small jobs; keep them instead of
    # recomputing the input plan for each (spills to disk when large).
    hist = values.groupBy("v").agg(F.count(F.lit(1)).alias("c")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        distinct = hist.count()
        buckets = max(1, -(-distinct // max_values_per_task))
        return _select(hist, probs, buckets)
    finally:
        hist.unpersist()


def _select(hist: DataFrame, probs: Sequence[float], buckets: int) -> list[float | None]:
    bounds: list[float] = []
    if buckets > 1:
        probs_b = [i / buckets for i in range(1, buckets)]
        bounds = sorted(set(b for b in hist.approxQuantile("v", probs_b, 1.0 / (4 * buckets))
                            if b is not None and not math.isnan(b)))
    keyed = hist.withColumn("b", _bucket_of(F.col("v"), bounds))
    totals = {r["b"]: r["n"] for r in keyed.groupBy("b").agg(F.sum("c").alias("n")).collect()}
    order = sorted(totals)
    starts, acc = [], 0
    for b in order:
        starts.append(acc)
        acc += totals[b]
    n = acc
    if n == 0:
        return [None for _ in probs]
    positions = [(n - 1) * p for p in probs]
    ranks = sorted({int(math.floor(h)) for h in positions} | {int(math.ceil(h)) for h in positions})
    wanted = {}
    for r in ranks:
        i = bisect.bisect_right(starts, r) - 1
        wanted.setdefault(order[i], []).append(r - starts[i])
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (keyed.where(F.col("b").isin(*wanted))
              .withColumn("upto", F.sum("c").over(w))
              .withColumn("from", F.col("upto") - F.col("c")))
    conds = [(F.col("b") == b) & (F.col("from") <= k) & (F.col("upto") > k)
             for b, ks in wanted.items() for k in ks]
    rows = picked.where(_any(conds)).select("b", "v", "from", "upto").collect()
    local = {}
    for row in rows:
        for k in wanted[row["b"]]:
            if row["from"] <= k < row["upto"]:
                local[(row["b"], k)] = row["v"]
    at = {}
    for r in ranks:
        i = bisect.bisect_right(starts, r) - 1
        at[r] = local[(order[i], r - starts[i])]
    out = []
    for h in positions:
        lo, hi = int(math.floor(h)), int(math.ceil(h))
        out.append(at[lo] if lo == hi else at[lo] + (h - lo) * (at[hi] - at[lo]))
    return out


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
