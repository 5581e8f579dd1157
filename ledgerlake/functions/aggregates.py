"""Aggregate helpers: ordered picks and percentiles.

Every helper is a built-in aggregate, so Spark splits it into a map-side
partial and a final merge: a hot group is combined on each executor before it
is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.scalar import col


def arg_max_payment(label: Column | str, value: Column | str, sequence: Column | str) -> Column:
    """Label of the largest value; NULL values rank last; ties go to the lowest
    sequence, then the alphabetically first label.

    Expressed as the minimum of a struct so the pick is a plain aggregate that
    combines map-side, and deterministic whatever the row order.
    """
    v = col(value)
    key = F.struct(v.isNull().alias("v_null"), (-v).alias("neg_v"),
                   col(sequence).alias("seq"), col(label).alias("label"))
    return F.min(key).getField("label")


def approx_percentiles(value: Column | str, probs: Sequence[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna percentiles with rank error at most 1/accuracy of n."""
    return F.percentile_approx(col(value), F.array(*[F.lit(p) for p in probs]), accuracy)
