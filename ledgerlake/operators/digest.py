"""Comparing large tables by a digest of their rows.

The digest is the number of rows and two sums over 64-bit hashes of each row.
It depends neither on the order of the rows nor on how they are dealt out,
counts repeats, and needs one pass without a shuffle. Only tables whose digests
differ are compared row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_digest(columns: Sequence[str]) -> dict[str, Column]:
    """Aggregates that are equal for tables with the same rows, by name."""
    # a hash passes over nulls, so where these are is hashed as well
    cells = [F.col(f"`{c}`") for c in columns]
    cells += [c.isNull() for c in cells]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)"))
    return {"rows": F.count(F.lit(1)), "digest_1": total(1), "digest_2": total(2)}


def digest_of(df: DataFrame) -> dict[str, int]:
    found = df.agg(*[c.alias(name) for name, c in content_digest(df.columns).items()]).first().asDict()
    return {name: int(v or 0) for name, v in found.items()}


def differing_rows(a: DataFrame, b: DataFrame) -> int:
    """Rows that are in one table and not in the other, counting repeats."""
    if digest_of(a) == digest_of(b):
        return 0
    return a.exceptAll(b).count() + b.exceptAll(a).count()
