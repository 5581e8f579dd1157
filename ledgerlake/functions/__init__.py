"""Scalar and aggregate column helpers."""

from ledgerlake.functions.aggregates import approx_percentiles, arg_max_payment
from ledgerlake.functions.scalar import (convert_currency, days_between, exact_mean, flag,
                                         month_start, normalize_label, pct, rounded_ratio,
                                         surrogate_key, tier, trim_space, year_start)
from ledgerlake.functions.types import MONEY, RATE

__all__ = [
    "MONEY", "RATE", "approx_percentiles", "arg_max_payment", "convert_currency",
    "days_between", "exact_mean", "flag", "month_start",
    "normalize_label", "pct", "rounded_ratio", "surrogate_key", "tier", "trim_space",
    "year_start",
]
