"""Build parameters shared by the marts and checks."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class BuildConfig:
    """Parameters of one build.

    as_of pins every clock-dependent value (customer tenure, freshness), so a
    rebuild with the same as_of reproduces the same tables. The thresholds
    default to the values the marts are specified with.
    """

    as_of: dt.datetime | None = None
    currency: str = "BRL"
    approval_sla_days: int = 2
    freshness_warn_hours: float = 24.0
    freshness_error_hours: float = 48.0
    anomaly_z: float = 3.0
    percentiles: tuple[float, ...] = field(default=(0.25, 0.5, 0.75, 0.9))
