"""Column expressions shared by the operators: counts, ratios, bands, labels, keys."""

from fleetlens.functions.exprs import (
    count_true,
    exact_percentile,
    health_band,
    ratio,
    ratio_or_zero,
    utc_date,
)
from fleetlens.functions.labels import (
    live_key,
    live_key_hardware,
    live_key_platform,
    percent_label,
    runs_label,
    seconds_label,
    short_date_label,
    topic_for,
)

__all__ = [
    "count_true",
    "exact_percentile",
    "health_band",
    "live_key",
    "live_key_hardware",
    "live_key_platform",
    "percent_label",
    "ratio",
    "ratio_or_zero",
    "runs_label",
    "seconds_label",
    "short_date_label",
    "topic_for",
    "utc_date",
]
