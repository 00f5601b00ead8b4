"""Arithmetic and classification expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Health bands of a success rate: at least 0.95 is good, at least 0.85 warn.
GOOD_RATE = 0.95
WARN_RATE = 0.85


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_true(c: Column | str) -> Column:
    """Rows where the flag is true; a NULL flag counts as false.

    ``avg(flag.cast('int'))`` would skip NULLs and shrink the denominator, so
    counts of true flags are always divided by the group's full row count.
    """
    return F.count_if(_col(c) == F.lit(True))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """True division as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """True division as a double, 0.0 when there is nothing to divide by."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def health_band(rate: Column | str) -> Column:
    """'good', 'warn' or 'bad', decided on the unrounded rate."""
    r = _col(rate)
    return F.when(r >= GOOD_RATE, "good").when(r >= WARN_RATE, "warn").otherwise("bad")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (the session time zone is pinned to UTC)."""
    return F.to_date(_col(ts))


def exact_percentile(c: Column | str, q: float) -> Column:
    """Exact continuous percentile: linear interpolation at position q*(n-1).

    NULLs are ignored and an all-NULL group gives NULL. The aggregate keeps a
    value -> count map per group and merges partial maps, so its memory grows
    with the number of distinct values in a group, not with its row count.
    """
    return F.percentile(_col(c), F.lit(q))
