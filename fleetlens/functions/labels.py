"""Text forms used by the dashboard and by the key-value and broker layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.schema import LIVE_KEY_PREFIX, TOPIC_PREFIX


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_label(rate: Column | str) -> Column:
    """rate x 100 rounded half up to one decimal, e.g. 0.6667 -> '66.7%'."""
    return F.format_string("%.1f%%", F.round(_col(rate) * 100.0, 1))


def seconds_label(seconds: Column | str) -> Column:
    """Seconds rounded half away from zero, e.g. 419.5 -> '420s', -2.5 -> '-3s'."""
    return F.concat(F.round(_col(seconds), 0).cast("bigint").cast("string"), F.lit("s"))


def runs_label(flaky: Column | str, total: Column | str) -> Column:
    """'flaky / total' as integers, e.g. '3 / 40'."""
    return F.concat_ws(" / ", _col(flaky).cast("string"), _col(total).cast("string"))


def short_date_label(iso_date: Column | str) -> Column:
    """'yyyy-MM-dd' text -> English short month and day, e.g. 'Mar 5'."""
    return F.date_format(F.to_date(_col(iso_date), "yyyy-MM-dd"), "MMM d")


def topic_for(platform: Column | str) -> Column:
    """Broker topic of a platform: 'fleet.events.' + lower-case platform."""
    return F.concat(F.lit(TOPIC_PREFIX), F.lower(_col(platform)))


def live_key(platform: Column | str, hardware: Column | str) -> Column:
    """Key of a pair in the live store; a NULL part is written as 'None'."""
    return F.concat(
        F.lit(LIVE_KEY_PREFIX),
        F.coalesce(_col(platform), F.lit("None")),
        F.lit(":"),
        F.coalesce(_col(hardware), F.lit("None")),
    )


def _key_rest(key: Column | str) -> Column:
    return F.substring(_col(key), len(LIVE_KEY_PREFIX) + 1, 1 << 30)


def live_key_platform(key: Column | str) -> Column:
    """Platform of a live key: its third ':'-part; NULL without the prefix."""
    k = _col(key)
    return F.when(k.startswith(LIVE_KEY_PREFIX), F.substring_index(_key_rest(k), ":", 1))


def live_key_hardware(key: Column | str) -> Column:
    """Hardware of a live key: everything after its third ':'; NULL without one."""
    k = _col(key)
    rest = _key_rest(k)
    cut = F.instr(rest, ":")
    return F.when(k.startswith(LIVE_KEY_PREFIX) & (cut > 0), F.substring(rest, cut + 1, 1 << 30))
