"""Forecast-side expressions: local time, bins and the scalar match key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcast.functions.weather import rain_class, temperature_bin

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Forecast rain is rounded up to a multiple of this step.
RAIN_STEP = 0.2


def local_time(epoch_seconds: Column, offset_seconds: Column) -> Column:
    """Wall-clock time of an epoch instant shifted by a UTC offset, as ``timestamp_ntz``.

    Independent of the session and host zone; not truncated.
    """
    seconds = (epoch_seconds + offset_seconds).cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH_NTZ))


def forecast_temperature_bin(temp: Column) -> Column:
    """Nearest multiple of 10 degrees with exact halves to the even multiple (45 -> 40)."""
    return temperature_bin(temp, halves_to_even=True)


def forecast_rain_bin(precip: Column, rule: str = "step") -> Column:
    """Forecast rain bin.

    ``"step"`` (default): rounded up to a multiple of 0.2, unbounded,
    ``ceil(precip * 5) / 5``.  ``"classes"``: the station history's three
    classes 0, 0.2 and 1, which makes forecast and history bins the same set.
    """
    if rule == "classes":
        return rain_class(precip)
    if rule != "step":
        raise ValueError("rule must be 'step' or 'classes'")
    return F.ceil(precip * F.lit(1.0 / RAIN_STEP)).cast("double") / F.lit(1.0 / RAIN_STEP)


def match_key(hour: Column, day: Column, trnd: Column, prnd: Column) -> Column:
    """Scalar key that orders conditions for nearest matching.

    ``hour*10000 + day*1000 + trnd + prnd/10`` evaluated in double in that
    order, negated when it rains (``prnd > 0``).  The sign separates wet from
    dry, then hour, weekday, temperature and rain amount follow in decreasing
    weight.  Null inputs give a null key.
    """
    key = (hour * F.lit(10000) + day * F.lit(1000)).cast("double") + trnd + prnd / F.lit(10.0)
    return F.when(prnd > F.lit(0.0), -key).otherwise(key)
