"""Calendar keys of wall-clock timestamps (no zone, no daylight-saving shift)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_floor(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` down to the start of its hour (08:53 -> 08:00).

    Built from the calendar fields so the result never depends on the
    session time zone.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def iso_weekday(ts: Column) -> Column:
    """ISO weekday: Monday 1 .. Sunday 7 (``dayofweek`` would put Sunday first)."""
    return (F.weekday(ts) + 1).cast("int")


def hour_of_day(ts: Column) -> Column:
    """Hour of day 0..23."""
    return F.hour(ts).cast("int")
