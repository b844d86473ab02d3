"""Per-trip expressions: start hour, income and capped per-mile/per-minute rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a trip start text: MM/dd/yyyy hh:mm:ss AM|PM, every field two digits
# (four for the year) on a 12-hour clock.
START_TEXT_PATTERN = r"^\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)\z"

# Rate rules: cap, guard threshold and fallback value.
MILE_CAP, MILE_GUARD, MILE_FALLBACK = 20.0, 0.2, 4.0
MINUTE_CAP, MINUTE_GUARD, MINUTE_FALLBACK = 5.0, 1.0, 1.0


def trip_hour(start_text: Column) -> Column:
    """Start of the hour a trip began, as ``timestamp_ntz``.

    Only text of the exact shape ``MM/dd/yyyy hh:mm:ss AM`` parses (12 AM is
    hour 0, 12 PM hour 12).  Anything else - empty, ISO, unpadded, impossible
    dates - gives null rather than an error.  The fields are taken by position
    and assembled with ``try_make_timestamp_ntz``, so no time zone is involved.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(start_text, pos, length).try_cast("int")

    hour12 = part(12, 2)
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(
        F.substring(start_text, 21, 2) == "PM", F.lit(12)
    ).otherwise(F.lit(0))
    return F.when(
        start_text.rlike(START_TEXT_PATTERN),
        F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), hour24, F.lit(0), F.lit(0)),
    )


def trip_income(fare: Column, tip: Column, extra: Column) -> Column:
    """Driver income of a trip: fare + tip + extra, missing parts counting 0.

    Tolls are passed through to the rider and are not income.
    """
    return F.coalesce(fare, F.lit(0.0)) + F.coalesce(tip, F.lit(0.0)) + F.coalesce(extra, F.lit(0.0))


def capped_rate(amount: Column, measure: Column, cap: float, guard: float, fallback: float) -> Column:
    """``least(amount / measure, cap)`` when ``measure > guard``, else ``fallback``.

    There is no lower cap: a negative amount gives a negative rate.
    """
    return F.when(measure > F.lit(guard), F.least(amount / measure, F.lit(cap))).otherwise(F.lit(fallback))


def rate_per_mile(total: Column, dist: Column) -> Column:
    """Income per mile, capped at 20; 4 when the trip is 0.2 miles or shorter."""
    return capped_rate(total, F.coalesce(dist, F.lit(0.0)), MILE_CAP, MILE_GUARD, MILE_FALLBACK)


def rate_per_minute(total: Column, dur_seconds: Column) -> Column:
    """Income per driving minute, capped at 5; 1 when the trip lasted at most one second."""
    dur = F.coalesce(dur_seconds, F.lit(0.0))
    return F.when(dur > F.lit(MINUTE_GUARD), F.least(total / (dur / F.lit(60.0)), F.lit(MINUTE_CAP))).otherwise(
        F.lit(MINUTE_FALLBACK)
    )
