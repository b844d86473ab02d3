"""Display texts: hover labels, captions and time labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map metrics and their display names.
METRIC_DISPLAY_NAMES = {
    "d_mile": "$/mile",
    "d_min": "$/driving minute",
    "d_ride": "$/ride",
    "rides": "rides/hour",
}


def metric_label(d_mile: Column, d_min: Column, d_ride: Column, rides: Column) -> Column:
    """Hover text such as ``<br>$6.00/mile<br>$1.20/minute<br>$12.00/ride<br>1,234 rides/hour``.

    ``format_number`` rounds the exact binary value half to even and adds
    thousands separators.  Null when any metric is missing.
    """
    return F.concat(
        F.lit("<br>$"), F.format_number(d_mile, 2),
        F.lit("/mile<br>$"), F.format_number(d_min, 2),
        F.lit("/minute<br>$"), F.format_number(d_ride, 2),
        F.lit("/ride<br>"), F.format_number(rides, 0),
        F.lit(" rides/hour"),
    )


def option_time_label(ts: Column) -> Column:
    """Short selector label such as ``Mon 3 PM``."""
    return F.date_format(ts, "EEE h a")


def caption_time(ts: Column) -> Column:
    """Caption time such as ``Monday, 3 PM`` (minutes are not shown)."""
    return F.date_format(ts, "EEEE, h a")


def chart_time_label(ts: Column) -> Column:
    """Chart label such as ``Jan 6, 3 PM``."""
    return F.date_format(ts, "MMM d, h a")
