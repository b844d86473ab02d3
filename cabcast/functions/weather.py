"""Weather bins of the history side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rain classes of a station report, in inches over the past hour.
NO_RAIN, LIGHT_RAIN, HEAVY_RAIN = 0.0, 0.2, 1.0
LIGHT_RAIN_LIMIT = 0.2


def temperature_bin(tdry: Column, halves_to_even: bool = False) -> Column:
    """Nearest multiple of 10 degrees.

    Exact halves go away from zero (45 -> 50, -5 -> -10), the station-history
    rule; with ``halves_to_even`` they go to the even multiple (45 -> 40), the
    forecast-side rule.
    """
    if halves_to_even:
        return F.bround(tdry, -1)
    return F.round(tdry / F.lit(10.0)) * F.lit(10.0)


def rain_class(precip: Column) -> Column:
    """0 for no rain, 0.2 for 0 < rain <= 0.2, 1 for anything else (negatives too).

    A missing amount counts as no rain.
    """
    p = F.coalesce(precip, F.lit(0.0))
    return (
        F.when(p == F.lit(0.0), F.lit(NO_RAIN))
        .when((p > F.lit(0.0)) & (p <= F.lit(LIGHT_RAIN_LIMIT)), F.lit(LIGHT_RAIN))
        .otherwise(F.lit(HEAVY_RAIN))
    )
