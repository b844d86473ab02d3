"""History: hourly metrics labelled with the hour's weather, averaged per condition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONDITION_KEYS = ["trnd", "prnd", "day", "hour"]
JOINED_METRICS = ["taxis", "d_hr_cab", "avg_permile", "avg_permin", "rides", "avg_perride"]


def hourly_weather_join(hourly: DataFrame, binned: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Inner join of hourly metrics to binned weather on the hour.

    Hours without a report and null hours vanish; two reports in one hour
    duplicate the row.  The weather side is one station's reports and stays
    far below the broadcast threshold, so Catalyst plans a broadcast hash join
    from its statistics; should it ever grow past the threshold the planner
    falls back to a sort-merge join on its own.
    """
    group_cols = group_cols or []
    joined = hourly.join(binned, hourly["startrnd"] == binned["timernd"], "inner")
    return joined.select(
        *[hourly[c] for c in group_cols],
        hourly["startrnd"],
        *[binned[c] for c in CONDITION_KEYS],
        *[hourly[c] for c in JOINED_METRICS],
    )


def history_by_condition(joined: DataFrame, by_area: bool) -> DataFrame:
    """Unweighted mean of the joined hourly metrics per condition (and area).

    Each joined hour counts once whatever its ride count; hours without trips
    are absent, not zero.  Null keys are groups.  ``avged_over`` is the number
    of joined rows behind each mean.
    """
    keys = CONDITION_KEYS + (["comm_pick"] if by_area else [])
    return joined.groupBy(*keys).agg(
        F.avg("taxis").alias("taxis"),
        F.avg("d_hr_cab").alias("d_hr_cab"),
        F.avg("avg_permile").alias("d_mile"),
        F.avg("avg_permin").alias("d_min"),
        F.avg("rides").alias("rides"),
        F.avg("avg_perride").alias("d_ride"),
        F.count(F.lit(1)).alias("avged_over"),
    )
