"""Trip cleaning and hourly cab metrics.

The hourly metrics are built in two steps.  Cleaned trips are first reduced to
one row per (hour, area, cab) holding sums and counts; that reduction runs
map-side before any shuffle, so a cab id or an hour that holds a large share of
all trips collapses to a handful of rows per task.  The city and area grains are
then finished from those partial rows.  The history deals its trips by hour and
cab instead, so that no task holds a whole busy hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.trips import rate_per_mile, rate_per_minute, trip_hour, trip_income

# Billed totals at or above this are treated as data-entry outliers.
TOTAL_LIMIT = 500.0
METRIC_INPUT_COLUMNS = ["taxi", "start_str", "comm_pick", "dur", "dist", "fare", "tip", "extra"]
ZERO_WHEN_MISSING = ["fare", "tip", "extra", "dur", "dist"]
HOURLY_COLUMNS = ["taxis", "sum_fares", "avg_permile", "avg_permin", "rides", "d_hr_cab", "avg_perride"]


def keep_billed_below(trips: DataFrame, limit: float = TOTAL_LIMIT) -> DataFrame:
    """Trips whose billed total is below ``limit``; a missing total is dropped too."""
    return trips.where(F.col("trip_tot") < F.lit(limit))


def trip_filter(trips: DataFrame, limit: float = TOTAL_LIMIT) -> DataFrame:
    """Kept trips projected to the eight fields the income metrics use."""
    return keep_billed_below(trips, limit).select(*METRIC_INPUT_COLUMNS)


def fill_trip_nulls(trips: DataFrame) -> DataFrame:
    """Missing money, duration and distance become 0; cab and area stay as they are."""
    return trips.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ZERO_WHEN_MISSING})


def clean_trips(trips: DataFrame, limit: float = TOTAL_LIMIT) -> DataFrame:
    """Cleaned per-trip table: id, taxi, comm_pick, startrnd, total, permile, permin."""
    kept = fill_trip_nulls(keep_billed_below(trips, limit))
    total = trip_income(F.col("fare"), F.col("tip"), F.col("extra"))
    return kept.select(
        "id", "taxi", "comm_pick",
        trip_hour(F.col("start_str")).alias("startrnd"),
        total.alias("total"),
        rate_per_mile(total, F.col("dist")).alias("permile"),
        rate_per_minute(total, F.col("dur")).alias("permin"),
    )


def _per_cab(clean: DataFrame) -> DataFrame:
    return clean.groupBy("startrnd", "comm_pick", "taxi").agg(
        F.sum("total").alias("sum_total"),
        F.sum("permile").alias("sum_permile"),
        F.sum("permin").alias("sum_permin"),
        F.count(F.lit(1)).alias("rides"),
    )


def cab_hour_partials(clean: DataFrame) -> DataFrame:
    """One row per (startrnd, comm_pick, taxi) with mergeable sums and the ride count.

    Null hours, areas and cabs are groups of their own.  The result is
    repartitioned on ``startrnd`` so that both grains can be finished without
    another exchange.
    """
    return _per_cab(clean).repartition("startrnd")


def cab_known_hour_partials(clean: DataFrame) -> DataFrame:
    """One row per (startrnd, comm_pick, taxi) of the trips whose start hour is known, dealt by hour and cab.

    This is the one exchange of whole trips: cabs rarely make two trips in an
    hour and area, so grouping before it saves little.  A busy hour is spread
    over its cabs.  As all of a cab's hour is in one place, both grains finish
    with partial sums and counts that add up.  The history has no use for trips
    without an hour.
    """
    return _per_cab(clean.where(F.col("startrnd").isNotNull()).repartition("startrnd", "taxi"))


def _finish(grouped_sums: DataFrame, keys: list[str]) -> DataFrame:
    """From per-cab sums grouped by ``keys`` to the hourly metric columns."""
    out = grouped_sums.groupBy(*keys).agg(
        F.count("taxi").alias("taxis"),
        F.sum("sum_total").alias("sum_fares"),
        (F.sum("sum_permile") / F.sum("rides")).alias("avg_permile"),
        (F.sum("sum_permin") / F.sum("rides")).alias("avg_permin"),
        F.sum("rides").alias("rides"),
    )
    return with_hourly_ratios(out).select(*keys, *HOURLY_COLUMNS)


def with_hourly_ratios(hourly: DataFrame) -> DataFrame:
    """Add ``d_hr_cab = sum_fares / taxis`` (null for no cabs) and ``avg_perride = sum_fares / rides``."""
    return hourly.withColumn("d_hr_cab", F.try_divide("sum_fares", "taxis")).withColumn(
        "avg_perride", F.try_divide("sum_fares", "rides")
    )


def hourly_area_metrics(partials: DataFrame) -> DataFrame:
    """Metrics per (startrnd, comm_pick).  Each partial row is one distinct cab of the group."""
    return _finish(partials, ["startrnd", "comm_pick"])


def hourly_city_metrics(partials: DataFrame) -> DataFrame:
    """Metrics per startrnd over all areas; a cab active in several areas counts once."""
    per_cab = partials.groupBy("startrnd", "taxi").agg(
        F.sum("sum_total").alias("sum_total"),
        F.sum("sum_permile").alias("sum_permile"),
        F.sum("sum_permin").alias("sum_permin"),
        F.sum("rides").alias("rides"),
    )
    return _finish(per_cab, ["startrnd"])


def hourly_city_metrics_approx(clean: DataFrame, precision: int = 14) -> DataFrame:
    """City metrics with a sketch-based estimate of the distinct cabs per hour.

    Only the cab count is approximate: a HyperLogLog sketch of 2^``precision``
    registers, which is exact for small hours and within about 1% for large
    ones.  Sums, means and ride counts are exact.  This skips the
    per-cab pre-aggregation, so it is one shuffle of sketch buffers.
    """
    out = clean.groupBy("startrnd").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("taxi", precision)), F.lit(0)).cast("double").alias("taxis"),
        F.sum("total").alias("sum_fares"),
        F.avg("permile").alias("avg_permile"),
        F.avg("permin").alias("avg_permin"),
        F.count(F.lit(1)).alias("rides"),
    )
    return with_hourly_ratios(out).select("startrnd", *HOURLY_COLUMNS)
