"""Dashboard data: time options, captions, labels, colour ranges, chart series, map rows.

All views work on the published prediction tables of one document, so their
inputs are bounded by the forecast horizon times the number of areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.functions.text import (
    METRIC_DISPLAY_NAMES,
    caption_time,
    chart_time_label,
    metric_label,
    option_time_label,
)
from cabcast.operators.forecast import area_number

MAP_METRICS = ["d_mile", "d_min", "d_ride", "rides"]
CHART_SERIES = ["tdry", "precip_x10", "rides", "d_hr_cab", "d_mile"]
# Colour range rules: lower and upper quantile, and a fixed lower bound for rides.
RANGE_QUANTILES = (0.05, 0.95)
RIDES_UPPER_QUANTILE = 0.99
RIDES_LOWER_BOUND = 20
NOW_LABEL = "now"


def time_options(city_forecast: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct forecast times numbered from 0 in time order; position 0 is labelled 'now'.

    ``by`` (e.g. ``["doc_id"]``) numbers several documents' times separately.
    """
    by = by or []
    times = city_forecast.select(*by, "time").distinct()
    order = Window.partitionBy(*by).orderBy("time")
    numbered = times.withColumn("pos", (F.row_number().over(order) - 1).cast("int"))
    label = F.when(F.col("pos") == 0, F.lit(NOW_LABEL)).otherwise(option_time_label(F.col("time")))
    return numbered.select(*by, "pos", "time", label.alias("label"))


def _metric_names() -> Column:
    return F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(METRIC_DISPLAY_NAMES[m]).alias("name")) for m in MAP_METRICS])


def forecast_captions(options: DataFrame) -> DataFrame:
    """One caption per (time option, map metric): 'Showing predicted $/mile for Monday, 3 PM'."""
    pairs = options.select("pos", "time", F.explode(_metric_names()).alias("m"))
    caption = F.concat(F.lit("Showing predicted "), F.col("m.name"), F.lit(" for "), caption_time(F.col("time")))
    return pairs.select("pos", F.col("m.metric").alias("metric"), caption.alias("caption"))


def metric_labels(area_forecast: DataFrame) -> DataFrame:
    """Hover text per area prediction; null when a metric is missing."""
    return area_forecast.select(
        "comm_pick", "time",
        metric_label(F.col("d_mile"), F.col("d_min"), F.col("d_ride"), F.col("rides")).alias("label"),
    )


def _long_metrics(area_forecast: DataFrame) -> DataFrame:
    return area_forecast.select(*MAP_METRICS).unpivot([], MAP_METRICS, "metric", "value")


def metric_ranges(area_forecast: DataFrame) -> DataFrame:
    """Shared colour range per map metric over all times and areas.

    ``floor(q05)`` to ``ceil(q95)``; for rides, 20 to ``ceil(q99)``, which can
    be inverted.  Quantiles are exact with linear interpolation at position
    ``p * (n - 1)`` of the sorted non-null values, interpolated as
    ``a + (b - a) * t`` below the midpoint and ``b - (b - a) * (1 - t)`` from it.
    Equal values are counted before they are shuffled, and only distinct ones
    are put in order.
    """
    values = _long_metrics(area_forecast).where(F.col("value").isNotNull() & ~F.isnan("value"))
    counted = values.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("_count"))
    w = Window.partitionBy("metric")
    ranked = counted.withColumn("_upto", F.sum("_count").over(w.orderBy("value"))).withColumn("_n", F.sum("_count").over(w))
    lo_p = F.when(F.col("metric") == "rides", F.lit(None).cast("double")).otherwise(F.lit(RANGE_QUANTILES[0]))
    hi_p = F.when(F.col("metric") == "rides", F.lit(RIDES_UPPER_QUANTILE)).otherwise(F.lit(RANGE_QUANTILES[1]))
    ranked = ranked.withColumn("_plo", lo_p).withColumn("_phi", hi_p)

    def holds(rank: Column) -> Column:
        """Whether a value stands at ``rank`` among all values in order."""
        return (F.col("_upto") - F.col("_count") <= rank) & (rank < F.col("_upto"))

    def quantile(p: Column) -> Column:
        pos = p * (F.col("_n") - 1)
        below, above = F.floor(pos), F.ceil(pos)
        t = pos - below
        a = F.max(F.when(holds(below), F.col("value")))
        b = F.max(F.when(holds(above), F.col("value")))
        t_ = F.max(F.when(holds(below), t))
        return F.when(t_ >= 0.5, b - (b - a) * (1 - t_)).otherwise(a + (b - a) * t_)

    q = ranked.groupBy("metric").agg(quantile(F.col("_plo")).alias("q_lo"), quantile(F.col("_phi")).alias("q_hi"))
    all_metrics = area_forecast.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(m) for m in MAP_METRICS])).alias("metric")
    )
    q = all_metrics.join(q, "metric", "left")
    c_min = F.when(F.col("metric") == "rides", F.lit(RIDES_LOWER_BOUND).cast("bigint")).otherwise(F.floor("q_lo").cast("bigint"))
    return q.select("metric", c_min.alias("c_min"), F.ceil("q_hi").cast("bigint").alias("c_max"))


def city_series(city_forecast: DataFrame) -> DataFrame:
    """City chart data: per time a label, temperature, rain, rain x 10, rides, $/cab-hour and $/mile."""
    return city_forecast.select(
        "time",
        chart_time_label(F.col("time")).alias("label"),
        "tdry", "precip",
        (F.col("precip") * F.lit(10.0)).alias("precip_x10"),
        "rides", "d_hr_cab", "d_mile",
    )


def city_series_long(city_forecast: DataFrame) -> DataFrame:
    """City chart data in long form: one (time, series, value) row per series; nulls kept."""
    wide = city_series(city_forecast).select("time", *CHART_SERIES)
    return wide.unpivot(["time"], CHART_SERIES, "series", "value")


def boundary_join(area_forecast: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Attach each area's polygon: comm_pick equals area_numbe read as an integer.

    The boundary table holds one row per community area, a fixed set, so the
    planner broadcasts it from its statistics.
    """
    bounds = boundaries.select(area_number(F.col("area_numbe")).alias("comm_pick"), "community", "geometry")
    return area_forecast.join(bounds, "comm_pick", "inner")


def at_position(area_forecast: DataFrame, options: DataFrame, position: int = 0) -> DataFrame:
    """Area predictions at the time of one option position (0, the earliest, by default)."""
    chosen = options.where(F.col("pos") == F.lit(position)).select("time")
    return area_forecast.join(chosen, "time", "left_semi")


def area_map_view(
    area_forecast: DataFrame,
    options: DataFrame,
    boundaries: DataFrame,
    position: int = 0,
    metric: str = "d_mile",
) -> DataFrame:
    """One row per area at the chosen time: value, label, colour range, caption and polygon."""
    if metric not in MAP_METRICS:
        raise ValueError(f"metric must be one of {MAP_METRICS}")
    snap = at_position(area_forecast, options, position)
    labelled = snap.select(
        "comm_pick", F.col(metric).alias("value"),
        metric_label(F.col("d_mile"), F.col("d_min"), F.col("d_ride"), F.col("rides")).alias("label"),
        F.lit(metric).alias("metric"),
    )
    # Range and caption are one row per metric; equi-joins on the metric keep
    # the whole view in one plan, so the shared prediction subtree is reused.
    ranges = metric_ranges(area_forecast)
    captions = forecast_captions(options.where(F.col("pos") == F.lit(position))).select("metric", "caption")
    bounds = boundaries.select(area_number(F.col("area_numbe")).alias("comm_pick"), "geometry")
    out = labelled.join(ranges, "metric").join(captions, "metric", "left").join(bounds, "comm_pick", "inner")
    return out.select("comm_pick", "value", "label", "c_min", "c_max", "caption", "geometry")
