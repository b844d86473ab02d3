"""Dashboard views over the latest document's predictions.

``dashboard`` reads the published prediction tables and nothing else; the named
queries derive the same tables from the raw inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcast.operators import views as V
from cabcast.plans import forecast as FP
from cabcast.schemas import AREA_BOUNDS
from cabcast.sources.files import read_table
from cabcast.sources.store import TableStore

DASHBOARD = T.StructType([T.StructField(name, kind) for name, kind in [
    ("pos", T.IntegerType()), ("time", T.TimestampNTZType()), ("series", T.StringType()), ("comm_pick", T.IntegerType()),
    ("value", T.DoubleType()), ("label", T.StringType()), ("c_min", T.LongType()), ("c_max", T.LongType()),
    ("caption", T.StringType()), ("geometry", T.StringType())]])
DEFAULT_POSITION = 0
DEFAULT_METRIC = "d_mile"


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_bounds", AREA_BOUNDS)


def _city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    hours, city_h, _ = FP.latest_inputs(spark, data_dir, grains=("city",))
    return FP.forecast_tables(hours, city_h, None, grains=("city",))[0]


def _times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city forecast's times without computing it: every hour of the latest document with a match key."""
    hours = FP.latest_hours(FP.valid_docs(spark, data_dir))
    return hours.where(hours["crit"].isNotNull()).select("time")


def _area_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    hours, _, area_h = FP.latest_inputs(spark, data_dir, grains=("area",))
    return FP.forecast_tables(hours, None, area_h, grains=("area",))[1]


def dashboard(
    published: TableStore, boundaries: DataFrame, position: int = DEFAULT_POSITION, metric: str = DEFAULT_METRIC,
) -> DataFrame:
    """All that one dashboard refresh shows, from the newest published pair of forecast tables alone.

    ``view`` names a row's part: ``times`` (the selectable times), ``city``
    (the chart) or ``map`` (the areas at the chosen time).  Columns that a part
    doesn't have are null.
    """
    tables = published.read_many([FP.CITY_FORECAST_TABLE, FP.AREA_FORECAST_TABLE])
    city = tables[FP.CITY_FORECAST_TABLE]
    options = V.time_options(city)
    chosen = options.select(F.col("pos").alias("at"), "time")
    areas = V.area_map_view(tables[FP.AREA_FORECAST_TABLE], options, boundaries, position, metric)
    parts = {
        "times": options,
        "city": V.city_series_long(city),
        "map": areas.withColumn("series", F.lit(metric)).withColumn("at", F.lit(position)).join(chosen, "at"),
    }
    return reduce(DataFrame.unionByName, [
        part.select(F.lit(view).alias("view"), *[
            (F.col(c.name) if c.name in part.columns else F.lit(None)).cast(c.dataType).alias(c.name) for c in DASHBOARD.fields])
        for view, part in parts.items()])


def time_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable forecast times in order; the first is labelled 'now'."""
    return V.time_options(_times(spark, data_dir))


def forecast_caption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map caption for every time option and map metric."""
    return V.forecast_captions(V.time_options(_times(spark, data_dir)))


def metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hover text of every area prediction."""
    return V.metric_labels(_area_forecast(spark, data_dir))


def metric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared colour range of each map metric."""
    return V.metric_ranges(_area_forecast(spark, data_dir))


def city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """City forecast chart data, one row per time."""
    return V.city_series(_city_forecast(spark, data_dir))


def city_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """City forecast chart data, one row per time and series."""
    return V.city_series_long(_city_forecast(spark, data_dir))


def boundary_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area predictions with their boundary polygon."""
    area = _area_forecast(spark, data_dir)
    joined = V.boundary_join(area, load_boundaries(spark, data_dir))
    return joined.select("comm_pick", "time", "community", "geometry")


def area_snapshot(spark: SparkSession, data_dir: str, position: int = DEFAULT_POSITION) -> DataFrame:
    """Area predictions at one time option (the earliest by default)."""
    area = _area_forecast(spark, data_dir)
    snap = V.at_position(area, V.time_options(_times(spark, data_dir)), position)
    return snap.select("comm_pick", "time", "taxis", "d_hr_cab", "d_mile", "d_min", "rides", "d_ride", "avged_over")


def area_map_view(
    spark: SparkSession, data_dir: str, position: int = DEFAULT_POSITION, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Map rows for one time option and metric: value, label, colour range, caption, polygon."""
    area = _area_forecast(spark, data_dir)
    options = V.time_options(_times(spark, data_dir))
    return V.area_map_view(area, options, load_boundaries(spark, data_dir), position, metric)
