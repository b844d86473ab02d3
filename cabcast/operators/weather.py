"""Station weather: selection and hourly condition bins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.calendar import hour_floor, hour_of_day, iso_weekday
from cabcast.functions.weather import rain_class, temperature_bin

# The city station and its routine hourly report type (compared exactly).
CITY_STATION = "72534014819"
ROUTINE_REPORT = "FM-15"


def weather_select(weather: DataFrame, station: str = CITY_STATION, report: str = ROUTINE_REPORT) -> DataFrame:
    """Routine reports of one station: date, tdry and precip (missing rain is 0)."""
    return weather.where((F.col("station") == station) & (F.col("report") == report)).select(
        "date", "tdry", F.coalesce(F.col("precip"), F.lit(0.0)).alias("precip")
    )


def with_temperature_bin(weather: DataFrame) -> DataFrame:
    return weather.withColumn("trnd", temperature_bin(F.col("tdry")))


def with_rain_class(weather: DataFrame) -> DataFrame:
    return weather.withColumn("precip", F.coalesce(F.col("precip"), F.lit(0.0))).withColumn(
        "prnd", rain_class(F.col("precip"))
    )


def with_calendar_keys(weather: DataFrame, ts: str = "date") -> DataFrame:
    return (
        weather.withColumn("timernd", hour_floor(F.col(ts)))
        .withColumn("day", iso_weekday(F.col(ts)))
        .withColumn("hour", hour_of_day(F.col(ts)))
    )


def binned_weather(weather: DataFrame, station: str = CITY_STATION, report: str = ROUTINE_REPORT) -> DataFrame:
    """One row per kept report: timernd, day, hour, trnd, prnd.

    Two reports in one hour give two rows; the history counts both.
    """
    kept = weather_select(weather, station, report)
    return kept.select(
        hour_floor(F.col("date")).alias("timernd"),
        iso_weekday(F.col("date")).alias("day"),
        hour_of_day(F.col("date")).alias("hour"),
        temperature_bin(F.col("tdry")).alias("trnd"),
        rain_class(F.col("precip")).alias("prnd"),
    )
