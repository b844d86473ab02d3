"""History build: raw trips and weather to the city and area history tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions import trips as TF
from cabcast.operators import history as H
from cabcast.operators import trips as TR
from cabcast.operators import weather as W
from cabcast.schemas import AREA_HISTORY, CITY_HISTORY, METRIC_NAMES, TRIPS, WEATHER_USED
from cabcast.sources.files import read_table, scan_prefix, sidecar_schema
from cabcast.sources.periods import PeriodStore
from cabcast.sources.store import TableStore, default_store_root

# Trip objects are the keys under this prefix ending in lower-case '.csv'.
TRIP_PREFIX, TRIP_SUFFIX = "taxi", ".csv"
WEATHER_PREFIX = "weather"
# The object replaced by a fresh download of the current year.
REFRESHED_PERIOD = "taxi/trips_2020.csv"
CITY_TABLE, AREA_TABLE = "cityhistory", "areahistory"
HISTORY_COLUMNS = ["grain", "comm_pick", "trnd", "prnd", "day", "hour", *METRIC_NAMES]
CITY_COLUMNS = [f.name for f in CITY_HISTORY.fields]
AREA_COLUMNS = [f.name for f in AREA_HISTORY.fields]


def load_trips(spark: SparkSession, data_dir: str, table: str = "trips") -> DataFrame:
    return read_table(spark, data_dir, table, TRIPS)


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs", WEATHER_USED)


def trip_objects(trips: DataFrame, prefix: str = TRIP_PREFIX, suffix: str = TRIP_SUFFIX) -> DataFrame:
    """Trip rows read from objects whose key starts with ``prefix`` and ends with ``suffix``."""
    key = F.col("src_key")
    return trips.where(key.startswith(prefix) & key.endswith(suffix))


def hourly_partials(trips: DataFrame) -> DataFrame:
    return TR.cab_hour_partials(TR.clean_trips(trips))


def known_hour_partials(trips: DataFrame) -> DataFrame:
    return TR.cab_known_hour_partials(TR.clean_trips(trips))


def history_tables(trips: DataFrame, weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(city history, area history) from trip rows and weather reports, lazily."""
    return history_from_partials(known_hour_partials(trips), weather)


def history_from_partials(partials: DataFrame, weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(city history, area history) from per-cab hourly partials and weather reports."""
    binned = W.binned_weather(weather)
    area = H.history_by_condition(
        H.hourly_weather_join(TR.hourly_area_metrics(partials), binned, ["comm_pick"]), by_area=True
    )
    city = H.history_by_condition(H.hourly_weather_join(TR.hourly_city_metrics(partials), binned), by_area=False)
    return city.select(*CITY_COLUMNS), area.select(*AREA_COLUMNS)


def history_union(city: DataFrame, area: DataFrame) -> DataFrame:
    """Both grains in one frame: ``grain`` is 'city' or 'area'; city rows have a null area."""
    c = city.select(F.lit("city").alias("grain"), F.lit(None).cast("string").alias("comm_pick"), *city.columns)
    a = area.select(F.lit("area").alias("grain"), *area.columns)
    return c.unionByName(a).select(*HISTORY_COLUMNS)


def stored_history(
    spark: SparkSession, data_dir: str, grains: tuple[str, ...] = ("city", "area"),
) -> tuple[DataFrame | None, DataFrame | None]:
    """(city history, area history) built once into a fresh store and read from it; a grain not asked for is None.

    Matching within areas uses the history several times; stored, it costs one
    read of the trips however often it is used.
    """
    store = TableStore(spark, default_store_root(spark, "history"))
    trips, weather = trip_objects(load_trips(spark, data_dir)), load_weather(spark, data_dir)
    if len(grains) > 1:
        write_history(store, trips, weather)
        return read_history(store)
    city, area = history_tables(trips, weather)
    store.replace({CITY_TABLE: city} if "city" in grains else {AREA_TABLE: area})
    return (store.read(CITY_TABLE), None) if "city" in grains else (None, store.read(AREA_TABLE))


def write_history(store: TableStore, trips: DataFrame, weather: DataFrame) -> str:
    """Replace both stored history tables together; returns the run id.

    The per-cab hourly partials feed both grains, so they are persisted for
    the two writes and released afterwards.
    """
    partials = known_hour_partials(trips).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        city, area = history_from_partials(partials, weather)
        return store.replace({AREA_TABLE: area, CITY_TABLE: city})
    finally:
        partials.unpersist()


def read_history(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """(city history, area history) as stored."""
    tables = store.read_many([CITY_TABLE, AREA_TABLE])
    return tables[CITY_TABLE], tables[AREA_TABLE]


def run_history_build(spark: SparkSession, data_dir: str, store: TableStore) -> None:
    """Entry job: read trip objects and weather with declared schemas and replace both history tables."""
    write_history(store, trip_objects(load_trips(spark, data_dir)), load_weather(spark, data_dir))


def run_history_from_csv(
    spark: SparkSession, root: str, trip_sidecar: str, weather_sidecar: str, store: TableStore, line_breaks: bool = False,
    in_parts: bool = False,
) -> str:
    """Entry job: build both history tables from the raw CSV objects under ``root``.

    The sidecar files give the names and types of the objects' fields (see
    ``cabcast.sources.files.sidecar_schema``), and ``scan_prefix`` there explains
    ``line_breaks`` and ``in_parts``.
    """
    trips = scan_prefix(spark, root, TRIP_PREFIX, sidecar_schema(spark, trip_sidecar), TRIP_SUFFIX, line_breaks, in_parts)
    weather = scan_prefix(spark, root, WEATHER_PREFIX, sidecar_schema(spark, weather_sidecar), TRIP_SUFFIX, line_breaks, in_parts)
    return write_history(store, trips, weather)


# ---------------------------------------------------------------- named queries

def trip_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips billed below 500 dollars, projected to the eight metric inputs."""
    return TR.trip_filter(load_trips(spark, data_dir))


def trip_fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with missing money, duration and distance set to 0."""
    filled = TR.fill_trip_nulls(load_trips(spark, data_dir))
    return filled.select("id", "taxi", "comm_pick", "fare", "tip", "extra", "dur", "dist")


def trip_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's start text and the start of the hour it names (null when malformed)."""
    t = load_trips(spark, data_dir)
    return t.select("id", "start_str", TF.trip_hour(F.col("start_str")).alias("startrnd"))


def trip_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's driver income, fare + tip + extra."""
    t = load_trips(spark, data_dir)
    return t.select("id", TF.trip_income(F.col("fare"), F.col("tip"), F.col("extra")).alias("total"))


def rate_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's income per mile (capped, with the short-trip fallback)."""
    t = load_trips(spark, data_dir)
    total = TF.trip_income(F.col("fare"), F.col("tip"), F.col("extra"))
    return t.select("id", TF.rate_per_mile(total, F.col("dist")).alias("permile"))


def rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's income per driving minute (capped, with the one-second fallback)."""
    t = load_trips(spark, data_dir)
    total = TF.trip_income(F.col("fare"), F.col("tip"), F.col("extra"))
    return t.select("id", TF.rate_per_minute(total, F.col("dur")).alias("permin"))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned per-trip table."""
    return TR.clean_trips(load_trips(spark, data_dir))


def weather_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routine hourly reports of the city station: date, tdry, precip."""
    return W.weather_select(load_weather(spark, data_dir))


def temperature_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report with its temperature bin."""
    w = load_weather(spark, data_dir)
    return W.with_temperature_bin(w).select("station", "date", "report", "tdry", "trnd")


def rain_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report with its rain class."""
    w = load_weather(spark, data_dir)
    return W.with_rain_class(w).select("station", "date", "report", "precip", "prnd")


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report with its hour bucket, ISO weekday and hour of day."""
    w = load_weather(spark, data_dir)
    return W.with_calendar_keys(w).select("station", "date", "report", "timernd", "day", "hour")


def binned_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The binned hourly weather of the city station."""
    return W.binned_weather(load_weather(spark, data_dir))


def hourly_area_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cab activity and income per hour and pickup area, over every trip row."""
    return TR.hourly_area_metrics(hourly_partials(load_trips(spark, data_dir)))


def hourly_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cab activity and income per hour over the whole city, over every trip row."""
    return TR.hourly_city_metrics(hourly_partials(load_trips(spark, data_dir)))


def hourly_city_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """City hourly metrics with an approximate distinct-cab count."""
    return TR.hourly_city_metrics_approx(TR.clean_trips(load_trips(spark, data_dir)))


def _both_grains(partials: DataFrame) -> tuple[DataFrame, DataFrame]:
    city = TR.hourly_city_metrics(partials).withColumn("grain", F.lit("city")).withColumn(
        "comm_pick", F.lit(None).cast("string")
    )
    area = TR.hourly_area_metrics(partials).withColumn("grain", F.lit("area"))
    return city, area


def hourly_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollars per cab-hour and per ride, per hour city-wide and per hour and area."""
    city, area = _both_grains(hourly_partials(load_trips(spark, data_dir)))
    cols = ["grain", "startrnd", "comm_pick", "d_hr_cab", "avg_perride"]
    return city.select(*cols).unionByName(area.select(*cols))


def hourly_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics of both grains with the hour's binned weather."""
    city, area = _both_grains(hourly_partials(load_trips(spark, data_dir)))
    binned = W.binned_weather(load_weather(spark, data_dir))
    out = []
    for grain_df in (city, area):
        joined = H.hourly_weather_join(grain_df, binned, ["grain", "comm_pick"])
        out.append(joined.select(
            "grain", "comm_pick", "startrnd", "trnd", "prnd", "day", "hour",
            "taxis", "d_hr_cab", "avg_permile", "avg_permin", "rides", "avg_perride",
        ))
    return out[0].unionByName(out[1])


def city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide history of cab income per weather condition, weekday and hour."""
    city, _ = history_tables(trip_objects(load_trips(spark, data_dir)), load_weather(spark, data_dir))
    return city


def area_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area history of cab income per weather condition, weekday and hour."""
    _, area = history_tables(trip_objects(load_trips(spark, data_dir)), load_weather(spark, data_dir))
    return area


def history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history job into a fresh store and return both stored tables as one frame."""
    store = TableStore(spark, default_store_root(spark, "history_build"))
    run_history_build(spark, data_dir, store)
    return history_union(*read_history(store))


def history_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both history tables read back by name with their stored names and types."""
    store = TableStore(spark, default_store_root(spark, "history_table_read"))
    run_history_build(spark, data_dir, store)
    city, area = read_history(store)
    return history_union(city, area)


def store_raw_trips(spark: SparkSession, data_dir: str, root: str) -> PeriodStore:
    """Store the raw trip rows split by the object (period) they came from."""
    periods = PeriodStore(spark, root)
    periods.write(load_trips(spark, data_dir))
    return periods


def period_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips after the current year's object is replaced by its fresh download."""
    periods = store_raw_trips(spark, data_dir, default_store_root(spark, "period_replace"))
    periods.replace(load_trips(spark, data_dir, "trip_refresh"), REFRESHED_PERIOD)
    return periods.read(TRIPS)


def history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the refreshed period of the stored raw trips, then rebuild both history tables."""
    root = default_store_root(spark, "history_refresh")
    periods = store_raw_trips(spark, data_dir, f"{root}/raw_trips")
    periods.replace(load_trips(spark, data_dir, "trip_refresh"), REFRESHED_PERIOD)
    store = TableStore(spark, f"{root}/tables")
    write_history(store, trip_objects(periods.read(TRIPS)), load_weather(spark, data_dir))
    return history_union(*read_history(store))


def coverage(history: DataFrame) -> DataFrame:
    """Per grain and area: how much observed data stands behind the history means.

    ``conditions`` is the number of condition rows, ``joined_hours`` the hours
    behind them, ``single_hour_conditions`` the rows resting on one hour only,
    and ``min_avged_over`` the thinnest row.  Thin areas give less reliable
    matches.
    """
    return history.groupBy("grain", "comm_pick").agg(
        F.count(F.lit(1)).alias("conditions"),
        F.sum("avged_over").alias("joined_hours"),
        F.count(F.when(F.col("avged_over") == 1, F.lit(1))).alias("single_hour_conditions"),
        F.min("avged_over").alias("min_avged_over"),
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the city and area history built from the trip objects."""
    city, area = history_tables(trip_objects(load_trips(spark, data_dir)), load_weather(spark, data_dir))
    return coverage(history_union(city, area))
