"""Reports over trips, history and forecasts: cab shifts, late trips, weather effects and gaps in the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.functions.calendar import hour_floor
from cabcast.functions.forecast import local_time
from cabcast.functions.trips import trip_hour, trip_income
from cabcast.functions.weather import HEAVY_RAIN, LIGHT_RAIN, NO_RAIN
from cabcast.operators import forecast as FC
from cabcast.operators import trips as TR
from cabcast.operators.history import CONDITION_KEYS, hourly_weather_join
from cabcast.operators.weather import binned_weather, weather_select
from cabcast.plans import forecast as FP
from cabcast.plans import history as HP
from cabcast.plans.views import load_boundaries
from cabcast.schemas import METRIC_NAMES, TRIP_RECORD

# A cab without a trip for this many full hours has ended its shift.
SHIFT_BREAK_HOURS = 8
# The weather station keeps standard time all year.
STATION_OFFSET_SECONDS = -6 * 3600


def shifts(clean: DataFrame, break_hours: int = SHIFT_BREAK_HOURS) -> DataFrame:
    """One row per cab and shift, with the income per hour on duty.

    A shift is a longest run of hours in which the cab started trips, with
    fewer than ``break_hours`` idle hours between neighbours.  ``hours`` counts
    the idle ones too.  Trips without a cab or an hour are left out.

    Trips are summed per cab and hour first, so even a cab id that holds a
    large share of all trips brings one row per hour to its sessions.
    """
    active = clean.where("taxi is not null and startrnd is not null").groupBy("taxi", "startrnd").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("total").alias("income"))
    # Hours are whole, so the half hour keeps the gap off any boundary.
    session = F.session_window("startrnd", f"{break_hours * 60 + 30} minutes")
    found = active.groupBy("taxi", session).agg(
        F.min("startrnd").alias("first_hour"), F.max("startrnd").alias("last_hour"),
        F.count(F.lit(1)).alias("active"), F.sum("rides").alias("rides"), F.sum("income").alias("income"))
    # The difference of two times without a zone knows no daylight saving.
    length = F.col("last_hour") - F.col("first_hour")
    hours = F.date_part(F.lit("DAY"), length).cast("bigint") * 24 + F.date_part(F.lit("HOUR"), length) + 1
    return found.withColumn("hours", hours).select(
        "taxi", "first_hour", "last_hour", "hours", "active", "rides", "income",
        (F.col("income") / F.col("hours")).alias("per_hour"))


def completeness(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per month: how many trips of a fresh download the stored object already had.

    Repeated lines of a trip count once.  A trip's month is that of its fresh
    version if there is one; unreadable start texts form the null month.
    ``late`` trips are only in the download, ``withdrawn`` ones only in the
    stored object, ``corrected`` ones in both with different fields.
    """
    fields = [c for c in TRIP_RECORD.fieldNames() if c != "id"]

    def side(trips: DataFrame, name: str) -> DataFrame:
        return trips.select("id", *fields).dropDuplicates(["id"]).select("id", F.struct(*fields).alias(name))

    both = side(stored, "old").join(side(fresh, "new"), "id", "full")
    start = F.when(F.col("new").isNotNull(), F.col("new.start_str")).otherwise(F.col("old.start_str"))
    has_old, has_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    counted = both.groupBy(F.trunc(trip_hour(start).cast("date"), "month").alias("month")).agg(
        F.count_if(has_old).alias("stored"), F.count_if(has_new).alias("fresh"),
        F.count_if(has_new & ~has_old).alias("late"), F.count_if(has_old & ~has_new).alias("withdrawn"),
        F.count_if(has_old & has_new & ~F.col("old").eqNullSafe(F.col("new"))).alias("corrected"))
    return counted.withColumn("complete", F.try_divide(F.col("fresh") - F.col("late"), F.col("fresh")))


def effects(joined: DataFrame) -> DataFrame:
    """Per weather condition: rides and income per cab-hour relative to the usual level.

    ``joined`` holds hourly city metrics with their condition.  The usual level
    of an hour is the mean over all hours of the same weekday and hour of day,
    whatever the weather.  The hours are summed per condition first; the usual
    levels are then worked out on those few rows.
    """
    metrics = ["rides", "d_hr_cab"]
    per_condition = joined.groupBy(*CONDITION_KEYS).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.sum(m).alias(f"s_{m}") for m in metrics], *[F.count(m).alias(f"n_{m}") for m in metrics])
    slot = Window.partitionBy("day", "hour")
    usual = per_condition.withColumns({
        f"u_{m}": F.col(f"n_{m}") * F.try_divide(F.sum(f"s_{m}").over(slot), F.sum(f"n_{m}").over(slot)) for m in metrics})
    return usual.groupBy("trnd", "prnd").agg(
        F.sum("hours").alias("hours"),
        *[F.try_divide(F.sum(f"s_{m}"), F.sum(f"u_{m}")).alias(f"{m}_effect") for m in metrics])


def gaps(hours: DataFrame, area_history: DataFrame, partitions: int) -> DataFrame:
    """Per document and area: the conditions inside the document's envelope that the history lacks.

    Documents with the same envelope share one search.  An envelope and its
    areas are few rows that unfold into many, so they are spread over
    ``partitions`` first.
    """
    env = F.struct(*[F.col(c) for c in FC.ENVELOPE_FIELDS])
    documents = FC.envelopes(hours)
    inside = FC.within_envelope(area_history, documents.drop("doc_id").distinct())
    areas = FC.area_domains(inside).select("env", F.explode(F.sequence("a_min", "a_max")).alias("comm_pick"))
    # Temperature bins are multiples of ten degrees.
    tens = F.sequence((F.col("env.t_min") / 10).cast("int"), (F.col("env.t_max") / 10).cast("int"))
    grid = (
        areas.repartition(partitions, "env", "comm_pick")
        .withColumn("trnd", F.explode(F.transform(tens, lambda t: t * F.lit(10.0))))
        .withColumn("prnd", F.explode(F.array(F.lit(NO_RAIN), F.lit(LIGHT_RAIN), F.lit(HEAVY_RAIN))))
        .withColumn("day", F.explode(F.sequence("env.d_min", "env.d_max")))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    known = area_history.select(FC.area_number(F.col("comm_pick")).alias("comm_pick"), *CONDITION_KEYS)
    missing = grid.join(known, ["comm_pick", *CONDITION_KEYS], "left_anti")
    return missing.join(documents.select("doc_id", env.alias("env")), "env").select("doc_id", "comm_pick", *CONDITION_KEYS)


def with_community(area_forecast: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Area predictions with the community's name; null for an area without a boundary.

    If several boundaries carry the same number, the first name in code point
    order counts, so no prediction is repeated.
    """
    names = boundaries.groupBy(FC.area_number(F.col("area_numbe")).alias("comm_pick")).agg(F.min("community").alias("community"))
    return area_forecast.join(names, "comm_pick", "left").select(
        "comm_pick", "community", *FC.FORECAST_OUT, *METRIC_NAMES)


# ---------------------------------------------------------------- named queries

def cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cab's shifts with the income per hour on duty."""
    return shifts(TR.clean_trips(HP.trip_objects(HP.load_trips(spark, data_dir))))


def trip_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete the current year's stored trips were, per month, against the fresh download."""
    stored = HP.load_trips(spark, data_dir).where(F.col("src_key") == HP.REFRESHED_PERIOD)
    return completeness(stored, HP.load_trips(spark, data_dir, "trip_refresh"))


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each weather condition raises or lowers rides and cab income."""
    trips = HP.trip_objects(HP.load_trips(spark, data_dir))
    hourly = TR.hourly_city_metrics(HP.known_hour_partials(trips))
    return effects(hourly_weather_join(hourly, binned_weather(HP.load_weather(spark, data_dir))))


def envelope_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions without history that each valid document's areas may be matched across."""
    _, area_history = HP.stored_history(spark, data_dir)
    hours = FC.forecast_hours(FP.valid_docs(spark, data_dir))
    return gaps(hours, area_history, int(spark.conf.get("spark.sql.shuffle.partitions")))


def area_forecast_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest document's area predictions with community names."""
    return with_community(FP.area_forecast(spark, data_dir), load_boundaries(spark, data_dir))


def trip_outcomes(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Per object and outcome: the trip lines that the history uses or leaves out, and why.

    The outcome is the first that applies: ``not_read`` (no trip object),
    ``total`` (billed total missing or an outlier), ``no_hour``,
    ``no_weather`` (no report for the hour) or ``used``.  ``elsewhere`` counts
    lines whose trip another line already brings into the history: trips
    counted more than once among the used ones, and trips that aren't lost
    among the others.
    """
    key = F.col("src_key")
    read = key.startswith(HP.TRIP_PREFIX) & key.endswith(HP.TRIP_SUFFIX)
    hours = binned_weather(weather).select(F.col("timernd").alias("_reported")).distinct()
    lines = trips.select("id", "src_key", "trip_tot", read.alias("_read"), F.col("comm_pick").isNull().cast("int").alias("_no_area"),
                         trip_hour(F.col("start_str")).alias("_hour"), trip_income(F.col("fare"), F.col("tip"), F.col("extra")).alias("_total"))
    billed = F.coalesce(F.col("trip_tot") < TR.TOTAL_LIMIT, F.lit(False))
    outcome = (
        F.when(~F.col("_read"), "not_read").when(~billed, "total").when(F.col("_hour").isNull(), "no_hour")
        .when(F.col("_reported").isNull(), "no_weather").otherwise("used"))
    known = lines.join(hours, F.col("_hour") == F.col("_reported"), "left").withColumn("outcome", outcome)
    # Equal lines are summed first, so a trip that is repeated very often is one row per object.
    per_trip = known.groupBy("id", "src_key", "outcome").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_total").alias("income"), F.sum("_no_area").alias("no_area"))
    used = F.sum(F.when(F.col("outcome") == "used", F.col("lines")).otherwise(0)).over(Window.partitionBy("id"))
    others = per_trip.withColumn("_others", used - (F.col("outcome") == "used").cast("int"))
    return others.groupBy("src_key", "outcome").agg(
        F.sum("lines").alias("lines"), F.sum("income").alias("income"), F.sum("no_area").alias("no_area"),
        F.sum(F.when(F.col("_others") > 0, F.col("lines")).otherwise(0)).alias("elsewhere"))


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every stored trip line on its way to the history."""
    return trip_outcomes(HP.load_trips(spark, data_dir), HP.load_weather(spark, data_dir))


def forecast_weather_errors(docs: DataFrame, weather: DataFrame) -> DataFrame:
    """Per hours ahead (``pos``): how forecast temperature and rain compare with the station's reports.

    Copies of a document count once.  A reading is compared with every report
    of its hour in the station's standard time.  Temperatures are averaged over
    pairs in which both are known; rain is only told from no rain.
    """
    readings = FC.readings(FC.valid_documents(docs.dropDuplicates(["body"]))).select(
        "pos", hour_floor(local_time(F.col("dt"), F.lit(STATION_OFFSET_SECONDS))).alias("at"), "temp", (F.col("precip") > 0).alias("rain"))
    reports = weather_select(weather).select(hour_floor(F.col("date")).alias("at"), "tdry", (F.col("precip") > 0).alias("rained"))
    both = F.col("temp").isNotNull() & F.col("tdry").isNotNull()
    rain, rained = F.col("rain"), F.col("rained")
    return readings.join(reports, "at").groupBy("pos").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.when(both, F.col("temp"))).alias("temp_forecast"), F.avg(F.when(both, F.col("tdry"))).alias("temp_observed"),
        F.avg(F.abs(F.col("temp") - F.col("tdry"))).alias("temp_error"),
        F.count_if(rain & rained).alias("wet_both"), F.count_if(~rain & rained).alias("wet_missed"), F.count_if(rain & ~rained).alias("wet_false"))


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the weather forecasts were from the weather observed, by hours ahead."""
    return forecast_weather_errors(FP.load_documents(spark, data_dir), HP.load_weather(spark, data_dir))
