"""Jobs over single trips: what a cab earns next after a drop-off, and merging a fresh download."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.functions.trips import trip_hour, trip_income
from cabcast.operators.trips import keep_billed_below
from cabcast.plans import history as HP
from cabcast.schemas import TRIPS
from cabcast.sources.store import default_store_root

# A cab without a new trip for this long has ended its shift.
LONGEST_WAIT_HOURS = 8
DAY = 86_400


def wall_seconds(text: Column) -> Column:
    """Seconds from 1970 to a trip's start or end text on the city's clock, or null if it can't be read."""
    hour = trip_hour(text)
    minute, second = (F.substring(text, at, 2).try_cast("int") for at in (15, 18))
    return F.unix_date(hour.cast("date")).cast("long") * DAY + F.hour(hour) * 3600 + minute * 60 + second


def following_trips(trips: DataFrame) -> DataFrame:
    """(comm_drop, end, next) for every trip that its cab followed by another.

    ``trips`` holds id, taxi, start, end, comm_pick, comm_drop and total, with
    times in seconds; ``next`` is the cab's next trip by start, end and id.
    Trips are ordered within a cab's day.  Only the last trip of a day looks
    further, to the first one of the cab's next day with trips.  So a cab id
    that holds a large share of all trips is spread over many tasks.
    """
    day = F.floor(F.col("start") / DAY)
    trip = F.struct("start", "end", "comm_pick", "total")
    within = Window.partitionBy("taxi", "day").orderBy("start", "end", "id")
    ordered = trips.withColumn("day", day).withColumn("next", F.lead(trip).over(within)).withColumn("first", F.first(trip).over(within))
    last = ordered.where("next is null").withColumn("next", F.lead("first").over(Window.partitionBy("taxi").orderBy("day")))
    columns = ["comm_drop", "end", "next"]
    return ordered.select(columns).unionByName(last.select(columns)).where("next is not null")


def next_fares(trips: DataFrame, longest_wait_hours: int = LONGEST_WAIT_HOURS) -> DataFrame:
    """Per drop-off area and hour: how soon the next trip comes and what it brings.

    Lines with the same id are one trip, as the first object by name has it.
    Left out are trips with an outlying total, without a cab or a readable
    time, and those that end before they start.  A next trip counts if it
    starts less than ``longest_wait_hours`` after the drop-off and not before
    it.  ``wait`` is in minutes.  ``per_hour`` divides the income of the next
    trips by the time from one drop-off to the next.
    """
    fields = ["taxi", "comm_pick", "comm_drop", "trip_tot"]
    version = F.struct(
        "src_key", *fields, wall_seconds(F.col("start_str")).alias("start"), wall_seconds(F.col("end_str")).alias("end"),
        trip_income(F.col("fare"), F.col("tip"), F.col("extra")).alias("total"))
    known = trips.groupBy("id").agg(F.min(version).alias("trip")).select("id", "trip.*")
    pairs = following_trips(keep_billed_below(known).where("taxi is not null and end >= start"))
    wait = F.col("next.start") - F.col("end")
    return pairs.where((wait >= 0) & (wait < longest_wait_hours * 3600)).groupBy(
        "comm_drop", F.floor(F.pmod("end", F.lit(DAY)) / 3600).cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("pairs"), (F.avg(wait / 60)).alias("wait"),
        F.count_if(F.col("next.comm_pick") == F.col("comm_drop")).alias("stays"), F.avg("next.total").alias("income"),
        F.try_divide(F.sum("next.total"), F.sum(F.col("next.end") - F.col("end")) / 3600).alias("per_hour"))


def merged_trips(stored: DataFrame, fresh: DataFrame, refreshed: str) -> DataFrame:
    """Each trip once, in its newest version, with the ``year`` it started.

    ``fresh`` is the new state of the object ``refreshed``.  Its trips replace
    all stored versions.  A trip that ``refreshed`` held and ``fresh`` lacks was
    withdrawn, whatever copies other objects hold.  Of any other trip the
    version in the last object by name stays; objects in the trip folder come
    before others.  Merging the same download again changes nothing.
    """
    withdrawn, folder = 2, refreshed.rsplit("/", 1)[0] + "/"
    key = F.col("src_key")
    rank = F.when(key == refreshed, withdrawn).otherwise(key.startswith(folder).cast("int"))
    versions = stored.withColumn("_rank", rank).unionByName(fresh.withColumn("_rank", F.lit(withdrawn + 1)))
    # Repeated versions are reduced before the shuffle.
    newest = versions.groupBy("id").agg(F.max(F.struct("_rank", "src_key", *[c for c in stored.columns if c not in ("id", "src_key")])).alias("trip"))
    return newest.where(F.col("trip._rank") != withdrawn).select("id", "trip.*").select(
        F.year(trip_hour(F.col("start_str"))).alias("year"), *stored.columns)


def store_by_year(trips: DataFrame, path: str) -> DataFrame:
    """``trips`` written to the new folder ``path``, split by year, and read again.

    Years are gathered into few files; a large year is written by many tasks.
    """
    trips.hint("rebalance", "year").write.partitionBy("year").parquet(path)
    return trips.sparkSession.read.schema(trips.schema).parquet(path).select(trips.columns)


# ---------------------------------------------------------------- named queries

def next_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon a cab gets its next trip after a drop-off in each area and hour, and what it brings."""
    return next_fares(HP.trip_objects(HP.load_trips(spark, data_dir)))


def trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trips merged with the current year's fresh download, stored by year."""
    stored = HP.trip_objects(HP.load_trips(spark, data_dir)).select(TRIPS.fieldNames())
    fresh = HP.load_trips(spark, data_dir, "trip_refresh").select(TRIPS.fieldNames())
    return store_by_year(merged_trips(stored, fresh, HP.REFRESHED_PERIOD), default_store_root(spark, "merged_trips"))
