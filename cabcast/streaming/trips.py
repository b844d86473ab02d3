"""Hourly metrics and history kept current while trip rows arrive as a stream.

Each micro-batch of raw trips is cleaned to sums and ride counts with their hour,
area and cab, and these are appended to a stored table, split by month.  Sums add
up, so late trips count in the hours they belong to.  They are merged per (hour,
area, cab) when they are read: cabs rarely make two trips in an hour and area, so
merging them before as well would move every trip once more and save little.

A batch then renews the metrics of the hours that it holds trips of, and of no
others: it reads the stored sums of their months only, merges those of the hours
themselves and appends the new metrics.  Readers take the newest metrics of
each hour.  So a batch costs what its hours cost, however many trips are stored.

Exactly once: a batch owns one folder, named by its stream and its number, and
a replay writes that folder again.  A stream started with a new checkpoint has
a new name, so its batches never take the place of earlier ones.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabcast.operators import history as H
from cabcast.operators import trips as TR
from cabcast.operators import weather as W
from cabcast.plans import history as HP
from cabcast.schemas import TRIPS
from cabcast.sources.store import TableStore, new_run_id

PARTIAL_SCHEMA = T.StructType([
    T.StructField("startrnd", T.TimestampNTZType(), True),
    T.StructField("comm_pick", T.StringType(), True),
    T.StructField("taxi", T.StringType(), True),
    T.StructField("sum_total", T.DoubleType(), True),
    T.StructField("sum_permile", T.DoubleType(), True),
    T.StructField("sum_permin", T.DoubleType(), True),
    T.StructField("rides", T.LongType(), True),
])
SUMS_SCHEMA = T.StructType([*PARTIAL_SCHEMA, T.StructField("month", T.StringType(), True)])
HOURLY_COLUMNS = ["grain", "startrnd", "comm_pick", *TR.HOURLY_COLUMNS]
SUMS = ["sum_total", "sum_permile", "sum_permin", "rides"]
#: Month of the sums of trips without a readable start time.
NO_MONTH = "none"
HOURLY_SCHEMA = T.StructType([
    T.StructField("grain", T.StringType(), True),
    T.StructField("startrnd", T.TimestampNTZType(), True),
    T.StructField("comm_pick", T.StringType(), True),
    T.StructField("taxis", T.LongType(), True),
    *[T.StructField(c, T.DoubleType(), True) for c in ("sum_fares", "avg_permile", "avg_permin")],
    T.StructField("rides", T.LongType(), True),
    *[T.StructField(c, T.DoubleType(), True) for c in ("d_hr_cab", "avg_perride")],
    T.StructField("renewed_ns", T.LongType(), True),
])


def trip_sums(trips: DataFrame) -> DataFrame:
    """The sums of one batch of raw trips, not merged yet: a row for each trip."""
    return TR.clean_trips(trips).select(
        "startrnd", "comm_pick", "taxi",
        F.col("total").alias("sum_total"),
        F.col("permile").alias("sum_permile"),
        F.col("permin").alias("sum_permin"),
        F.lit(1).cast("long").alias("rides"),
    )


def hourly_rows(partials: DataFrame) -> DataFrame:
    """Hourly metrics of both grains from merged sums, of which all of a cab's hour is in one place."""
    city = TR.hourly_city_metrics(partials).select(
        F.lit("city").alias("grain"), "startrnd", F.lit(None).cast("string").alias("comm_pick"), *TR.HOURLY_COLUMNS)
    area = TR.hourly_area_metrics(partials).select(F.lit("area").alias("grain"), "startrnd", "comm_pick", *TR.HOURLY_COLUMNS)
    return city.unionByName(area)


class TripTables:
    """The sums of all batches and the hourly metrics made from them, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.sums, self.hours = (f"{root.rstrip('/')}/{name}" for name in ("partials", "hours"))

    def apply(self, trips: DataFrame, batch_id: int, stream: str = "loaded") -> None:
        """Add one batch of raw trips and renew the hours it touches; the same batch of the same stream is added once."""
        own = f"batch={stream}-{batch_id}"
        month = F.coalesce(F.date_format("startrnd", "yyyy-MM"), F.lit(NO_MONTH))
        trip_sums(trips).withColumn("month", month).hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(
            f"{self.sums}/{own}")
        touched = self.spark.read.schema(SUMS_SCHEMA).parquet(f"{self.sums}/{own}").select("month", "startrnd").distinct()
        renewed = hourly_rows(self.sums_of(touched)).withColumn("renewed_ns", F.lit(time.time_ns()))
        renewed.write.mode("overwrite").parquet(f"{self.hours}/{own}")

    def sums_of(self, touched: DataFrame) -> DataFrame:
        """Merged sums of the hours in ``touched`` (month, startrnd), read from the folders of their months alone.

        They are dealt by hour and cab, which serves the merging and both grains
        of the metrics, so this is the one exchange of all these rows.  In it a
        128-bit digest stands for the cab's id, which is several times as long.
        """
        months = [r["month"] for r in touched.select("month").distinct().collect()]  # one value for each month of the batch
        stored = self.spark.read.schema(SUMS_SCHEMA).parquet(self.sums).where(F.col("month").isin(months))
        hours = touched.select(F.col("startrnd").alias("_hour"))
        own = stored.join(hours, F.col("startrnd").eqNullSafe(F.col("_hour")), "left_semi")
        short = own.select("startrnd", "comm_pick", F.unhex(F.md5("taxi")).alias("taxi"), *SUMS)
        return short.repartition("startrnd", "taxi").groupBy("startrnd", "comm_pick", "taxi").agg(*[F.sum(c).alias(c) for c in SUMS])

    def hourly_metrics(self) -> DataFrame:
        """All hourly metrics of both grains: the newest of every hour."""
        rows = self.spark.read.schema(HOURLY_SCHEMA).parquet(self.hours)
        newest = rows.groupBy(F.col("startrnd").alias("_hour")).agg(F.max("renewed_ns").alias("_newest"))
        current = F.col("startrnd").eqNullSafe(F.col("_hour")) & (F.col("renewed_ns") == F.col("_newest"))
        return rows.join(newest, current, "left_semi").select(*HOURLY_COLUMNS)

    def history(self, weather: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(city history, area history) from the stored hourly metrics."""
        hourly = self.hourly_metrics()
        binned = W.binned_weather(weather)
        city = H.history_by_condition(H.hourly_weather_join(hourly.where(F.col("grain") == "city"), binned), False)
        area = H.history_by_condition(
            H.hourly_weather_join(hourly.where(F.col("grain") == "area"), binned, ["comm_pick"]), True)
        return city.select(*HP.CITY_COLUMNS), area.select(*HP.AREA_COLUMNS)


def read_trip_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRIPS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def stream_name(batch: DataFrame) -> str:
    """The id of the streaming query that runs this batch; it is kept in the query's checkpoint."""
    name = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not name:
        raise ValueError("a batch can be named only inside a streaming query")
    return name


def _start(trips: DataFrame, handle, checkpoint: str, processing_time: str | None, available_now: bool) -> StreamingQuery:
    writer = trips.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_hourly_metrics_stream(
    trips: DataFrame, tables: TripTables, checkpoint: str,
    processing_time: str | None = "5 minutes", available_now: bool = False,
) -> StreamingQuery:
    """Keep the stored hourly city and area metrics current from a trip stream."""
    return _start(trips, lambda df, bid: tables.apply(df, bid, stream_name(df)), checkpoint, processing_time, available_now)


def start_history_stream(
    trips: DataFrame, weather: DataFrame, tables: TripTables, store: TableStore, checkpoint: str,
    processing_time: str | None = "1 hour", available_now: bool = False,
) -> StreamingQuery:
    """Keep both history tables current from a trip stream; weather is a static table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.apply(batch, batch_id, stream_name(batch))
        city, area = tables.history(weather)
        store.replace({HP.AREA_TABLE: area, HP.CITY_TABLE: city}, run_id=new_run_id(seq=batch_id),
                      note={"batch_id": batch_id})

    return _start(HP.trip_objects(trips), handle, checkpoint, processing_time, available_now)
