"""The hand-computed history case: two Mondays at 08:00 with the same weather."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabcast.operators import trips as TR
from cabcast.plans.history import history_tables, history_union
from cabcast.schemas import TRIPS, WEATHER_USED

KEY = "taxi/trips_2020.csv"


def _trip(id_, taxi, start, dur, dist, area, fare, tip, toll, extra, total):
    row = dict.fromkeys(TRIPS.fieldNames())
    row.update(id=id_, taxi=taxi, start_str=start, dur=dur, dist=dist, comm_pick=area, fare=fare, tip=tip,
               toll=toll, extra=extra, trip_tot=total, src_key=KEY)
    return tuple(row[f] for f in TRIPS.fieldNames())


TRIPS_ROWS = [
    _trip("t1", "A", "01/06/2020 08:00:00 AM", 600.0, 2.0, "8", 10.0, 2.0, 0.0, 0.0, 12.0),
    _trip("t2", "A", "01/06/2020 08:45:00 AM", 60.0, 0.5, "8", 20.0, None, 3.0, 0.0, 23.0),
    _trip("t3", "B", "01/06/2020 08:15:00 AM", 1.0, 0.1, "8", 4.0, 0.0, 0.0, 0.0, 4.0),
    _trip("t4", "B", "01/06/2020 08:30:00 AM", 1200.0, 5.0, None, 18.0, 0.0, 0.0, 2.0, 20.0),
    _trip("t5", "C", "01/06/2020 08:30:00 AM", 600.0, 2.0, "8", 500.0, 0.0, 0.0, 0.0, 500.0),
    _trip("t6", "C", "01/06/2020 08:30:00 AM", 600.0, 2.0, "8", 10.0, 0.0, 0.0, 0.0, None),
    _trip("t7", "A", "01/13/2020 08:00:00 AM", 900.0, 3.0, "8", 30.0, 0.0, 0.0, 0.0, 30.0),
    _trip("t8", "C", "junk", 600.0, 2.0, "8", 10.0, 0.0, 0.0, 0.0, 10.0),
]
WEATHER_ROWS = [
    ("72534014819", dt.datetime(2020, 1, 6, 8, 53), "FM-15", 45.0, None, "w"),
    ("72534014819", dt.datetime(2020, 1, 13, 8, 53), "FM-15", 54.0, 0.0, "w"),
    ("72534014819", dt.datetime(2020, 1, 6, 8, 10), "FM-16", 45.0, 0.5, "w"),
    ("other", dt.datetime(2020, 1, 6, 8, 53), "FM-15", 10.0, 0.0, "w"),
]


@pytest.fixture
def inputs(spark):
    return spark.createDataFrame(TRIPS_ROWS, TRIPS), spark.createDataFrame(WEATHER_ROWS, WEATHER_USED)


def test_clean_trips(spark, inputs):
    trips, _ = inputs
    got = {r["id"]: (r["total"], r["permile"], r["permin"]) for r in TR.clean_trips(trips).collect()}
    assert set(got) == {"t1", "t2", "t3", "t4", "t7", "t8"}
    assert got["t1"] == (12.0, 6.0, 1.2) and got["t2"] == (20.0, 20.0, 5.0) and got["t3"] == (4.0, 4.0, 1.0)
    assert got["t4"] == (20.0, 4.0, 1.0) and got["t7"] == (30.0, 10.0, 2.0) and got["t8"] == (10.0, 5.0, 1.0)


def test_history_is_a_mean_of_hourly_means(spark, inputs):
    trips, weather = inputs
    rows = history_union(*history_tables(trips, weather)).collect()
    assert all((r["trnd"], r["prnd"], r["day"], r["hour"]) == (50.0, 0.0, 1, 8) for r in rows)
    got = {(r["grain"], r["comm_pick"]): tuple(round(r[m], 9) for m in
           ("taxis", "d_hr_cab", "d_mile", "d_min", "rides", "d_ride")) + (r["avged_over"],) for r in rows}
    assert got == {
        ("city", None): (1.5, 29.0, 9.25, 2.025, 2.5, 22.0, 2),
        ("area", "8"): (1.5, 24.0, 10.0, 2.2, 2.0, 21.0, 2),
        ("area", None): (1.0, 20.0, 4.0, 1.0, 1.0, 20.0, 1),
    }


def test_null_cabs_count_as_rides_not_cabs(spark):
    rows = [_trip("n1", None, "01/06/2020 08:00:00 AM", 60.0, 1.0, "8", 5.0, 0.0, 0.0, 0.0, 5.0),
            _trip("n2", None, "01/06/2020 08:10:00 AM", 60.0, 1.0, "8", 7.0, 0.0, 0.0, 0.0, 7.0)]
    partials = TR.cab_hour_partials(TR.clean_trips(spark.createDataFrame(rows, TRIPS)))
    (r,) = TR.hourly_city_metrics(partials).collect()
    assert (r["taxis"], r["rides"], r["sum_fares"], r["d_hr_cab"], r["avg_perride"]) == (0, 2, 12.0, None, 6.0)


def test_area_rides_sum_to_city_rides(spark):
    from tests.conftest import data_dir
    from cabcast.plans.history import hourly_partials, load_trips
    from pyspark.sql import functions as F

    partials = hourly_partials(load_trips(spark, data_dir("sf0.001")))
    city = TR.hourly_city_metrics(partials).select("startrnd", F.col("rides").alias("city"))
    area = TR.hourly_area_metrics(partials).groupBy("startrnd").agg(F.sum("rides").alias("area"))
    mismatched = city.join(area, city.startrnd.eqNullSafe(area.startrnd), "full").where(
        ~F.col("city").eqNullSafe(F.col("area")))
    assert mismatched.count() == 0


def test_history_counts_every_joined_hour(spark):
    from tests.conftest import data_dir
    from cabcast.operators import history as H
    from cabcast.operators import weather as W
    from cabcast.plans.history import hourly_partials, load_trips, load_weather, trip_objects

    folder = data_dir("sf0.001")
    trips, weather = trip_objects(load_trips(spark, folder)), load_weather(spark, folder)
    joined = H.hourly_weather_join(TR.hourly_city_metrics(hourly_partials(trips)), W.binned_weather(weather))
    city, _ = history_tables(trips, weather)
    assert city.agg({"avged_over": "sum"}).first()[0] == joined.count()


def test_a_busy_hour_is_spread_over_its_cabs(spark):
    clean = spark.range(4000).selectExpr(
        "timestamp_ntz'2019-03-04 10:00:00' startrnd", "cast(id % 7 as string) comm_pick", "cast(id % 500 as string) taxi",
        "10.0D total", "4.0D permile", "1.0D permin")
    partials = TR.cab_known_hour_partials(clean)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        held = [r["count"] for r in partials.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(held) > 1 and max(held) < sum(held) / 2
    city = TR.hourly_city_metrics(partials).first()
    assert (city["taxis"], city["rides"], city["sum_fares"]) == (500, 4000, 40000.0)
