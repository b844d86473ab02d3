"""Next trips and merged downloads on made-up trips, and both jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from cabcast.plans import trip_records as tr
from cabcast.plans import trip_records_sql as ts
from cabcast.schemas import TRIPS
from tests.conftest import data_dir
from tests.oracle import compare, duck

JOBS = [(tr.next_fare, ts.NEXT_FARE_SQL), (tr.trip_merge, ts.TRIP_MERGE_SQL)]


def trips(spark, *rows):
    names = TRIPS.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], TRIPS)


def trip(name, start, end, **more):
    return {"id": name, "taxi": "a", "start_str": start, "end_str": end, "trip_tot": 9.0, "fare": 10.0,
            "comm_pick": "8", "comm_drop": "8", "src_key": "taxi/trips_2019.csv"} | more


@pytest.mark.parametrize("query, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data, query, sql):
    if not os.path.isdir(data_dir(data)):
        pytest.skip(f"no {data} data")
    assert compare(query(spark, data_dir(data)), duck(data_dir(data)), sql) is None


def test_the_next_trip_may_be_on_another_day(spark):
    found = tr.next_fares(trips(
        spark,
        trip("1", "03/07/2020 11:00:00 PM", "03/07/2020 11:30:00 PM"),
        trip("2", "03/08/2020 12:15:00 AM", "03/08/2020 12:30:00 AM", comm_pick=None, tip=5.0),
        trip("3", "03/08/2020 08:30:00 AM", "03/08/2020 08:30:00 AM"),  # eight hours later: a new shift
        trip("4", "03/08/2020 08:30:00 AM", "03/08/2020 08:30:00 AM", comm_drop=None),
        trip("5", "03/10/2020 08:30:00 AM", "03/10/2020 08:00:00 AM"),
        trip("3", "03/08/2020 01:00:00 AM", "03/08/2020 01:00:00 AM", src_key="taxi/trips_2020.csv")))
    assert {tuple(r) for r in found.collect()} == {("8", 23, 1, 45.0, 0, 15.0, 15.0), ("8", 8, 1, 0.0, 1, 10.0, None)}


def test_a_merged_download_counts_once(spark):
    now, old = "taxi/trips_2020.csv", "taxi/trips_2019.csv"
    at = ("12/31/2019 11:45:00 PM", "01/01/2020 12:00:00 AM")
    stored = trips(
        spark, trip("withdrawn", *at, src_key=now), trip("withdrawn", *at), trip("corrected", *at), trip("corrected", *at, src_key=now),
        trip("moved", *at, fare=1.0), trip("other", *at, fare=2.0), trip("other", *at, fare=3.0, src_key="taxi_old/x.csv"), trip("odd", "", ""))
    fresh = trips(spark, trip("corrected", *at, fare=4.0, src_key=now), trip("moved", *at, fare=5.0, src_key=now), trip("new", *at, fare=6.0, src_key=now))
    once = tr.merged_trips(stored, fresh, now)
    assert {(r["id"], r["year"], r["fare"], r["src_key"]) for r in once.collect()} == {
        ("corrected", 2019, 4.0, now), ("moved", 2019, 5.0, now), ("new", 2019, 6.0, now), ("other", 2019, 2.0, old), ("odd", None, 10.0, old)}
    again = tr.merged_trips(once.drop("year"), fresh, now)
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))
