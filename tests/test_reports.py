"""Reports on hand-computed cases, and the gap report against its reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from cabcast.plans import reports as rp
from cabcast.plans import reports_sql as rs
from cabcast.schemas import TRIPS
from tests.conftest import data_dir
from tests.oracle import compare, duck

MARCH_7, MARCH_8 = dt.datetime(2020, 3, 7), dt.datetime(2020, 3, 8)


def _hours(spark, rows):
    return spark.createDataFrame(rows, "taxi string, startrnd timestamp_ntz, total double")


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_eight_idle_hours_end_a_shift(spark, zone):
    # In Chicago the night of 8 March has no 2 AM.
    at = [MARCH_7 + dt.timedelta(hours=h) for h in (20, 20, 28, 37)]
    rows = [("a", t, 10.0) for t in at] + [("A", at[0], 5.0), (None, at[0], 7.0), ("a", None, 7.0)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {tuple(r) for r in rp.shifts(_hours(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {
        ("a", at[0], at[2], 9, 2, 3, 30.0, 30.0 / 9),
        ("a", at[3], at[3], 1, 1, 1, 10.0, 10.0),
        ("A", at[0], at[0], 1, 1, 1, 5.0, 5.0),
    }


def test_a_shift_may_last_for_weeks(spark):
    rows = [("a", MARCH_8 + dt.timedelta(hours=8 * k), 1.0) for k in range(100)]
    (r,) = rp.shifts(_hours(spark, rows)).collect()
    assert (r["hours"], r["active"], r["rides"]) == (99 * 8 + 1, 100, 100)


def _trips(spark, rows):
    full = [tuple({"id": i, "start_str": s, "fare": f}.get(c) for c in TRIPS.fieldNames()) for i, s, f in rows]
    return spark.createDataFrame(full, TRIPS)


def test_completeness_counts_each_trip_once_in_its_fresh_month(spark):
    jan, feb = "01/06/2020 08:00:00 AM", "02/06/2020 08:00:00 AM"
    stored = _trips(spark, [("same", jan, 1.0), ("same", jan, 1.0), ("moved", jan, None), ("gone", "junk", 1.0)])
    fresh = _trips(spark, [("same", jan, 1.0), ("moved", feb, None), ("late", feb, 2.0), ("late", feb, 2.0)])
    got = {r[0]: tuple(r)[1:] for r in rp.completeness(stored, fresh).collect()}
    assert got == {
        dt.date(2020, 1, 1): (1, 1, 0, 0, 0, 1.0),
        dt.date(2020, 2, 1): (1, 2, 1, 0, 1, 0.5),
        None: (1, 0, 0, 1, 0, None),
    }


def test_weather_effects_compare_with_the_same_weekday_and_hour(spark):
    joined = spark.createDataFrame(
        [(50.0, 0.0, 1, 8, 10, 20.0), (50.0, 1.0, 1, 8, 30, None), (50.0, 0.0, 2, 8, 100, 5.0), (None, 1.0, 3, 8, 0, None)],
        "trnd double, prnd double, day int, hour int, rides bigint, d_hr_cab double")
    got = {(r["trnd"], r["prnd"]): tuple(r)[2:] for r in rp.effects(joined).collect()}
    assert got == {(50.0, 0.0): (2, 110 / 120, 1.0), (50.0, 1.0): (1, 1.5, None), (None, 1.0): (1, None, None)}


def test_names_never_repeat_or_drop_a_prediction(spark):
    metrics = ["taxis", "d_hr_cab", "d_mile", "d_min", "rides", "d_ride", "avged_over"]
    columns = ["time", "tdry", "precip", "crit", *metrics]
    areas = spark.range(1, 4).selectExpr("int(id) as comm_pick", *[f"double(id) as {c}" for c in columns])
    bounds = spark.createDataFrame([("1", "LOOP"), ("01", "AUSTIN"), ("3", "LOOP"), ("x", "NOWHERE")], "area_numbe string, community string")
    got = {(r["comm_pick"], r["community"]) for r in rp.with_community(areas, bounds).collect()}
    assert got == {(1, "AUSTIN"), (2, None), (3, "LOOP")}


def test_envelope_gaps_match_reference_sql(spark):
    folder = data_dir("sf0.001")
    assert compare(rp.envelope_gaps(spark, folder), duck(folder), rs.ENVELOPE_GAPS_SQL) is None
