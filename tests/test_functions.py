"""Hand-computed edge cases of the column expressions."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cabcast.functions import (
    forecast_rain_bin,
    forecast_temperature_bin,
    iso_weekday,
    local_time,
    match_key,
    metric_label,
    rain_class,
    rate_per_mile,
    rate_per_minute,
    temperature_bin,
    trip_hour,
    trip_income,
)
from cabcast.functions.calendar import hour_floor


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_trip_hour_parses_only_the_exact_shape(spark):
    rows = [("01/06/2020 12:15:00 AM",), ("01/06/2020 12:15:00 PM",), ("01/06/2020 08:45:59 PM",),
            ("junk",), ("",), (None,), ("3/4/2019 9:15:00 AM",), ("2019-03-04T10:15:00",),
            ("01/06/2020 08:15:00 am",), ("02/30/2020 01:00:00 PM",), ("01/06/2020 00:15:00 AM",),
            ("01/06/2020 13:15:00 PM",), (" 01/06/2020 08:15:00 AM",)]
    got = _one(spark, trip_hour(F.col("s")), "s string", rows)
    assert got[:3] == [dt.datetime(2020, 1, 6, 0), dt.datetime(2020, 1, 6, 12), dt.datetime(2020, 1, 6, 20)]
    assert got[3:] == [None] * 10


def test_trip_hour_ignores_session_zone(spark):
    # 02:15 on the spring-forward night does not exist in Chicago; it must stay 02:00.
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = _one(spark, trip_hour(F.col("s")), "s string", [("03/11/2018 02:15:00 AM",)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2018, 3, 11, 2)]


def test_income_and_capped_rates(spark):
    schema = "fare double, tip double, extra double, dist double, dur double"
    rows = [(10.0, 2.0, 0.0, 2.0, 600.0), (20.0, None, 0.0, 0.5, 60.0), (4.0, 0.0, 0.0, 0.1, 1.0),
            (18.0, 0.0, 2.0, 0.2, 1200.0), (-5.0, 0.0, 0.0, 1.0, 120.0), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    total = trip_income(F.col("fare"), F.col("tip"), F.col("extra"))
    got = df.select(total, rate_per_mile(total, F.col("dist")), rate_per_minute(total, F.col("dur"))).collect()
    assert [tuple(r) for r in got] == [
        (12.0, 6.0, 1.2), (20.0, 20.0, 5.0), (4.0, 4.0, 1.0), (20.0, 4.0, 1.0), (-5.0, -5.0, -2.5), (0.0, 4.0, 1.0),
    ]


def test_float_distance_passes_the_guard(spark):
    # A 32-bit 0.2 is slightly above the double 0.2, so the ratio applies.
    df = spark.createDataFrame([(1.0, 0.2)], "total double, dist float")
    assert df.select(rate_per_mile(F.col("total"), F.col("dist"))).first()[0] == 1.0 / float(np.float32(0.2))


def test_temperature_bin_rounds_halves_away_from_zero(spark):
    got = _one(spark, temperature_bin(F.col("t")), "t double", [(45.0,), (-5.0,), (-4.0,), (44.0,), (None,)])
    assert got == [50.0, -10.0, 0.0, 40.0, None]


def test_rain_class(spark):
    got = _one(spark, rain_class(F.col("p")), "p double", [(0.0,), (0.2,), (0.21,), (-0.1,), (None,), (0.05,)])
    assert got == [0.0, 0.2, 1.0, 1.0, 0.0, 0.2]
    as_float = _one(spark, rain_class(F.col("p")), "p float", [(0.2,)])
    assert as_float == [1.0]


def test_calendar_keys(spark):
    rows = [(dt.datetime(2020, 1, 5, 8, 53),), (dt.datetime(2020, 1, 6, 0, 0),)]
    df = spark.createDataFrame(rows, "d timestamp_ntz")
    got = df.select(hour_floor(F.col("d")), iso_weekday(F.col("d")), F.hour("d")).collect()
    assert [tuple(r) for r in got] == [(dt.datetime(2020, 1, 5, 8), 7, 8), (dt.datetime(2020, 1, 6), 1, 0)]


def test_local_time_is_zone_free(spark):
    got = _one(spark, local_time(F.col("dt"), F.col("o")), "dt bigint, o bigint", [(1578322800, -21600)])
    assert got == [dt.datetime(2020, 1, 6, 9, 0)]


def test_forecast_bins(spark):
    temps = _one(spark, forecast_temperature_bin(F.col("t")), "t double", [(45.0,), (55.0,), (45.01,), (-5.0,)])
    assert temps == [40.0, 60.0, 50.0, 0.0]
    rain = _one(spark, forecast_rain_bin(F.col("p")), "p double", [(0.0,), (0.2,), (0.21,), (2.3,)])
    assert rain == [0.0, 0.2, 0.4, 2.4]


def test_match_key_order_and_sign(spark):
    schema = "hour int, day int, trnd double, prnd double"
    rows = [(8, 1, 40.0, 0.0), (8, 1, 40.0, 0.2), (8, 1, 40.0, 1.0), (0, 1, 40.0, 0.0), (8, 1, None, 0.0)]
    got = _one(spark, match_key(F.col("hour"), F.col("day"), F.col("trnd"), F.col("prnd")), schema, rows)
    assert got == [81040.0, -(81040.0 + 0.2 / 10), -81040.1, 1040.0, None]


def test_metric_label_rounding_and_nulls(spark):
    schema = "m double, n double, r double, k double"
    rows = [(6.0, 1.2, 12.0, 1234.5), (0.125, 2.675, -1.5, 2.5), (None, 1.0, 1.0, 1.0)]
    got = _one(spark, metric_label(F.col("m"), F.col("n"), F.col("r"), F.col("k")), schema, rows)
    assert got == [
        "<br>$6.00/mile<br>$1.20/minute<br>$12.00/ride<br>1,234 rides/hour",
        "<br>$0.12/mile<br>$2.67/minute<br>$-1.50/ride<br>2 rides/hour",
        None,
    ]


def test_rounding_and_rain_rule_options(spark):
    temps = _one(spark, temperature_bin(F.col("t"), halves_to_even=True), "t double", [(45.0,), (55.0,)])
    assert temps == [40.0, 60.0]
    rain = _one(spark, forecast_rain_bin(F.col("p"), "classes"), "p double", [(0.0,), (0.1,), (0.4,)])
    assert rain == [0.0, 0.2, 1.0]


def test_landed_document_files_are_read_whole(spark, scratch):
    import os

    from cabcast.sources.files import scan_landed_documents

    os.makedirs(f"{scratch}/2020/01", exist_ok=True)
    # Made-up documents for the test; the second one is deliberately truncated.
    with open(f"{scratch}/2020/01/a.json", "w") as fh:
        fh.write('{"timezone_offset": -21600,\\n "current": {"dt": 1, "temp": 30.0}, "hourly": []}')
    with open(f"{scratch}/2020/01/b.json", "w") as fh:
        fh.write('{"timezone_offset": -21600, "curr')
    rows = {r["src_key"]: r for r in scan_landed_documents(spark, scratch).collect()}
    assert set(rows) == {"2020/01/a.json", "2020/01/b.json"}
    assert rows["2020/01/b.json"]["body"].endswith('"curr')
    assert rows["2020/01/a.json"]["doc_id"] != rows["2020/01/b.json"]["doc_id"]
