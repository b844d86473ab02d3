"""Inputs that must be refused, kept or counted exactly: documents, objects, periods and odd values."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from cabcast.functions.trips import trip_hour
from cabcast.operators import forecast as FC
from cabcast.operators import trips as TR
from cabcast.plans import forecast as FP
from cabcast.plans import history as HP
from cabcast.sources.files import scan_prefix
from cabcast.sources.periods import PeriodStore
from cabcast.sources.store import TableStore, default_store_root
from tests.conftest import data_dir

READING = {"dt": 1_600_000_000, "temp": 50.0}
GOOD = {"timezone_offset": -18000, "current": READING, "hourly": [READING, READING]}

# Bodies made up for the test, some of them broken on purpose.
BODIES = {
    json.dumps(GOOD): None,
    json.dumps(GOOD) + " trailing": "unparseable",
    json.dumps(GOOD | {"timezone_offset": "NaN"}): "no_offset",
    json.dumps(GOOD | {"current": {"dt": 1, "temp": "NaN"}}): "no_current",
    json.dumps(GOOD | {"hourly": [1, READING]}): None,
    json.dumps(GOOD | {"hourly": {"dt": 1}}): "no_hourly",
    json.dumps(GOOD | {"hourly": []}): None,
}


def _docs(spark):
    rows = [(1000 + i, f"{i}.json", body) for i, body in enumerate(BODIES)]
    return spark.createDataFrame(rows, "doc_id long, src_key string, body string").select(
        "doc_id", F.lit("2021-01-01").cast("timestamp_ntz").alias("landed_at"), "src_key", "body")


def test_documents_are_judged_by_their_whole_text(spark):
    found = {r["doc_id"]: r["reason"] for r in FP.document_validation(_docs(spark)).collect()}
    assert found == {1000 + i: reason for i, reason in enumerate(BODIES.values())}
    FC.scan_summary(FC.parse_documents(_docs(spark))).collect()


def test_a_broken_document_does_not_stop_the_forecast(spark, scratch):
    docs = FP.load_documents(spark, data_dir("sf0.001"))
    alone = FP.latest_hours(FC.valid_documents(docs)).count()
    old = _docs(spark).where("body like '%NaN%'")
    assert FP.latest_hours(FC.valid_documents(docs.unionByName(old))).count() == alone > 0


def test_area_forecast_reads_no_trips_twice(spark):
    for query in (FP.area_forecast, FP.forecast_multi_doc, FP.forecast_unfiltered, FP.asof_nearest_by_area, FP.forecast_backtest):
        plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("trips.parquet") <= 1, query.__name__


def test_history_shuffles_trips_once(spark):
    trips = HP.known_hour_partials(HP.load_trips(spark, data_dir("sf0.001")))
    assert trips._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_keys_survive_relative_roots_and_spaces(spark, scratch, monkeypatch):
    folder = os.path.join(scratch, "taxi a+b")
    os.makedirs(folder)
    with open(os.path.join(folder, "x%20y.csv"), "w") as out:
        out.write('note,\n"say ""hi"" ok",\n')
    schema = spark.createDataFrame([], "note string, _unnamed_1 string").schema
    # The JVM keeps the working folder it began with, so the relative path starts there.
    start = spark._jvm.java.lang.System.getProperty("user.dir")
    for root in (scratch, os.path.relpath(scratch, start), f"{scratch}/./"):
        row = scan_prefix(spark, root, "taxi a", schema).first()
        assert row.asDict() == {"note": 'say "hi" ok', "src_key": "taxi a+b/x%20y.csv"}


def test_a_period_can_be_replaced_by_nothing_but_not_by_another(spark, scratch):
    periods = PeriodStore(spark, scratch)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "v int, src_key string")
    periods.write(rows)
    periods.replace(rows.limit(0), "a")
    assert [r["v"] for r in periods.read(rows.schema).collect()] == [2]
    with pytest.raises(Exception, match="expected rows of a"):
        periods.replace(rows, "a")


def test_the_last_commit_wins_when_the_clock_steps_back(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.replace({"t": spark.range(1)})
    monkeypatch.setattr("cabcast.sources.store.time.time_ns", lambda: 5)
    store.replace({"t": spark.range(3)})
    assert store.read("t").count() == 3


def test_job_tables_need_a_shared_folder_on_a_cluster():
    class Conf(dict):
        def get(self, key, default=None):
            return super().get(key, default)

    class Session:
        conf = Conf({"spark.master": "spark://host:7077", "spark.sql.warehouse.dir": "/w"})

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        default_store_root(Session, "x")


def test_odd_trip_values(spark):
    row = spark.range(1).select(
        F.lit(float("nan")).alias("fare"), *[F.lit(None).cast("double").alias(c) for c in ("tip", "extra", "dur", "dist")],
        trip_hour(F.lit("01/02/2020 03:00:00 AM\n")).alias("hour"))
    got = TR.fill_trip_nulls(row).first()
    assert got["fare"] != got["fare"] and got["tip"] == 0 and got["hour"] is None


def test_approximate_cabs_stay_within_five_percent(spark):
    trips = spark.range(2000 * 12).selectExpr(
        "cast(id % 2000 as int) startrnd", "concat('cab', id) taxi", "1D total", "1D permile", "1D permin")
    assert TR.hourly_city_metrics_approx(trips).where("abs(taxis - 12) > 0.6").count() == 0


def test_held_out_error_ignores_the_forecast_hours(spark):
    # Two Mondays at 10:00 under one condition: 10 rides, then 30 in the hour that is forecast.
    hourly = spark.sql("""
        select timestamp_ntz'2020-01-06 10:00:00' startrnd, 5L taxis, 10L rides, 2D d_hr_cab, 1D avg_permile, 1D avg_permin, 1D avg_perride
        union all select timestamp_ntz'2020-01-13 10:00:00', 5L, 30L, 5D, 1D, 1D, 1D""")
    weather = spark.sql("""
        select '72534014819' station, t date, 'FM-15' report, 50D tdry, 0D precip, 'w' src_key
        from values (timestamp_ntz'2020-01-06 10:53:00'), (timestamp_ntz'2020-01-13 10:53:00') v(t)""")
    hours = spark.sql("select 1L doc_id, 0 pos, timestamp_ntz'2020-01-13 10:00:00' time, 50D trnd, 0D prnd, 1 day, 10 hour")
    row = FP.holdout_errors(FC.with_match_key(hours), hourly, weather).first()
    assert row.asDict() == {"doc_id": 1, "hours": 1, "rides_mae": 20, "rides_bias": -20, "d_hr_cab_mae": 3, "d_hr_cab_bias": -3}


@pytest.mark.parametrize("income", [10.0, 1e17, float("nan")])
def test_held_out_history_ignores_what_the_horizon_earned(spark, income):
    # Three Mondays with the same condition; the document forecasts the last of them.
    joined = spark.sql("""
        select timestampadd(DAY, 7 * n, timestamp_ntz'2020-01-06 08:00:00') startrnd, 50.0D trnd, 0.0D prnd, 1 day, 8 hour,
               10L taxis, if(n = 2, {0}, n + 12.1D) d_hr_cab, 1.0D avg_permile, 1.0D avg_permin, 5L rides, 2.0D avg_perride
        from range(3) t(n)""".format(f"double('{income}')"))
    hours = spark.sql("select 1L doc_id, timestamp_ntz'2020-01-20 08:10:00' time, 50.0D trnd, 1 day")
    row = FP.history_without(joined, hours).first()
    assert row["d_hr_cab"] == (12.1 + 13.1) / 2
