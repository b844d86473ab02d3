"""Physical plan checks: pushdown, broadcast of small sides, no Python in the hot path."""

from __future__ import annotations

import pytest

from cabcast.plans import forecast as fp
from cabcast.plans import history as hp
from cabcast.plans import views as vp
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [hp.clean_trips, hp.hourly_city_metrics, hp.city_history, hp.area_history, fp.forecast_hours,
           fp.city_forecast, fp.area_forecast, fp.forecast_multi_doc, vp.metric_range, vp.area_map_view]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_history_pushes_the_object_key_filter_and_prunes_columns(spark):
    plan = _plan(hp.city_history(spark, data_dir("sf0.001")))
    assert "StringStartsWith(src_key,taxi)" in plan
    trip_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "taxi" in line][0]
    read_schema = trip_scan.split("ReadSchema: ")[1]
    assert "company" not in read_schema and "pick_loc" not in read_schema


def test_weather_is_joined_by_broadcast(spark):
    plan = _plan(hp.city_history(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_trips_are_reduced_before_the_first_shuffle(spark):
    plan = _plan(hp.hourly_city_metrics(spark, data_dir("sf0.001")))
    lines = plan.splitlines()
    scan = max(i for i, line in enumerate(lines) if "FileScan parquet" in line)
    first_exchange = max(i for i, line in enumerate(lines[:scan]) if "Exchange" in line)
    assert any("HashAggregate" in line for line in lines[first_exchange:scan])


def test_area_plan_does_not_grow_with_the_number_of_areas(spark):
    # The data sets hold different numbers of areas; one partitioned window
    # serves all of them, so the plans have the same operators.
    small = _plan(fp.area_forecast(spark, data_dir("sf0.001")))
    large = _plan(fp.area_forecast(spark, data_dir("sf0.01")))
    for op in ("Window ", "Exchange", "Join", "Union"):
        assert small.count(op) == large.count(op)
