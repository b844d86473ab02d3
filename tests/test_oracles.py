"""Every query with reference SQL against DuckDB, on the small and the odd data set."""

from __future__ import annotations

import os

import pytest

from cabcast.plans import forecast as fp
from cabcast.plans import forecast_sql as fs
from cabcast.plans import history as hp
from cabcast.plans import history_sql as hs
from cabcast.plans import reports as rp
from cabcast.plans import reports_sql as rs
from cabcast.plans import views as vp
from cabcast.plans import views_sql as vs
from tests.conftest import data_dir
from tests.oracle import compare, duck

CASES = [
    (hp.trip_filter, hs.TRIP_FILTER_SQL),
    (hp.trip_fill_nulls, hs.TRIP_FILL_NULLS_SQL),
    (hp.trip_hour, hs.TRIP_HOUR_SQL),
    (hp.trip_income, hs.TRIP_INCOME_SQL),
    (hp.rate_per_mile, hs.RATE_PER_MILE_SQL),
    (hp.rate_per_minute, hs.RATE_PER_MINUTE_SQL),
    (hp.clean_trips, hs.CLEAN_TRIPS_SQL),
    (hp.weather_select, hs.WEATHER_SELECT_SQL),
    (hp.temperature_bin, hs.TEMPERATURE_BIN_SQL),
    (hp.rain_class, hs.RAIN_CLASS_SQL),
    (hp.calendar_keys, hs.CALENDAR_KEYS_SQL),
    (hp.binned_weather, hs.BINNED_WEATHER_SQL),
    (hp.hourly_area_metrics, hs.HOURLY_AREA_METRICS_SQL),
    (hp.hourly_city_metrics, hs.HOURLY_CITY_METRICS_SQL),
    (hp.hourly_ratios, hs.HOURLY_RATIOS_SQL),
    (hp.hourly_weather_join, hs.HOURLY_WEATHER_JOIN_SQL),
    (hp.city_history, hs.CITY_HISTORY_SQL),
    (hp.area_history, hs.AREA_HISTORY_SQL),
    (hp.history_build, hs.HISTORY_BUILD_SQL),
    (hp.history_table_read, hs.HISTORY_TABLE_READ_SQL),
    (hp.period_replace, hs.PERIOD_REPLACE_SQL),
    (hp.history_refresh, hs.HISTORY_REFRESH_SQL),
    (fp.forecast_json_scan, fs.FORECAST_JSON_SCAN_SQL),
    (fp.forecast_doc_validation, fs.FORECAST_DOC_VALIDATION_SQL),
    (fp.latest_forecast_doc, fs.LATEST_FORECAST_DOC_SQL),
    (fp.forecast_flatten, fs.FORECAST_FLATTEN_SQL),
    (fp.forecast_local_time, fs.FORECAST_LOCAL_TIME_SQL),
    (fp.forecast_bins, fs.FORECAST_BINS_SQL),
    (fp.match_key, fs.MATCH_KEY_SQL),
    (fp.forecast_hours, fs.FORECAST_HOURS_SQL),
    (fp.forecast_envelope, fs.FORECAST_ENVELOPE_SQL),
    (fp.history_candidates, fs.HISTORY_CANDIDATES_SQL),
    (fp.area_domain, fs.AREA_DOMAIN_SQL),
    (fp.asof_nearest, fs.ASOF_NEAREST_SQL),
    (fp.asof_nearest_by_area, fs.ASOF_NEAREST_BY_AREA_SQL),
    (fp.city_forecast, fs.CITY_FORECAST_SQL),
    (fp.area_forecast, fs.AREA_FORECAST_SQL),
    (fp.forecast_update, fs.FORECAST_UPDATE_SQL),
    (fp.forecast_multi_doc, fs.FORECAST_MULTI_DOC_SQL),
    (fp.forecast_unfiltered, fs.FORECAST_UNFILTERED_SQL),
    (fp.forecast_ordered, fs.FORECAST_ORDERED_SQL),
    (vp.time_options, vs.TIME_OPTIONS_SQL),
    (vp.forecast_caption, vs.FORECAST_CAPTION_SQL),
    (vp.metric_labels, vs.METRIC_LABELS_SQL),
    (vp.metric_range, vs.METRIC_RANGE_SQL),
    (vp.city_series, vs.CITY_SERIES_SQL),
    (vp.city_series_long, vs.CITY_SERIES_LONG_SQL),
    (vp.boundary_join, vs.BOUNDARY_JOIN_SQL),
    (vp.area_snapshot, vs.AREA_SNAPSHOT_SQL),
    (vp.area_map_view, vs.AREA_MAP_VIEW_SQL),
    (fp.forecast_backtest, fs.FORECAST_BACKTEST_SQL),
    (hp.history_coverage, hs.HISTORY_COVERAGE_SQL),
    (rp.cab_shifts, rs.CAB_SHIFTS_SQL),
    (rp.history_audit, rs.HISTORY_AUDIT_SQL),
    (rp.weather_forecast_error, rs.WEATHER_FORECAST_ERROR_SQL),
    (rp.trip_completeness, rs.TRIP_COMPLETENESS_SQL),
    (rp.weather_effect, rs.WEATHER_EFFECT_SQL),
    (rp.area_forecast_by_name, rs.AREA_FORECAST_BY_NAME_SQL),
]

DATA_SETS = [name for name in ("sf0.001", "odd") if os.path.isdir(data_dir(name))]


@pytest.fixture(scope="module", params=DATA_SETS)
def data(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data, query, sql):
    folder, con = data
    diff = compare(query(spark, folder), con, sql)
    assert diff is None, diff


ZONE_SENSITIVE = [
    (hp.trip_hour, hs.TRIP_HOUR_SQL),
    (hp.calendar_keys, hs.CALENDAR_KEYS_SQL),
    (hp.city_history, hs.CITY_HISTORY_SQL),
    (fp.forecast_hours, fs.FORECAST_HOURS_SQL),
    (vp.time_options, vs.TIME_OPTIONS_SQL),
    (vp.forecast_caption, vs.FORECAST_CAPTION_SQL),
]


@pytest.mark.parametrize("query,sql", ZONE_SENSITIVE, ids=[q.__name__ for q, _ in ZONE_SENSITIVE])
def test_results_do_not_depend_on_the_session_zone(spark, query, sql):
    folder = data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        diff = compare(query(spark, folder), duck(folder), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert diff is None, diff


def test_approximate_cab_count_is_within_five_percent(spark):
    folder = data_dir("sf0.001")
    approx = {r["startrnd"]: r for r in hp.hourly_city_metrics_approx(spark, folder).collect()}
    exact = {r["startrnd"]: r for r in hp.hourly_city_metrics(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for hour, e in exact.items():
        a = approx[hour]
        assert abs(a["taxis"] - e["taxis"]) <= 0.05 * e["taxis"]
        assert a["rides"] == e["rides"] and abs(a["sum_fares"] - e["sum_fares"]) < 1e-6


PARSE_SENSITIVE = [
    (hp.trip_hour, hs.TRIP_HOUR_SQL),
    (hp.hourly_ratios, hs.HOURLY_RATIOS_SQL),
    (fp.forecast_json_scan, fs.FORECAST_JSON_SCAN_SQL),
    (fp.area_domain, fs.AREA_DOMAIN_SQL),
]


@pytest.mark.parametrize("query,sql", PARSE_SENSITIVE, ids=[q.__name__ for q, _ in PARSE_SENSITIVE])
def test_results_do_not_depend_on_ansi_mode(spark, query, sql):
    folder = data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        diff = compare(query(spark, folder), duck(folder), sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert diff is None, diff
