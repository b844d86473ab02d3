"""Forecast update: landed forecast documents and stored history to prediction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcast.functions.calendar import hour_floor
from cabcast.operators import forecast as FC
from cabcast.operators import trips as TR
from cabcast.operators.history import CONDITION_KEYS, JOINED_METRICS, history_by_condition, hourly_weather_join
from cabcast.operators.weather import binned_weather
from cabcast.plans import history as HP
from cabcast.schemas import AREA_FORECAST, CITY_FORECAST, FORECAST_DOCS, METRIC_NAMES
from cabcast.sources.files import read_table
from cabcast.sources.store import TableStore, default_store_root

CITY_FORECAST_TABLE, AREA_FORECAST_TABLE = "city_forecast", "area_forecast"
PUBLISHED_COLUMNS = ["grain", "comm_pick", "time", "tdry", "precip", "crit", *METRIC_NAMES]


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_docs", FORECAST_DOCS)


def latest_hours(valid: DataFrame) -> DataFrame:
    """Forecast hours of the valid document fetched last (a one-row broadcast semi join)."""
    latest = FC.latest_document(valid).select("doc_id")
    return FC.forecast_hours(valid).join(latest, "doc_id", "left_semi")


def forecast_tables(
    hours: DataFrame, city_history: DataFrame | None, area_history: DataFrame | None,
    use_envelope: bool = True, keep_doc: bool = False, grains: tuple[str, ...] = ("city", "area"),
) -> tuple[DataFrame | None, DataFrame | None]:
    """(city forecast, area forecast) in their published column layout; a grain not asked for is None."""
    city, area = FC.predictions(hours, city_history, area_history, use_envelope, grains)
    lead = ["doc_id"] if keep_doc else []
    return (
        city.select(*lead, *[f.name for f in CITY_FORECAST.fields]) if city is not None else None,
        area.select(*lead, *[f.name for f in AREA_FORECAST.fields]) if area is not None else None,
    )


def published_union(city: DataFrame, area: DataFrame, keep_doc: bool = False) -> DataFrame:
    """Both prediction tables as one frame with ``grain``; city rows have a null area."""
    lead = ["doc_id"] if keep_doc else []
    c = city.select(*lead, F.lit("city").alias("grain"), F.lit(None).cast("int").alias("comm_pick"),
                    *[x for x in city.columns if x not in lead])
    a = area.select(*lead, F.lit("area").alias("grain"), *[x for x in area.columns if x not in lead])
    return c.unionByName(a).select(*lead, *PUBLISHED_COLUMNS)


def publish_forecasts(store: TableStore, city: DataFrame, area: DataFrame, run_id: str | None = None,
                      note: dict | None = None) -> str:
    """Replace both prediction tables together: readers see both new tables or both old ones."""
    return store.replace({CITY_FORECAST_TABLE: city, AREA_FORECAST_TABLE: area}, run_id=run_id, note=note)


def read_published(store: TableStore) -> DataFrame:
    """The prediction tables readers currently see, as one frame.

    Both tables are always committed by the same run, so taking each table's
    latest commit gives a consistent pair.
    """
    tables = store.read_many([CITY_FORECAST_TABLE, AREA_FORECAST_TABLE])
    return published_union(tables[CITY_FORECAST_TABLE], tables[AREA_FORECAST_TABLE])


def run_forecast_update(docs: DataFrame, history_store: TableStore, out_store: TableStore) -> str:
    """Entry job: predictions for the latest valid document from stored history, published as a pair."""
    city_h, area_h = HP.read_history(history_store)
    hours = latest_hours(FC.valid_documents(docs))
    city, area = forecast_tables(hours, city_h, area_h)
    return publish_forecasts(out_store, city, area)


# ---------------------------------------------------------------- named queries

def valid_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable forecast documents of a data folder, parsed."""
    return FC.valid_documents(load_documents(spark, data_dir))


def latest_inputs(
    spark: SparkSession, data_dir: str, grains: tuple[str, ...] = ("city", "area")
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """(latest document's hours, city history, area history); a grain not asked for is None."""
    if "area" in grains:
        city_h, area_h = HP.stored_history(spark, data_dir, grains)
    else:
        city_h, area_h = HP.history_tables(
            HP.trip_objects(HP.load_trips(spark, data_dir)), HP.load_weather(spark, data_dir))
    return (latest_hours(valid_docs(spark, data_dir)),
            city_h if "city" in grains else None, area_h if "area" in grains else None)


def forecast_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of every landed document, parsed with the declared schema."""
    return FC.scan_summary(FC.parse_documents(load_documents(spark, data_dir)))


def document_validation(docs: DataFrame) -> DataFrame:
    return FC.document_verdicts(FC.parse_documents(docs)).select("doc_id", "valid", "reason")


def write_quarantine(docs: DataFrame, path: str) -> None:
    """Append the unusable documents, as landed, with their reason."""
    verdicts = FC.document_verdicts(FC.parse_documents(docs))
    verdicts.where(~F.col("valid")).select("doc_id", "landed_at", "src_key", "body", "reason").write.mode(
        "append"
    ).parquet(path)


def forecast_doc_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per document; invalid ones are also appended to a quarantine folder."""
    docs = load_documents(spark, data_dir)
    write_quarantine(docs, f"{default_store_root(spark, 'forecast_doc_validation')}/quarantine")
    return document_validation(docs)


def latest_forecast_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid document all single-document predictions use."""
    return FC.latest_document(valid_docs(spark, data_dir)).select("doc_id", "landed_at", "fetch_dt")


def forecast_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading of every valid document."""
    return FC.readings(valid_docs(spark, data_dir))


def forecast_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local wall-clock time of every reading."""
    return FC.forecast_hours(valid_docs(spark, data_dir)).select("doc_id", "pos", "time")


def forecast_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and rain bins of every reading, forecast-side rules."""
    return FC.forecast_hours(valid_docs(spark, data_dir)).select("doc_id", "pos", "tdry", "precip", "trnd", "prnd")


def match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match key of every reading."""
    return FC.forecast_hours(valid_docs(spark, data_dir)).select("doc_id", "pos", "crit")


def forecast_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast-hours table of every valid document."""
    return FC.forecast_hours(valid_docs(spark, data_dir))


def forecast_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature-bin and weekday range of every valid document."""
    return FC.envelopes(FC.forecast_hours(valid_docs(spark, data_dir)))


def history_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows inside the latest document's envelope, both grains, with their match key."""
    hours, city_h, area_h = latest_inputs(spark, data_dir)
    env = FC.envelopes(hours).drop("doc_id")
    city = FC.within_envelope(city_h, env).drop("env")
    area = FC.within_envelope(area_h, env).drop("env")
    return FC.with_match_key(HP.history_union(city, area))


def area_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas the latest area forecast covers: every integer between the lowest and highest candidate area."""
    hours, _, area_h = latest_inputs(spark, data_dir, ("area",))
    env = FC.envelopes(hours).drop("doc_id")
    cand = FC.within_envelope(area_h, env)
    dom = FC.area_domains(cand)
    return dom.select(F.explode(F.sequence("a_min", "a_max")).alias("comm_pick"))


def _all_hours_unfiltered(spark: SparkSession, data_dir: str, grains: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    city_h, area_h = HP.stored_history(spark, data_dir, grains)
    hours = FC.forecast_hours(valid_docs(spark, data_dir))
    return FC.predictions(hours, city_h, area_h, use_envelope=False, grains=grains)


def asof_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast hour of every valid document matched to the nearest city history row."""
    city, _ = _all_hours_unfiltered(spark, data_dir, ("city",))
    return city.select("doc_id", "pos", "crit", "match_crit", *METRIC_NAMES)


def asof_nearest_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast hour of every valid document matched within each area of the history."""
    _, area = _all_hours_unfiltered(spark, data_dir, ("area",))
    return area.select("doc_id", "comm_pick", "pos", "crit", "match_crit", *METRIC_NAMES)


def city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide predictions for the latest document."""
    city, _ = forecast_tables(*latest_inputs(spark, data_dir, ("city",)), grains=("city",))
    return city


def area_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area predictions for the latest document."""
    _, area = forecast_tables(*latest_inputs(spark, data_dir, ("area",)), grains=("area",))
    return area


def forecast_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run history build then the forecast update into fresh stores; return the published pair."""
    root = default_store_root(spark, "forecast_update")
    history_store = TableStore(spark, f"{root}/history")
    HP.run_history_build(spark, data_dir, history_store)
    out = TableStore(spark, f"{root}/published")
    run_forecast_update(load_documents(spark, data_dir), history_store, out)
    return read_published(out)


def forecast_multi_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every valid document at once, each with its own envelope and area domain."""
    city_h, area_h = HP.stored_history(spark, data_dir)
    hours = FC.forecast_hours(valid_docs(spark, data_dir))
    city, area = forecast_tables(hours, city_h, area_h, keep_doc=True)
    return published_union(city, area, keep_doc=True)


def forecast_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the latest document with every history row a candidate."""
    hours, city_h, area_h = latest_inputs(spark, data_dir)
    return published_union(*forecast_tables(hours, city_h, area_h, use_envelope=False))


def ordered(published: DataFrame) -> DataFrame:
    """Reading order of published predictions: city rows by time, area rows by area then time."""
    w = Window.partitionBy("grain").orderBy(F.col("comm_pick").asc_nulls_first(), "time")
    return published.select("grain", F.row_number().over(w).cast("int").alias("rank"), "comm_pick", "time")


def forecast_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every published prediction row in reading order."""
    hours, city_h, area_h = latest_inputs(spark, data_dir)
    return ordered(published_union(*forecast_tables(hours, city_h, area_h)))


def backtest(city_predictions: DataFrame, observed_hourly: DataFrame) -> DataFrame:
    """Per document: how far its city predictions were from the hourly city metrics observed.

    ``city_predictions`` carries doc_id, time, rides and d_hr_cab; each
    forecast time is compared with the observed metrics of the hour it falls
    in.  Hours without observations are left out.  Output: doc_id, hours,
    rides_mae, rides_bias (predicted minus observed) and d_hr_cab_mae.
    """
    pred = city_predictions.select("doc_id", hour_floor(F.col("time")).alias("hour_start"),
                                   F.col("rides").alias("pred_rides"), F.col("d_hr_cab").alias("pred_d_hr_cab"))
    obs = observed_hourly.select(F.col("startrnd").alias("hour_start"), F.col("rides").alias("obs_rides"),
                                 F.col("d_hr_cab").alias("obs_d_hr_cab"))
    pairs = pred.join(obs, "hour_start").where(F.col("pred_rides").isNotNull())
    return pairs.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs(F.col("pred_rides") - F.col("obs_rides"))).alias("rides_mae"),
        F.avg(F.col("pred_rides") - F.col("obs_rides")).alias("rides_bias"),
        F.avg(F.abs(F.col("pred_d_hr_cab") - F.col("obs_d_hr_cab"))).alias("d_hr_cab_mae"),
    )


def history_without(joined: DataFrame, hours: DataFrame) -> DataFrame:
    """Per document: the city history inside its envelope, as if the hours it forecasts had never been observed.

    ``joined`` holds hourly city metrics with their condition.  Conditions that
    the horizon doesn't touch keep their mean over all hours, which documents
    share.  The others are averaged anew over the hours that remain; without
    any they drop out.
    """
    means = [F.avg(m).alias(m) for m in JOINED_METRICS]
    known = joined.where("prnd is not null and trnd is not null")
    horizon = hours.select("doc_id", hour_floor(F.col("time")).alias("startrnd")).distinct()
    touched = known.join(horizon, "startrnd").select("doc_id", *CONDITION_KEYS).distinct()
    envelopes = FC.envelopes(hours)
    inside = F.col("trnd").between(F.col("t_min"), F.col("t_max")) & F.col("day").between(F.col("d_min"), F.col("d_max"))
    remaining = touched.join(envelopes, "doc_id").where(inside).select("doc_id", *CONDITION_KEYS).join(known, CONDITION_KEYS).join(
        horizon, ["doc_id", "startrnd"], "left_anti").groupBy("doc_id", *CONDITION_KEYS).agg(*means)
    env = F.struct(*[F.col(c) for c in FC.ENVELOPE_FIELDS]).alias("env")
    whole = FC.within_envelope(known.groupBy(*CONDITION_KEYS).agg(*means), envelopes.drop("doc_id").distinct())
    untouched = whole.join(envelopes.select("doc_id", env), "env").join(touched, ["doc_id", *CONDITION_KEYS], "left_anti")
    return untouched.select(remaining.columns).unionByName(remaining)


def holdout_errors(hours: DataFrame, hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Per document of ``hours``: errors of its city predictions from a history without the hours it forecasts."""
    history = FC.with_match_key(history_without(hourly_weather_join(hourly, binned_weather(weather)), hours))
    found = FC.asof_nearest(
        hours.select("doc_id", "pos", "time", "crit"),
        history.select("doc_id", "crit", "rides", "d_hr_cab"), key="crit", by=["doc_id"], match_col="match_crit")
    seen = hourly.select(F.col("startrnd").alias("at"), F.col("rides").alias("o_rides"), F.col("d_hr_cab").alias("o_d_hr_cab"))
    pairs = found.where("match_crit is not null").join(seen, hour_floor(F.col("time")) == F.col("at"))
    errors = [f(F.col(m) - F.col(f"o_{m}")).alias(f"{m}_{name}") for m in ("rides", "d_hr_cab")
              for name, f in (("mae", lambda e: F.avg(F.abs(e))), ("bias", F.avg))]
    measured = pairs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("hours"), *errors)
    return hours.select("doc_id").distinct().join(measured, "doc_id", "left").fillna(0, subset=["hours"])


def forecast_backtest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real error of every valid document's city predictions."""
    trips = HP.trip_objects(HP.load_trips(spark, data_dir))
    store = TableStore(spark, default_store_root(spark, "hourly_city_metrics"))
    store.replace({"hourly": TR.hourly_city_metrics(HP.known_hour_partials(trips))})
    return holdout_errors(FC.forecast_hours(valid_docs(spark, data_dir)), store.read("hourly"), HP.load_weather(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every valid document's city predictions against the hours later observed.

    Each document is predicted as if it were the latest (its own envelope).
    The history is built from all trip objects, including the hours being
    compared, so this measures how well the analog matching fits rather than a
    held-out error.
    """
    trips = HP.trip_objects(HP.load_trips(spark, data_dir))
    store = TableStore(spark, default_store_root(spark, "hourly_city_metrics"))
    store.replace({"hourly": TR.hourly_city_metrics(HP.known_hour_partials(trips))})
    hourly = store.read("hourly")
    joined = hourly_weather_join(hourly, binned_weather(HP.load_weather(spark, data_dir)))
    city_h = history_by_condition(joined, by_area=False)
    hours = FC.forecast_hours(valid_docs(spark, data_dir))
    city, _ = forecast_tables(hours, city_h, None, keep_doc=True, grains=("city",))
    return backtest(city, hourly)
