"""Trip and document streams: restarts, replays and new checkpoints."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from cabcast.plans import history as HP
from cabcast.sources.store import TableStore
from cabcast.streaming import forecast_refresh as FR
from cabcast.streaming import trips as ST
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


def _rides(tables):
    return tables.hourly_metrics().where("grain = 'city'").agg(F.sum("rides")).first()[0]


def test_a_new_checkpoint_keeps_what_earlier_streams_added(spark, scratch):
    trips = HP.load_trips(spark, data_dir("sf0.001")).where("trip_tot < 500").limit(40).cache()
    tables = ST.TripTables(spark, f"{scratch}/tables")
    for k, part in enumerate([trips.where("taxi < '8'"), trips.where("not taxi < '8' or taxi is null")]):
        part.write.parquet(f"{scratch}/landing{k}")
        stream = ST.read_trip_stream(spark, f"{scratch}/landing{k}")
        ST.start_hourly_metrics_stream(stream, tables, f"{scratch}/checkpoint{k}", available_now=True).awaitTermination()
    assert _rides(tables) == trips.count()


def test_a_replayed_trip_batch_counts_once(spark, scratch):
    trips = HP.load_trips(spark, data_dir("sf0.001")).where("trip_tot < 500").limit(20).cache()
    tables = ST.TripTables(spark, scratch)
    for _ in range(2):
        tables.apply(trips, 0, "one")
    assert _rides(tables) == trips.count()
    tables.apply(trips, 0, "other")
    assert _rides(tables) == 2 * trips.count()


def test_a_replayed_document_batch_leaves_the_same_quarantine(spark, scratch):
    # a body cut short on purpose
    docs = spark.sql("select 1L doc_id, timestamp_ntz'2020-01-01 00:00:00' landed_at, 'a.json' src_key, '{\"lat\": 4' body")
    out = TableStore(spark, scratch)
    for _ in range(2):
        FR.publish_batch(docs, 3, out, out, "one")
    assert spark.read.parquet(f"{scratch}/{FR.QUARANTINE}").count() == 1


def test_a_batch_renews_only_the_hours_it_touches(spark, scratch):
    trips = HP.trip_objects(HP.load_trips(spark, data_dir("sf0.001")))
    weather = HP.load_weather(spark, data_dir("sf0.001"))
    tables = ST.TripTables(spark, scratch)
    late = (F.substring("start_str", 1, 10) == "07/04/2019") & (F.xxhash64("id") % 2 == 0)
    tables.apply(trips.where(~F.coalesce(late, F.lit(False))), 0, "first")
    # The sums of another month become unreadable, so a batch that read them would fail.
    other = f"{scratch}/partials/batch=first-0/month=2019-08"
    kept = {name: open(f"{other}/{name}", "rb").read() for name in os.listdir(other) if name.endswith(".parquet")}
    assert kept and trips.where(late).count()
    for name in kept:
        with open(f"{other}/{name}", "wb") as file:
            file.write(b"not a table")
        os.remove(f"{other}/.{name}.crc")
    tables.apply(trips.where(late), 0, "second")
    renewed = spark.read.schema(ST.HOURLY_SCHEMA).parquet(f"{scratch}/hours/batch=second-0").select(F.to_date("startrnd")).distinct()
    assert [str(r[0]) for r in renewed.collect()] == ["2019-07-04"]
    for got, want in zip(tables.history(weather), HP.history_tables(trips, weather)):
        assert rows_of_spark(got) == rows_of_spark(want)


def test_renewing_hours_deals_the_stored_sums_once(spark, scratch):
    tables = ST.TripTables(spark, scratch)
    tables.apply(HP.load_trips(spark, data_dir("sf0.001")), 0)
    touched = spark.read.schema(ST.SUMS_SCHEMA).parquet(tables.sums).select("month", "startrnd").distinct()
    plan = ST.hourly_rows(tables.sums_of(touched))._jdf.queryExecution().executedPlan().toString()
    dealt = {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)}
    # Those without the cab carry hourly sums, and the one by month the touched hours.
    assert {keys for keys in dealt if "taxi" in keys} == {"startrnd, taxi"}


def test_a_batch_is_stored_without_merging_it_first(spark):
    plan = ST.trip_sums(HP.load_trips(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
