"""Table store and period store: atomic replacement, kept definitions, period refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabcast.sources.periods import PeriodStore
from cabcast.sources.store import TableStore


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pair_is_replaced_together(spark, scratch):
    store = TableStore(spark, scratch)
    old_a = spark.createDataFrame([(1, "x")], "k int, v string")
    old_b = spark.createDataFrame([(10,)], "n bigint")
    store.replace({"a": old_a, "b": old_b})
    new_a = spark.createDataFrame([(2, "y"), (3, "z")], "k int, v string")
    failing_b = spark.range(3).select(F.raise_error(F.lit("write fails")).cast("bigint").alias("n"))
    with pytest.raises(Exception):
        store.replace({"a": new_a, "b": failing_b})
    # The failure after the first write leaves the earlier pair visible.
    assert _rows(store.read("a")) == [(1, "x")]
    assert _rows(store.read("b")) == [(10,)]
    store.replace({"a": new_a, "b": spark.createDataFrame([(20,)], "n bigint")})
    assert _rows(store.read("a")) == [(2, "y"), (3, "z")]
    assert _rows(store.read("b")) == [(20,)]


def test_replacement_keeps_the_definition_and_leaves_no_stale_rows(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace({"t": spark.createDataFrame([(1, 1.5, "a")], "id bigint, x double, s string")})
    # New rows arrive with other column order and narrower types.
    store.replace({"t": spark.createDataFrame([("b", 2, 7)], "s string, x int, id int")})
    t = store.read("t")
    assert [(f.name, f.dataType.simpleString()) for f in t.schema.fields] == [("id", "bigint"), ("x", "double"), ("s", "string")]
    assert _rows(t) == [(7, 2.0, "b")]


def test_missing_column_is_rejected(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace({"t": spark.createDataFrame([(1, 2)], "a int, b int")})
    with pytest.raises(ValueError):
        store.replace({"t": spark.createDataFrame([(1,)], "a int")})


def test_read_of_unknown_table_fails(spark, scratch):
    with pytest.raises(KeyError):
        TableStore(spark, scratch).read("nothing")


def test_period_refresh_replaces_only_its_period(spark, scratch):
    schema = "id string, v int, src_key string"
    periods = PeriodStore(spark, scratch)
    periods.write(spark.createDataFrame(
        [("a", 1, "taxi/trips_2019.csv"), ("b", 2, "taxi/trips_2020.csv"), ("b", 2, "taxi/trips_2020.csv"),
         ("c", 3, "taxi/trips_2020.csv")], schema))
    periods.replace(spark.createDataFrame([("b", 20, "taxi/trips_2020.csv"), ("d", 4, "taxi/trips_2020.csv")], schema), "taxi/trips_2020.csv")
    got = _rows(periods.read(spark.createDataFrame([], schema).schema))
    assert got == [("a", 1, "taxi/trips_2019.csv"), ("b", 20, "taxi/trips_2020.csv"), ("d", 4, "taxi/trips_2020.csv")]


def test_old_versions_go_and_readers_can_finish(spark, scratch):
    TableStore(spark, scratch).replace({"a": spark.range(1)}, run_id="someone-else")
    store = TableStore(spark, scratch, keep=2)
    opened = None
    for n in range(2, 6):
        store.replace({"a": spark.range(n)})
        if opened is not None:  # a reader that opened the version before this one
            assert opened.count() == n - 1
        opened = store.read("a")
    kept = sorted(spark.read.parquet(f"{scratch}/a/{run}").count() for run in os.listdir(f"{scratch}/a"))
    assert kept == [1, 4, 5]  # the other writer's version and the last two
    with pytest.raises(ValueError):
        TableStore(spark, scratch, keep=1)
