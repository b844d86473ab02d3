"""Nearest as-of join: the hand-computed match cases and seeded random cases against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cabcast.functions import match_key
from cabcast.operators.asof import asof_nearest

HISTORY = [  # name, hour, day, trnd, prnd
    ("h1", 8, 1, 40.0, 0.0), ("h2", 8, 1, 60.0, 0.0), ("h3", 8, 1, 40.0, 0.2), ("h4", 8, 1, 40.0, 1.0),
    ("h5", 8, 1, 60.0, 0.2), ("h6", 8, 3, 30.0, 0.0), ("h7", 0, 1, 40.0, 0.0), ("h8", 8, 3, 50.0, 0.0),
]
FORECAST = [  # name, hour, day, trnd, prnd, expected match
    ("f1", 8, 1, 60.0, 0.0, "h2"), ("f2", 8, 1, 50.0, 0.0, "h1"), ("f3", 8, 1, 50.0, 0.2, "h4"),
    ("f4", 8, 2, 50.0, 0.0, "h6"), ("f5", 0, 1, 40.0, 0.2, "h7"), ("f6", 8, 1, 40.0, 2.4, "h4"),
    ("f7", 23, 7, 40.0, 0.0, "h8"),
]


def _keyed(df):
    return df.withColumn("crit", match_key(F.col("hour"), F.col("day"), F.col("trnd"), F.col("prnd")))


def test_match_cases(spark):
    hist = _keyed(spark.createDataFrame(HISTORY, "name string, hour int, day int, trnd double, prnd double"))
    fore = _keyed(spark.createDataFrame([r[:5] for r in FORECAST], "f string, hour int, day int, trnd double, prnd double"))
    out = asof_nearest(fore.select("f", "crit"), hist.select("crit", "name"), key="crit")
    got = {r["f"]: r["name"] for r in out.collect()}
    assert got == {r[0]: r[5] for r in FORECAST}


def _brute(left, right):
    """Per left row: the right row of its group with the smallest distance, then key, then payload."""
    out = {}
    for lid, g, k in left:
        if k is None:
            continue
        cands = [(abs(k - rk), rk, p) for rg, rk, p in right if rg == g and rk is not None]
        out[lid] = min(cands)[1:] if cands else (None, None)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_random_against_brute_force(spark, seed):
    rng = random.Random(seed)
    groups = ["a", "b", "c", "empty"]
    keys = [rng.choice([-3.5, -1.0, 0.0, 0.5, 2.0, 2.5, 7.25, 10.0, -20.0]) for _ in range(20)]
    right = [(rng.choice(groups[:3]), rng.choice(keys + [None]), rng.randint(0, 5)) for _ in range(25)]
    left = [(i, rng.choice(groups), rng.choice(keys + [None, 1.25, 4.5, 100.0, -50.0])) for i in range(60)]
    rdf = spark.createDataFrame(right, "g string, k double, p int").repartition(rng.choice([1, 3, 7]))
    ldf = spark.createDataFrame(left, "id int, g string, k double").repartition(rng.choice([1, 4]))
    out = asof_nearest(ldf, rdf, key="k", by=["g"], payload=["p"], match_col="mk")
    got = {r["id"]: (r["mk"], r["p"]) for r in out.collect()}
    assert got == _brute(left, right)


def test_no_by_single_group_and_exact_ties(spark):
    right = spark.createDataFrame([(0.0, 1), (2.0, 2), (2.0, 0), (4.0, 3)], "k double, p int")
    left = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, -9.0), (5, 9.0)], "id int, k double")
    got = {r["id"]: (r["match_key"], r["p"]) for r in asof_nearest(left, right, key="k").collect()}
    # Equal distances go to the lower key; equal keys to the smaller payload.
    assert got == {1: (0.0, 1), 2: (2.0, 0), 3: (2.0, 0), 4: (0.0, 1), 5: (4.0, 3)}


def test_clashing_payload_is_rejected(spark):
    right = spark.createDataFrame([(0.0, 1)], "k double, p int")
    left = spark.createDataFrame([(1.0, 5)], "k double, p int")
    with pytest.raises(ValueError):
        asof_nearest(left, right, key="k")


def test_area_rows_are_hours_times_the_area_domain(spark):
    from tests.conftest import data_dir
    from cabcast.plans import forecast as fp

    folder = data_dir("sf0.001")
    hours = fp.latest_hours(fp.FC.valid_documents(fp.load_documents(spark, folder))).where("crit IS NOT NULL").count()
    domain = fp.area_domain(spark, folder).count()
    assert fp.area_forecast(spark, folder).count() == hours * domain


def test_relanded_copies_get_identical_predictions(spark):
    from pyspark.sql import functions as F

    from tests.conftest import data_dir
    from cabcast.plans import forecast as fp
    from cabcast.plans import history as hp

    folder = data_dir("sf0.001")
    docs = fp.load_documents(spark, folder)
    first = fp.FC.valid_documents(docs).orderBy("doc_id").select("doc_id").first()["doc_id"]
    copy_id = 10**9
    copy = docs.where(F.col("doc_id") == first).withColumn("doc_id", F.lit(copy_id).cast("bigint"))
    hours = fp.FC.forecast_hours(fp.FC.valid_documents(docs.unionByName(copy)))
    city_h, area_h = hp.history_tables(hp.trip_objects(hp.load_trips(spark, folder)), hp.load_weather(spark, folder))
    rows = fp.published_union(*fp.forecast_tables(hours, city_h, area_h, keep_doc=True), keep_doc=True)

    def of(doc_id):
        return sorted(tuple(r)[1:] for r in rows.where(F.col("doc_id") == doc_id).collect())

    original = of(first)
    assert original and original == of(copy_id)
