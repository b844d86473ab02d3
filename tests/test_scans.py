"""CSV scans on made-up objects: positional sidecar schemas and prefix selection."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cabcast.sources.files import scan_csv_by_position, scan_prefix, sidecar_schema


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_sidecar_binds_by_position_and_drops_the_unnamed_field(spark, scratch):
    _write(f"{scratch}/schema.csv", "id,fare,note,\nstring,double,string,string\n")
    # Made-up rows: the header names differ from the sidecar's; one fare is not a number.
    _write(f"{scratch}/data/part.csv", 'Trip,Fare Amount,Remark,\na,1.5,"x, y",\nb,oops,"",\nc,,plain,\n')
    schema = sidecar_schema(spark, f"{scratch}/schema.csv")
    assert [f.name for f in schema.fields][:3] == ["id", "fare", "note"]
    rows = sorted(tuple(r) for r in scan_csv_by_position(spark, f"{scratch}/data", schema).collect())
    assert rows == [("a", 1.5, "x, y"), ("b", None, ""), ("c", None, "plain")]


def test_prefix_scan_selects_keys_and_reports_them(spark, scratch):
    header = "id,v\n"
    _write(f"{scratch}/taxi/trips_2019.csv", header + "1,a\n")
    _write(f"{scratch}/taxi/nested/deep.csv", header + "2,b\n")
    _write(f"{scratch}/taxi_old/backup.csv", header + "3,c\n")
    _write(f"{scratch}/taxi/samples/preview.CSV", header + "4,d\n")
    _write(f"{scratch}/weather/lcd.csv", header + "5,e\n")
    schema = spark.createDataFrame([], "id string, v string").schema
    rows = sorted(tuple(r) for r in scan_prefix(spark, scratch, "taxi", schema).collect())
    assert rows == [("1", "a", "taxi/trips_2019.csv"), ("2", "b", "taxi/nested/deep.csv"),
                    ("3", "c", "taxi_old/backup.csv")]


def test_objects_are_read_in_splits_though_fields_may_hold_line_breaks(spark, scratch):
    # Made-up notes: quotes and commas in one object, a line break inside a field in the other.
    _write(f"{scratch}/taxi/long.csv", "id,v\n" + "".join(f'{i},"say ""{i}"", then stop"\n' for i in range(2000)))
    _write(f"{scratch}/taxi/broken.csv", 'id,v\na,"first\r\nsecond, ""third"""\nb,5" pipe\nc,""\nd,\n')
    schema = spark.createDataFrame([], "id string, v string").schema
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        found = scan_prefix(spark, scratch, "taxi", schema, line_breaks=True)
        long = found.where("src_key = 'taxi/long.csv'")
        assert long.groupBy(F.spark_partition_id()).count().count() > 4
        assert {tuple(r) for r in long.select("id", "v").collect()} == {(str(i), f'say "{i}", then stop') for i in range(2000)}
        broken = {r["id"]: r["v"] for r in found.where("src_key = 'taxi/broken.csv'").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert broken == {"a": 'first\r\nsecond, "third"', "b": '5" pipe', "c": "", "d": None}


def test_an_object_in_parts_has_its_folder_as_key(spark, scratch):
    rows = spark.range(40).selectExpr("cast(id as string) id", "'x' v").repartition(4)
    for key in ("taxi/trips_2019.csv", "taxi/samples/preview.CSV", "taxi/notes.txt", "weather/lcd.csv"):
        rows.write.option("header", True).csv(f"{scratch}/{key}")
    found = scan_prefix(spark, scratch, "taxi", rows.schema, in_parts=True)
    assert [tuple(r) for r in found.groupBy("src_key").count().collect()] == [("taxi/trips_2019.csv", 40)]
