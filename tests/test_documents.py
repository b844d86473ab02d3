"""Forecast documents: every validation reason and the flattening edge cases, on made-up bodies."""

from __future__ import annotations

import datetime as dt
import json

from cabcast.operators import forecast as FC
from cabcast.schemas import FORECAST_DOCS

LANDED = dt.datetime(2020, 1, 6, 12, 0)


def _reading(dt_, temp, rain=None, snow=None):
    r = {"dt": dt_, "temp": temp}
    if rain is not None:
        r["rain"] = rain
    if snow is not None:
        r["snow"] = snow
    return r


# Made-up forecast documents for the test.
GOOD = {"timezone_offset": -21600, "current": _reading(1578322800, 45.0),
        "hourly": [_reading(1578322800, 44.0), _reading(1578326400, 45.0, rain={"1h": 0.21}),
                   _reading(1578330000, 55.0, rain={"3h": 1.0}), _reading(1578333600, 30.0, snow={"1h": 2.0})]}
BODIES = {
    1: json.dumps(GOOD),
    2: json.dumps(GOOD)[:40],
    3: "[1, 2]",
    4: "null",
    5: "",
    6: json.dumps({**GOOD, "timezone_offset": "-21600"}),
    7: json.dumps({k: v for k, v in GOOD.items() if k != "current"}),
    8: json.dumps({**GOOD, "current": {"dt": 1578322800}}),
    9: json.dumps({k: v for k, v in GOOD.items() if k != "hourly"}),
    10: json.dumps({**GOOD, "hourly": {"0": 1}}),
    11: json.dumps({**GOOD, "hourly": []}),
    12: json.dumps({**GOOD, "hourly": GOOD["hourly"][:1]}),
}
EXPECTED_REASONS = {1: None, 2: "unparseable", 3: "unparseable", 4: "unparseable", 5: "unparseable",
                    6: "no_offset", 7: "no_current", 8: "no_current", 9: "no_hourly", 10: "no_hourly",
                    11: None, 12: None}


def _docs(spark):
    rows = [(i, LANDED, f"forecast/{i}.json", b) for i, b in BODIES.items()]
    return spark.createDataFrame(rows, FORECAST_DOCS)


def test_every_reason(spark):
    verdicts = FC.document_verdicts(FC.parse_documents(_docs(spark))).select("doc_id", "valid", "reason").collect()
    got = {r["doc_id"]: (r["valid"], r["reason"]) for r in verdicts}
    assert got == {i: (reason is None, reason) for i, reason in EXPECTED_REASONS.items()}


def test_flatten_skips_the_first_hourly_reading_and_reads_only_rain_1h(spark):
    hours = FC.forecast_hours(FC.valid_documents(_docs(spark))).collect()
    by_doc = {}
    for r in hours:
        by_doc.setdefault(r["doc_id"], {})[r["pos"]] = r
    assert set(by_doc) == {1, 11, 12}
    assert sorted(by_doc[11]) == [0] and sorted(by_doc[12]) == [0]
    one = by_doc[1]
    assert sorted(one) == [0, 1, 2, 3]
    assert [one[p]["precip"] for p in range(4)] == [0.0, 0.21, 0.0, 0.0]
    assert [one[p]["prnd"] for p in range(4)] == [0.0, 0.4, 0.0, 0.0]
    assert [one[p]["trnd"] for p in range(4)] == [40.0, 40.0, 60.0, 30.0]
    assert one[0]["time"] == dt.datetime(2020, 1, 6, 9, 0) and one[0]["day"] == 1 and one[0]["hour"] == 9
    assert one[1]["crit"] == -(10 * 10000 + 1 * 1000 + 40.0 + 0.4 / 10)


def test_latest_document_prefers_fetch_time_then_id(spark):
    later = dict(GOOD, current=_reading(1578400000, 40.0))
    rows = [(1, LANDED, "a", json.dumps(later)), (2, LANDED, "b", json.dumps(GOOD)),
            (3, LANDED, "c", json.dumps(later)), (4, LANDED, "d", json.dumps(later)[:30])]
    latest = FC.latest_document(FC.valid_documents(spark.createDataFrame(rows, FORECAST_DOCS))).first()
    assert (latest["doc_id"], latest["fetch_dt"]) == (3, 1578400000)
