"""Declared schemas for every input and stored table.

Inputs are never read with schema inference: the trip and weather objects are
raw text exports whose types must not depend on what a sample happens to hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
NTZ = T.TimestampNTZType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 23 fields of a raw trip record, in file order.
TRIP_FIELDS = [
    ("id", S), ("taxi", S), ("start_str", S), ("end_str", S),
    ("dur", D), ("dist", D), ("tract_pick", S), ("tract_drop", S),
    ("comm_pick", S), ("comm_drop", S),
    ("fare", D), ("tip", D), ("toll", D), ("extra", D), ("trip_tot", D),
    ("payment_type", S), ("company", S),
    ("pick_lat", S), ("pick_lon", S), ("pick_loc", S),
    ("drop_lat", S), ("drop_lon", S), ("drop_loc", S),
]
TRIP_RECORD = _struct(TRIP_FIELDS)
# A trip record together with the object key it was read from.
TRIPS = _struct(TRIP_FIELDS + [("src_key", S)])

# The weather report fields the history uses, plus the object key.
WEATHER_USED = _struct([
    ("station", S), ("date", NTZ), ("report", S), ("tdry", D), ("precip", D),
    ("src_key", S),
])

FORECAST_DOCS = _struct([
    ("doc_id", L), ("landed_at", NTZ), ("src_key", S), ("body", S),
])

# One forecast reading.  Numbers are declared double so that integral and
# fractional JSON numbers both parse; anything that is not a JSON number
# (a string, an object) parses to null.
_READING = _struct([
    ("dt", D), ("temp", D),
    ("rain", _struct([("1h", D)])),
])
FORECAST_BODY = _struct([
    ("timezone_offset", D),
    ("current", _READING),
    ("hourly", T.ArrayType(_READING, True)),
])

AREA_BOUNDS = _struct([
    ("area_numbe", S), ("community", S),
    ("properties", T.MapType(S, S, True)), ("geometry", S),
])

# A GeoJSON FeatureCollection; geometry is kept as its JSON text.
GEOJSON = _struct([
    ("type", S),
    ("features", T.ArrayType(_struct([
        ("type", S),
        ("properties", T.MapType(S, S, True)),
        ("geometry", S),
    ]), True)),
])

CONDITION_KEYS = [("trnd", D), ("prnd", D), ("day", I), ("hour", I)]
HISTORY_METRICS = [
    ("taxis", D), ("d_hr_cab", D), ("d_mile", D), ("d_min", D),
    ("rides", D), ("d_ride", D), ("avged_over", L),
]
CITY_HISTORY = _struct(CONDITION_KEYS + HISTORY_METRICS)
AREA_HISTORY = _struct(CONDITION_KEYS + [("comm_pick", S)] + HISTORY_METRICS)

FORECAST_COLUMNS = [("time", NTZ), ("tdry", D), ("precip", D), ("crit", D)]
CITY_FORECAST = _struct(FORECAST_COLUMNS + HISTORY_METRICS)
AREA_FORECAST = _struct(FORECAST_COLUMNS + [("comm_pick", I)] + HISTORY_METRICS)

METRIC_NAMES = [name for name, _ in HISTORY_METRICS]
