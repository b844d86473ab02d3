"""Reference SQL (DuckDB dialect) for the history queries.

Each constant states what the query of the same name returns, over views
named after the input tables.  The test suite runs them with DuckDB and
compares the results with the Spark queries.
"""

# Shape check of a trip start text, then parse and truncate to the hour.
START_HOUR = (
    "CASE WHEN regexp_full_match(start_str, "
    "'[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)') "
    "THEN date_trunc('hour', try_strptime(start_str, '%m/%d/%Y %I:%M:%S %p')) END"
)
_TOTAL = "(coalesce(fare, 0e0) + coalesce(tip, 0e0) + coalesce(extra, 0e0))"
_PERMILE = f"CASE WHEN coalesce(dist, 0e0) > 2e-1 THEN least({_TOTAL} / dist, 20e0) ELSE 4e0 END"
_PERMIN = f"CASE WHEN coalesce(dur, 0e0) > 1e0 THEN least({_TOTAL} / (dur / 60e0), 5e0) ELSE 1e0 END"

TRIP_FILTER_SQL = """
SELECT taxi, start_str, comm_pick, dur, dist, fare, tip, extra
FROM trips WHERE trip_tot < 500e0
"""

TRIP_FILL_NULLS_SQL = """
SELECT id, taxi, comm_pick, coalesce(fare, 0e0) AS fare, coalesce(tip, 0e0) AS tip,
       coalesce(extra, 0e0) AS extra, coalesce(dur, 0e0) AS dur, coalesce(dist, 0e0) AS dist
FROM trips
"""

TRIP_HOUR_SQL = f"SELECT id, start_str, {START_HOUR} AS startrnd FROM trips"

TRIP_INCOME_SQL = f"SELECT id, {_TOTAL} AS total FROM trips"

RATE_PER_MILE_SQL = f"SELECT id, {_PERMILE} AS permile FROM trips"

RATE_PER_MINUTE_SQL = f"SELECT id, {_PERMIN} AS permin FROM trips"


def clean_sql(source: str) -> str:
    return f"""
SELECT id, taxi, comm_pick, {START_HOUR} AS startrnd, {_TOTAL} AS total,
       {_PERMILE} AS permile, {_PERMIN} AS permin
FROM {source} WHERE trip_tot < 500e0
"""


CLEAN_TRIPS_SQL = clean_sql("trips")

_BINNED = """
SELECT date_trunc('hour', date) AS timernd, CAST(isodow(date) AS INTEGER) AS day,
       CAST(hour(date) AS INTEGER) AS hour, round(tdry / 10e0) * 10e0 AS trnd,
       CASE WHEN coalesce(precip, 0e0) = 0e0 THEN 0e0
            WHEN coalesce(precip, 0e0) > 0e0 AND coalesce(precip, 0e0) <= 2e-1 THEN 2e-1
            ELSE 1e0 END AS prnd
FROM weather_obs WHERE station = '72534014819' AND report = 'FM-15'
"""

WEATHER_SELECT_SQL = """
SELECT date, tdry, coalesce(precip, 0e0) AS precip
FROM weather_obs WHERE station = '72534014819' AND report = 'FM-15'
"""

TEMPERATURE_BIN_SQL = "SELECT station, date, report, tdry, round(tdry / 10e0) * 10e0 AS trnd FROM weather_obs"

RAIN_CLASS_SQL = """
SELECT station, date, report, coalesce(precip, 0e0) AS precip,
       CASE WHEN coalesce(precip, 0e0) = 0e0 THEN 0e0
            WHEN coalesce(precip, 0e0) > 0e0 AND coalesce(precip, 0e0) <= 2e-1 THEN 2e-1
            ELSE 1e0 END AS prnd
FROM weather_obs
"""

CALENDAR_KEYS_SQL = """
SELECT station, date, report, date_trunc('hour', date) AS timernd,
       CAST(isodow(date) AS INTEGER) AS day, CAST(hour(date) AS INTEGER) AS hour
FROM weather_obs
"""

BINNED_WEATHER_SQL = _BINNED


def hourly_sql(keys: str, source: str = "trips") -> str:
    return f"""
SELECT {keys}, count(DISTINCT taxi) AS taxis, sum(total) AS sum_fares,
       avg(permile) AS avg_permile, avg(permin) AS avg_permin, count(*) AS rides,
       sum(total) / nullif(count(DISTINCT taxi), 0) AS d_hr_cab, sum(total) / count(*) AS avg_perride
FROM ({clean_sql(source)}) c GROUP BY {keys}
"""


HOURLY_AREA_METRICS_SQL = hourly_sql("startrnd, comm_pick")
HOURLY_CITY_METRICS_SQL = hourly_sql("startrnd")

HOURLY_RATIOS_SQL = f"""
SELECT 'city' AS grain, startrnd, CAST(NULL AS VARCHAR) AS comm_pick, d_hr_cab, avg_perride
FROM ({HOURLY_CITY_METRICS_SQL}) c
UNION ALL
SELECT 'area', startrnd, comm_pick, d_hr_cab, avg_perride FROM ({HOURLY_AREA_METRICS_SQL}) a
"""

_JOIN_COLS = "h.startrnd, w.trnd, w.prnd, w.day, w.hour, h.taxis, h.d_hr_cab, h.avg_permile, h.avg_permin, h.rides, h.avg_perride"

HOURLY_WEATHER_JOIN_SQL = f"""
SELECT 'city' AS grain, CAST(NULL AS VARCHAR) AS comm_pick, {_JOIN_COLS}
FROM ({HOURLY_CITY_METRICS_SQL}) h JOIN ({_BINNED}) w ON h.startrnd = w.timernd
UNION ALL
SELECT 'area', h.comm_pick, {_JOIN_COLS}
FROM ({HOURLY_AREA_METRICS_SQL}) h JOIN ({_BINNED}) w ON h.startrnd = w.timernd
"""

TRIP_OBJECTS = "(SELECT * FROM trips WHERE starts_with(src_key, 'taxi') AND suffix(src_key, '.csv'))"

_HISTORY_AGGS = """avg(taxis) AS taxis, avg(d_hr_cab) AS d_hr_cab, avg(avg_permile) AS d_mile,
       avg(avg_permin) AS d_min, avg(rides) AS rides, avg(avg_perride) AS d_ride, count(*) AS avged_over"""


def _history(source: str, by_area: bool) -> str:
    keys = "startrnd, comm_pick" if by_area else "startrnd"
    area = "h.comm_pick, " if by_area else ""
    group = "trnd, prnd, day, hour" + (", comm_pick" if by_area else "")
    return f"""
SELECT w.trnd, w.prnd, w.day, w.hour, {area}{_HISTORY_AGGS}
FROM ({hourly_sql(keys, source)}) h JOIN ({_BINNED}) w ON h.startrnd = w.timernd
GROUP BY {"w.trnd, w.prnd, w.day, w.hour" + (", h.comm_pick" if by_area else "")}
"""


CITY_HISTORY_SQL = _history(TRIP_OBJECTS, by_area=False)
AREA_HISTORY_SQL = _history(TRIP_OBJECTS, by_area=True)


def history_union_sql(source: str) -> str:
    return f"""
SELECT 'city' AS grain, CAST(NULL AS VARCHAR) AS comm_pick, trnd, prnd, day, hour,
       taxis, d_hr_cab, d_mile, d_min, rides, d_ride, avged_over
FROM ({_history(source, False)}) c
UNION ALL
SELECT 'area', comm_pick, trnd, prnd, day, hour, taxis, d_hr_cab, d_mile, d_min, rides, d_ride, avged_over
FROM ({_history(source, True)}) a
"""


HISTORY_BUILD_SQL = history_union_sql(TRIP_OBJECTS)
HISTORY_TABLE_READ_SQL = HISTORY_BUILD_SQL

PERIOD_REPLACE_SQL = """
SELECT * FROM trips WHERE src_key <> 'taxi/trips_2020.csv'
UNION ALL
SELECT * FROM trip_refresh
"""

HISTORY_REFRESH_SQL = history_union_sql(
    f"(SELECT * FROM ({PERIOD_REPLACE_SQL}) p WHERE starts_with(src_key, 'taxi') AND suffix(src_key, '.csv'))"
)

HISTORY_COVERAGE_SQL = f"""
SELECT grain, comm_pick, count(*) AS conditions, sum(avged_over) AS joined_hours,
       count(*) FILTER (WHERE avged_over = 1) AS single_hour_conditions, min(avged_over) AS min_avged_over
FROM ({HISTORY_BUILD_SQL}) h GROUP BY grain, comm_pick
"""
