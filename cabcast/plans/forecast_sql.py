"""Reference SQL (DuckDB dialect) for the forecast queries.

Documents are parsed with DuckDB's JSON functions and nearest matches are
found by brute force - every candidate ranked by distance, then key - so the
SQL shares no logic with the window-based join of the library.
"""

from cabcast.plans.history_sql import AREA_HISTORY_SQL, CITY_HISTORY_SQL, hourly_sql, TRIP_OBJECTS

_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _num(doc: str, path: str) -> str:
    """A JSON number at ``path`` as double; null when missing or not a number."""
    return f"CASE WHEN json_type({doc}, '{path}') IN {_NUM} THEN CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END"


_REASON = f"""
CASE WHEN NOT coalesce(json_valid(body), false) THEN 'unparseable'
     WHEN json_type(body) <> 'OBJECT' THEN 'unparseable'
     WHEN coalesce(json_type(body, '$.timezone_offset'), '') NOT IN {_NUM} THEN 'no_offset'
     WHEN coalesce(json_type(body, '$.current'), '') <> 'OBJECT'
       OR coalesce(json_type(body, '$.current.dt'), '') NOT IN {_NUM}
       OR coalesce(json_type(body, '$.current.temp'), '') NOT IN {_NUM} THEN 'no_current'
     WHEN coalesce(json_type(body, '$.hourly'), '') <> 'ARRAY' THEN 'no_hourly'
END"""

FORECAST_DOC_VALIDATION_SQL = f"""
SELECT doc_id, reason IS NULL AS valid, reason
FROM (SELECT doc_id, {_REASON} AS reason FROM forecast_docs) d
"""

FORECAST_JSON_SCAN_SQL = f"""
SELECT doc_id, ok AS parsed,
       CASE WHEN ok THEN CAST(trunc({_num('body', '$.timezone_offset')}) AS BIGINT) END AS timezone_offset,
       CASE WHEN ok THEN CAST(trunc({_num('body', '$.current.dt')}) AS BIGINT) END AS current_dt,
       CASE WHEN ok THEN {_num('body', '$.current.temp')} END AS current_temp,
       CASE WHEN ok THEN {_num('body', '$.current.rain."1h"')} END AS current_rain,
       CASE WHEN ok AND json_type(body, '$.hourly') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.hourly') AS INTEGER) END AS hourly_count
FROM (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
      FROM forecast_docs) d
"""

_VALID = f"""
SELECT doc_id, landed_at, src_key, body,
       CAST(trunc({_num('body', '$.current.dt')}) AS BIGINT) AS fetch_dt,
       CAST(trunc({_num('body', '$.timezone_offset')}) AS BIGINT) AS off
FROM (SELECT *, {_REASON} AS reason FROM forecast_docs) d WHERE reason IS NULL
"""

LATEST_FORECAST_DOC_SQL = f"""
SELECT doc_id, landed_at, fetch_dt FROM ({_VALID}) v ORDER BY fetch_dt DESC, doc_id DESC LIMIT 1
"""

_READINGS = f"""
SELECT doc_id, pos, CAST(trunc({_num('r', '$.dt')}) AS BIGINT) AS dt, off AS timezone_offset,
       {_num('r', '$.temp')} AS temp, coalesce({_num('r', '$.rain."1h"')}, 0e0) AS precip
FROM (
  SELECT doc_id, 0 AS pos, json_extract(body, '$.current') AS r, off FROM ({_VALID}) v
  UNION ALL
  SELECT doc_id, pos, r, off FROM (
    SELECT doc_id, CAST(generate_subscripts(h, 1) - 1 AS INTEGER) AS pos, unnest(h) AS r, off
    FROM (SELECT doc_id, off, CAST(json_extract(body, '$.hourly') AS JSON[]) AS h FROM ({_VALID}) v) x
  ) y WHERE pos >= 1
) z
"""

FORECAST_FLATTEN_SQL = f"SELECT doc_id, CAST(pos AS INTEGER) AS pos, dt, timezone_offset, temp, precip FROM ({_READINGS}) r"

_CRIT = """CASE WHEN prnd > 0e0 THEN -(hour * 10000 + day * 1000 + trnd + prnd / 10e0)
            ELSE hour * 10000 + day * 1000 + trnd + prnd / 10e0 END"""

_HOURS = f"""
SELECT doc_id, pos, time, tdry, precip, trnd, prnd, day, hour, {_CRIT} AS crit FROM (
  SELECT doc_id, pos, time, tdry, precip, trnd, prnd,
         CAST(isodow(time) AS INTEGER) AS day, CAST(hour(time) AS INTEGER) AS hour
  FROM (
    SELECT doc_id, CAST(pos AS INTEGER) AS pos,
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(dt + timezone_offset) AS time,
           temp AS tdry, precip, round_even(temp / 10e0, 0) * 10e0 AS trnd,
           ceil(precip * 5e0) / 5e0 AS prnd
    FROM ({_READINGS}) r
  ) a
) b
"""

FORECAST_HOURS_SQL = _HOURS
FORECAST_LOCAL_TIME_SQL = f"SELECT doc_id, pos, time FROM ({_HOURS}) h"
FORECAST_BINS_SQL = f"SELECT doc_id, pos, tdry, precip, trnd, prnd FROM ({_HOURS}) h"
MATCH_KEY_SQL = f"SELECT doc_id, pos, crit FROM ({_HOURS}) h"

FORECAST_ENVELOPE_SQL = f"""
SELECT doc_id, min(trnd) AS t_min, max(trnd) AS t_max, min(day) AS d_min, max(day) AS d_max
FROM ({_HOURS}) h GROUP BY doc_id
"""

_LATEST_HOURS = f"SELECT * FROM ({_HOURS}) h WHERE doc_id = (SELECT doc_id FROM ({LATEST_FORECAST_DOC_SQL}) l)"

_METRICS = "taxis, d_hr_cab, d_mile, d_min, rides, d_ride, avged_over"
_C_METRICS = ", ".join(f"c.{m}" for m in _METRICS.split(", "))


def _keyed(history_sql: str) -> str:
    return f"SELECT *, {_CRIT} AS crit FROM ({history_sql}) h"


def _in_envelope(history_sql: str, hours_sql: str) -> str:
    """History rows inside each document's envelope, tagged with that document."""
    return f"""
SELECT e.doc_id, k.* FROM ({_keyed(history_sql)}) k
JOIN (SELECT doc_id, min(trnd) AS t_min, max(trnd) AS t_max, min(day) AS d_min, max(day) AS d_max
      FROM ({hours_sql}) h GROUP BY doc_id) e
  ON k.day BETWEEN e.d_min AND e.d_max AND k.trnd BETWEEN e.t_min AND e.t_max
"""


def _all_docs(history_sql: str, hours_sql: str) -> str:
    """Every history row with a key, as a candidate for every document."""
    return f"""
SELECT d.doc_id, k.* FROM ({_keyed(history_sql)}) k
CROSS JOIN (SELECT DISTINCT doc_id FROM ({hours_sql}) h) d
"""


def _city_match(hours_sql: str, cand_sql: str) -> str:
    return f"""
SELECT doc_id, pos, time, tdry, precip, crit, match_crit, {_METRICS} FROM (
  SELECT h.doc_id, h.pos, h.time, h.tdry, h.precip, h.crit, c.crit AS match_crit, {_C_METRICS},
         row_number() OVER (PARTITION BY h.doc_id, h.pos ORDER BY abs(h.crit - c.crit), c.crit) AS rn
  FROM ({hours_sql}) h LEFT JOIN (SELECT * FROM ({cand_sql}) x WHERE crit IS NOT NULL) c ON c.doc_id = h.doc_id
  WHERE h.crit IS NOT NULL
) r WHERE rn = 1
"""


def _area_match(hours_sql: str, cand_sql: str) -> str:
    return f"""
SELECT doc_id, comm_pick, pos, time, tdry, precip, crit, match_crit, {_METRICS} FROM (
  SELECT h.doc_id, a.comm_pick, h.pos, h.time, h.tdry, h.precip, h.crit, c.crit AS match_crit, {_C_METRICS},
         row_number() OVER (PARTITION BY h.doc_id, a.comm_pick, h.pos ORDER BY abs(h.crit - c.crit), c.crit) AS rn
  FROM ({hours_sql}) h
  JOIN (SELECT doc_id, CAST(unnest(range(min(area), max(area) + 1)) AS INTEGER) AS comm_pick
        FROM (SELECT doc_id, TRY_CAST(comm_pick AS INTEGER) AS area FROM ({cand_sql}) x) y
        WHERE area IS NOT NULL GROUP BY doc_id) a ON a.doc_id = h.doc_id
  LEFT JOIN (SELECT *, TRY_CAST(comm_pick AS INTEGER) AS area FROM ({cand_sql}) x WHERE crit IS NOT NULL) c
    ON c.doc_id = h.doc_id AND c.area = a.comm_pick
  WHERE h.crit IS NOT NULL
) r WHERE rn = 1
"""


def _union(city_sql: str, area_sql: str, keep_doc: bool = False) -> str:
    lead = "doc_id, " if keep_doc else ""
    return f"""
SELECT {lead}'city' AS grain, CAST(NULL AS INTEGER) AS comm_pick, time, tdry, precip, crit, {_METRICS}
FROM ({city_sql}) c
UNION ALL
SELECT {lead}'area', comm_pick, time, tdry, precip, crit, {_METRICS} FROM ({area_sql}) a
"""


_CITY_LATEST = _city_match(_LATEST_HOURS, _in_envelope(CITY_HISTORY_SQL, _LATEST_HOURS))
_AREA_LATEST = _area_match(_LATEST_HOURS, _in_envelope(AREA_HISTORY_SQL, _LATEST_HOURS))

CITY_FORECAST_SQL = f"SELECT time, tdry, precip, crit, {_METRICS} FROM ({_CITY_LATEST}) c"
AREA_FORECAST_SQL = f"SELECT time, tdry, precip, crit, comm_pick, {_METRICS} FROM ({_AREA_LATEST}) a"
FORECAST_UPDATE_SQL = _union(CITY_FORECAST_SQL, AREA_FORECAST_SQL)

HISTORY_CANDIDATES_SQL = f"""
SELECT 'city' AS grain, CAST(NULL AS VARCHAR) AS comm_pick, trnd, prnd, day, hour, {_METRICS}, crit
FROM ({_in_envelope(CITY_HISTORY_SQL, _LATEST_HOURS)}) c
UNION ALL
SELECT 'area', comm_pick, trnd, prnd, day, hour, {_METRICS}, crit
FROM ({_in_envelope(AREA_HISTORY_SQL, _LATEST_HOURS)}) a
"""

AREA_DOMAIN_SQL = f"""
SELECT CAST(unnest(range(min(area), max(area) + 1)) AS INTEGER) AS comm_pick
FROM (SELECT TRY_CAST(comm_pick AS INTEGER) AS area FROM ({_in_envelope(AREA_HISTORY_SQL, _LATEST_HOURS)}) c) a
WHERE area IS NOT NULL HAVING count(*) > 0
"""

ASOF_NEAREST_SQL = f"""
SELECT doc_id, pos, crit, match_crit, {_METRICS}
FROM ({_city_match(_HOURS, _all_docs(CITY_HISTORY_SQL, _HOURS))}) c
"""

ASOF_NEAREST_BY_AREA_SQL = f"""
SELECT doc_id, comm_pick, pos, crit, match_crit, {_METRICS}
FROM ({_area_match(_HOURS, _all_docs(AREA_HISTORY_SQL, _HOURS))}) a
"""

FORECAST_MULTI_DOC_SQL = _union(
    _city_match(_HOURS, _in_envelope(CITY_HISTORY_SQL, _HOURS)),
    _area_match(_HOURS, _in_envelope(AREA_HISTORY_SQL, _HOURS)),
    keep_doc=True,
)

FORECAST_UNFILTERED_SQL = _union(
    _city_match(_LATEST_HOURS, _all_docs(CITY_HISTORY_SQL, _LATEST_HOURS)),
    _area_match(_LATEST_HOURS, _all_docs(AREA_HISTORY_SQL, _LATEST_HOURS)),
)

FORECAST_ORDERED_SQL = f"""
SELECT grain, CAST(row_number() OVER (PARTITION BY grain ORDER BY comm_pick NULLS FIRST, time) AS INTEGER) AS rank,
       comm_pick, time
FROM ({FORECAST_UPDATE_SQL}) u
"""

FORECAST_BACKTEST_SQL = f"""
SELECT p.doc_id, count(*) AS hours, avg(abs(p.rides - o.rides)) AS rides_mae, avg(p.rides - o.rides) AS rides_bias,
       avg(abs(p.d_hr_cab - o.d_hr_cab)) AS d_hr_cab_mae
FROM ({_city_match(_HOURS, _in_envelope(CITY_HISTORY_SQL, _HOURS))}) p
JOIN ({hourly_sql("startrnd", TRIP_OBJECTS)}) o ON date_trunc('hour', p.time) = o.startrnd
WHERE p.rides IS NOT NULL
GROUP BY p.doc_id
"""
