"""Reference SQL (DuckDB dialect) for the reports."""

from cabcast.plans.forecast_sql import AREA_FORECAST_SQL, FORECAST_ENVELOPE_SQL, FORECAST_FLATTEN_SQL
from cabcast.plans.history_sql import AREA_HISTORY_SQL, BINNED_WEATHER_SQL, START_HOUR, TRIP_OBJECTS, WEATHER_SELECT_SQL, clean_sql, hourly_sql
from cabcast.schemas import TRIP_RECORD

CAB_SHIFTS_SQL = f"""
WITH active AS (
  SELECT taxi, startrnd, count(*) AS rides, sum(total) AS income FROM ({clean_sql(TRIP_OBJECTS)}) c
  WHERE taxi IS NOT NULL AND startrnd IS NOT NULL GROUP BY taxi, startrnd
), marked AS (
  SELECT *, CASE WHEN date_diff('hour', lag(startrnd) OVER w, startrnd) - 1 < 8 THEN 0 ELSE 1 END AS starts
  FROM active WINDOW w AS (PARTITION BY taxi ORDER BY startrnd)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY taxi ORDER BY startrnd) AS shift FROM marked
)
SELECT taxi, min(startrnd) AS first_hour, max(startrnd) AS last_hour,
       date_diff('hour', min(startrnd), max(startrnd)) + 1 AS hours, count(*) AS active,
       CAST(sum(rides) AS BIGINT) AS rides, sum(income) AS income,
       sum(income) / (date_diff('hour', min(startrnd), max(startrnd)) + 1) AS per_hour
FROM numbered GROUP BY taxi, shift
"""

_FIELDS = ", ".join(c for c in TRIP_RECORD.fieldNames() if c != "id")
_CHANGED = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in TRIP_RECORD.fieldNames() if c != "id")

TRIP_COMPLETENESS_SQL = f"""
WITH o AS (SELECT DISTINCT id, {_FIELDS} FROM trips WHERE src_key = 'taxi/trips_2020.csv'),
n AS (SELECT DISTINCT id, {_FIELDS} FROM trip_refresh),
t AS (
  SELECT o.id IS NOT NULL AS old, n.id IS NOT NULL AS new, ({_CHANGED}) AS changed,
         CASE WHEN n.id IS NOT NULL THEN n.start_str ELSE o.start_str END AS start_str
  FROM o FULL JOIN n ON o.id = n.id
)
SELECT CAST(date_trunc('month', {START_HOUR}) AS DATE) AS month,
       count(*) FILTER (WHERE old) AS stored, count(*) FILTER (WHERE new) AS fresh,
       count(*) FILTER (WHERE new AND NOT old) AS late, count(*) FILTER (WHERE old AND NOT new) AS withdrawn,
       count(*) FILTER (WHERE old AND new AND changed) AS corrected,
       count(*) FILTER (WHERE old AND new) / nullif(count(*) FILTER (WHERE new), 0) AS complete
FROM t GROUP BY 1
"""

WEATHER_EFFECT_SQL = f"""
SELECT trnd, prnd, count(*) AS hours, sum(rides) / nullif(sum(usual_rides), 0) AS rides_effect,
       sum(d_hr_cab) / nullif(sum(usual_d_hr_cab) FILTER (WHERE d_hr_cab IS NOT NULL), 0) AS d_hr_cab_effect
FROM (
  SELECT w.trnd, w.prnd, h.rides, h.d_hr_cab, avg(h.rides) OVER slot AS usual_rides, avg(h.d_hr_cab) OVER slot AS usual_d_hr_cab
  FROM ({hourly_sql("startrnd", TRIP_OBJECTS)}) h JOIN ({BINNED_WEATHER_SQL}) w ON h.startrnd = w.timernd
  WINDOW slot AS (PARTITION BY w.day, w.hour)
) b GROUP BY trnd, prnd
"""

ENVELOPE_GAPS_SQL = f"""
WITH history AS (SELECT *, TRY_CAST(comm_pick AS INTEGER) AS area FROM ({AREA_HISTORY_SQL}) h),
areas AS (
  SELECT e.doc_id, e.t_min, e.t_max, e.d_min, e.d_max, min(h.area) AS a_min, max(h.area) AS a_max
  FROM ({FORECAST_ENVELOPE_SQL}) e
  JOIN history h ON h.day BETWEEN e.d_min AND e.d_max AND h.trnd BETWEEN e.t_min AND e.t_max
  WHERE h.area IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT doc_id, CAST(a.v AS INTEGER) AS comm_pick, t.v * 10e0 AS trnd, p.v AS prnd,
         CAST(d.v AS INTEGER) AS day, CAST(h.v AS INTEGER) AS hour
  FROM areas, unnest(range(a_min, a_max + 1)) a(v),
       unnest(range(CAST(t_min / 10 AS BIGINT), CAST(t_max / 10 AS BIGINT) + 1)) t(v),
       unnest([0e0, 2e-1, 1e0]) p(v), unnest(range(d_min, d_max + 1)) d(v), unnest(range(0, 24)) h(v)
)
SELECT g.* FROM grid g ANTI JOIN history h
ON h.area = g.comm_pick AND h.trnd = g.trnd AND h.prnd = g.prnd AND h.day = g.day AND h.hour = g.hour
"""

AREA_FORECAST_BY_NAME_SQL = f"""
SELECT a.comm_pick, b.community, a.time, a.tdry, a.precip, a.crit,
       a.taxis, a.d_hr_cab, a.d_mile, a.d_min, a.rides, a.d_ride, a.avged_over
FROM ({AREA_FORECAST_SQL}) a
LEFT JOIN (SELECT TRY_CAST(area_numbe AS INTEGER) AS area, min(community) AS community FROM area_bounds GROUP BY 1) b
ON b.area = a.comm_pick
"""

HISTORY_AUDIT_SQL = f"""
WITH t AS (
  SELECT id, src_key, comm_pick, coalesce(fare, 0e0) + coalesce(tip, 0e0) + coalesce(extra, 0e0) AS total,
         CASE WHEN NOT (starts_with(src_key, 'taxi') AND ends_with(src_key, '.csv')) THEN 'not_read'
              WHEN NOT coalesce(trip_tot < 500e0, false) THEN 'total'
              WHEN {START_HOUR} IS NULL THEN 'no_hour'
              WHEN timernd IS NULL THEN 'no_weather'
              ELSE 'used' END AS outcome
  FROM trips LEFT JOIN (SELECT DISTINCT timernd FROM ({BINNED_WEATHER_SQL}) w) h ON timernd = {START_HOUR}
), u AS (SELECT id, count(*) AS used FROM t WHERE outcome = 'used' GROUP BY id)
SELECT src_key, outcome, count(*) AS lines, sum(total) AS income,
       CAST(count(*) FILTER (comm_pick IS NULL) AS BIGINT) AS no_area,
       CAST(count(*) FILTER (coalesce(used, 0) > CASE WHEN outcome = 'used' THEN 1 ELSE 0 END) AS BIGINT) AS elsewhere
FROM t LEFT JOIN u USING (id) GROUP BY src_key, outcome
"""

WEATHER_FORECAST_ERROR_SQL = f"""
WITH f AS (
  SELECT pos, temp, precip > 0 AS rain, date_trunc('hour', TIMESTAMP '1970-01-01' + to_seconds(dt - 21600)) AS clock_hour
  FROM ({FORECAST_FLATTEN_SQL}) d WHERE doc_id IN (SELECT min(doc_id) FROM forecast_docs GROUP BY body)
), o AS (SELECT date_trunc('hour', date) AS clock_hour, tdry, precip > 0 AS rained FROM ({WEATHER_SELECT_SQL}) w)
SELECT pos, count(*) AS pairs, avg(temp) FILTER (tdry IS NOT NULL) AS temp_forecast,
       avg(tdry) FILTER (temp IS NOT NULL) AS temp_observed, avg(abs(temp - tdry)) AS temp_error,
       count(*) FILTER (rain AND rained) AS wet_both, count(*) FILTER (NOT rain AND rained) AS wet_missed,
       count(*) FILTER (rain AND NOT rained) AS wet_false
FROM f JOIN o USING (clock_hour) GROUP BY pos
"""
