"""Reference SQL (DuckDB dialect) for the jobs over single trips."""

from cabcast.plans.history_sql import START_HOUR, TRIP_OBJECTS
from cabcast.schemas import TRIPS

# START_HOUR without its truncation to the hour.
_START = START_HOUR.replace("date_trunc('hour', ", "(")
_END = _START.replace("start_str", "end_str")

NEXT_FARE_SQL = f"""
WITH t AS (
  SELECT id, taxi, comm_pick, comm_drop, {_START} AS b, {_END} AS e,
         coalesce(fare, 0e0) + coalesce(tip, 0e0) + coalesce(extra, 0e0) AS total
  FROM (SELECT * FROM {TRIP_OBJECTS} QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_key) = 1) v
  WHERE trip_tot < 500e0 AND taxi IS NOT NULL
), p AS (
  SELECT comm_drop, e, lead(b) OVER w AS nb, lead(e) OVER w AS ne, lead(comm_pick) OVER w AS pick, lead(total) OVER w AS total
  FROM t WHERE e >= b WINDOW w AS (PARTITION BY taxi ORDER BY b, e, id)
)
SELECT comm_drop, CAST(hour(e) AS INTEGER) AS hour, count(*) AS pairs, avg(epoch(nb - e) / 60) AS wait,
       count(*) FILTER (pick = comm_drop) AS stays, avg(total) AS income,
       sum(total) / nullif(sum(epoch(ne - e)) / 3600, 0) AS per_hour
FROM p WHERE nb >= e AND nb < e + INTERVAL 8 HOUR GROUP BY 1, 2
"""

_COLUMNS = ", ".join(TRIPS.fieldNames())

TRIP_MERGE_SQL = f"""
WITH kept AS (
  SELECT {_COLUMNS} FROM {TRIP_OBJECTS} s
  WHERE id NOT IN (SELECT id FROM trip_refresh) AND id NOT IN (SELECT id FROM trips WHERE src_key = 'taxi/trips_2020.csv')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY starts_with(src_key, 'taxi/') DESC, src_key DESC) = 1
), merged AS (SELECT * FROM kept UNION ALL SELECT DISTINCT {_COLUMNS} FROM trip_refresh)
SELECT CAST(year({START_HOUR}) AS INTEGER) AS year, {_COLUMNS} FROM merged
"""
