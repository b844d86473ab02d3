"""Reference SQL (DuckDB dialect) for the shift plan."""

from cabcast.plans.forecast_sql import AREA_FORECAST_SQL
from cabcast.plans.history_sql import TRIP_OBJECTS


def _step(k: int) -> str:
    """The best area of step ``k``, given the incomes from the step after it."""
    total = "coalesce(p.pay, 0e0) * (1 - m.drive / 60) + l.income"
    return f"""best{k} AS MATERIALIZED (
  SELECT m.comm_pick, {k} AS step, {total} AS income, m.next_area
  FROM moves m JOIN best{k + 1} l ON l.comm_pick = m.next_area LEFT JOIN pay p ON p.comm_pick = m.next_area AND p.step = {k}
  QUALIFY row_number() OVER (PARTITION BY m.comm_pick ORDER BY {total} DESC, m.comm_pick = m.next_area DESC, m.next_area) = 1
)"""


SHIFT_PLAN_SQL = f"""
WITH base AS MATERIALIZED (SELECT * FROM ({AREA_FORECAST_SQL}) f WHERE crit IS NOT NULL),
times AS (SELECT time, CAST(row_number() OVER (ORDER BY time) - 1 AS INTEGER) AS step FROM (SELECT DISTINCT time FROM base) t QUALIFY step < 8),
pay AS MATERIALIZED (
  SELECT comm_pick, step, max(d_hr_cab) FILTER (avged_over >= 2) AS pay FROM base JOIN times USING (time) GROUP BY ALL
), drives AS (
  SELECT TRY_CAST(comm_pick AS INTEGER) AS a, TRY_CAST(comm_drop AS INTEGER) AS b, median(dur) / 60 AS drive
  FROM {TRIP_OBJECTS} t WHERE trip_tot < 500e0 AND dur > 1e0 GROUP BY 1, 2
), areas AS (SELECT DISTINCT comm_pick FROM base),
moves AS MATERIALIZED (
  SELECT a AS comm_pick, b AS next_area, drive FROM drives
  WHERE a <> b AND drive < 60 AND a IN (FROM areas) AND b IN (FROM areas)
  UNION ALL SELECT comm_pick, comm_pick, 0e0 FROM areas
), best8 AS (SELECT comm_pick, 0e0 AS income FROM areas),
{", ".join(_step(k) for k in reversed(range(8)))}
SELECT comm_pick, step, time, income, next_area
FROM ({" UNION ALL ".join(f"SELECT comm_pick, step, income, next_area FROM best{k}" for k in range(8))}) b JOIN times USING (step)
"""
