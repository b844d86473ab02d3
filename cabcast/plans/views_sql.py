"""Reference SQL (DuckDB dialect) for the dashboard views of the latest document."""

from cabcast.plans.forecast_sql import AREA_FORECAST_SQL, CITY_FORECAST_SQL

TIME_OPTIONS_SQL = f"""
SELECT pos, time, CASE WHEN pos = 0 THEN 'now' ELSE strftime(time, '%a %-I %p') END AS label
FROM (SELECT CAST(row_number() OVER (ORDER BY time) - 1 AS INTEGER) AS pos, time
      FROM (SELECT DISTINCT time FROM ({CITY_FORECAST_SQL}) c) t) o
"""

_NAMES = """(VALUES ('d_mile', '$/mile'), ('d_min', '$/driving minute'), ('d_ride', '$/ride'),
                ('rides', 'rides/hour')) AS m(metric, name)"""

FORECAST_CAPTION_SQL = f"""
SELECT o.pos, m.metric, 'Showing predicted ' || m.name || ' for ' || strftime(o.time, '%A, %-I %p') AS caption
FROM ({TIME_OPTIONS_SQL}) o CROSS JOIN {_NAMES}
"""

_LABEL = """'<br>$' || format('{:,.2f}', d_mile) || '/mile<br>$' || format('{:,.2f}', d_min)
         || '/minute<br>$' || format('{:,.2f}', d_ride) || '/ride<br>' || format('{:,.0f}', rides)
         || ' rides/hour'"""

METRIC_LABELS_SQL = f"SELECT comm_pick, time, {_LABEL} AS label FROM ({AREA_FORECAST_SQL}) a"

_LONG = f"""
SELECT 'd_mile' AS metric, d_mile AS value FROM ({AREA_FORECAST_SQL}) a
UNION ALL SELECT 'd_min', d_min FROM ({AREA_FORECAST_SQL}) a
UNION ALL SELECT 'd_ride', d_ride FROM ({AREA_FORECAST_SQL}) a
UNION ALL SELECT 'rides', rides FROM ({AREA_FORECAST_SQL}) a
"""

METRIC_RANGE_SQL = f"""
SELECT m.metric,
       CASE WHEN m.metric = 'rides' THEN CAST(20 AS BIGINT)
            ELSE CAST(floor(quantile_cont(v.value, 0.05)) AS BIGINT) END AS c_min,
       CASE WHEN m.metric = 'rides' THEN CAST(ceil(quantile_cont(v.value, 0.99)) AS BIGINT)
            ELSE CAST(ceil(quantile_cont(v.value, 0.95)) AS BIGINT) END AS c_max
FROM {_NAMES} LEFT JOIN ({_LONG}) v ON v.metric = m.metric AND v.value IS NOT NULL AND NOT isnan(v.value)
GROUP BY m.metric
"""

CITY_SERIES_SQL = f"""
SELECT time, strftime(time, '%b %-d, %-I %p') AS label, tdry, precip, precip * 10e0 AS precip_x10,
       rides, d_hr_cab, d_mile
FROM ({CITY_FORECAST_SQL}) c
"""

CITY_SERIES_LONG_SQL = f"""
SELECT time, 'tdry' AS series, tdry AS value FROM ({CITY_SERIES_SQL}) s
UNION ALL SELECT time, 'precip_x10', precip_x10 FROM ({CITY_SERIES_SQL}) s
UNION ALL SELECT time, 'rides', rides FROM ({CITY_SERIES_SQL}) s
UNION ALL SELECT time, 'd_hr_cab', d_hr_cab FROM ({CITY_SERIES_SQL}) s
UNION ALL SELECT time, 'd_mile', d_mile FROM ({CITY_SERIES_SQL}) s
"""

BOUNDARY_JOIN_SQL = f"""
SELECT a.comm_pick, a.time, b.community, b.geometry
FROM ({AREA_FORECAST_SQL}) a JOIN area_bounds b ON TRY_CAST(b.area_numbe AS INTEGER) = a.comm_pick
"""

AREA_SNAPSHOT_SQL = f"""
SELECT comm_pick, time, taxis, d_hr_cab, d_mile, d_min, rides, d_ride, avged_over
FROM ({AREA_FORECAST_SQL}) a WHERE time = (SELECT time FROM ({TIME_OPTIONS_SQL}) o WHERE pos = 0)
"""

AREA_MAP_VIEW_SQL = f"""
SELECT a.comm_pick, a.d_mile AS value, {_LABEL} AS label,
       r.c_min, r.c_max, c.caption, b.geometry
FROM ({AREA_FORECAST_SQL}) a
JOIN area_bounds b ON TRY_CAST(b.area_numbe AS INTEGER) = a.comm_pick
CROSS JOIN (SELECT c_min, c_max FROM ({METRIC_RANGE_SQL}) x WHERE metric = 'd_mile') r
CROSS JOIN (SELECT caption FROM ({FORECAST_CAPTION_SQL}) y WHERE pos = 0 AND metric = 'd_mile') c
WHERE a.time = (SELECT time FROM ({TIME_OPTIONS_SQL}) o WHERE pos = 0)
"""
