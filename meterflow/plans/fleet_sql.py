"""DuckDB reference queries for the jobs in ``fleet``."""

from meterflow.plans.shared_sql import HOURLY_USAGE_SQL, VALID_READINGS_SQL
from meterflow.plans.usage_sql import MONTHLY_USAGE_SQL

AREA_PEAK_CONTRIBUTION_SQL = f"""
WITH located AS (
    SELECT h.*, area FROM ({HOURLY_USAGE_SQL}) h JOIN meters USING (meter_id) WHERE area IS NOT NULL
), busiest AS (
    SELECT area, ts, sum(kwh) AS area_load FROM located GROUP BY area, ts
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY area_load DESC, ts) <= 100
)
SELECT meter_id, area, count(*) AS hours_present, sum(kwh)::DOUBLE AS usage_kwh, area_kwh,
       100 * usage_kwh / nullif(area_kwh, 0) AS share_perc
FROM located
JOIN (SELECT *, (sum(area_load) OVER (PARTITION BY area))::DOUBLE AS area_kwh FROM busiest) USING (area, ts)
GROUP BY meter_id, area, area_kwh
"""

PEER_BENCHMARK_SQL = f"""
SELECT meter_id, month_start, area, dwelling, avg_daily_kwh, count(*) OVER peers AS peer_count,
       median(avg_daily_kwh) OVER peers AS peer_median_kwh, rank() OVER (peers ORDER BY avg_daily_kwh) AS usage_rank
FROM ({MONTHLY_USAGE_SQL}) JOIN meters USING (meter_id) WHERE area IS NOT NULL AND dwelling IS NOT NULL
WINDOW peers AS (PARTITION BY area, dwelling, month_start)
"""

READING_SIZES_SQL = f"""
SELECT area, band, list_sort(list(usage_kwh::DOUBLE)) AS kwh
FROM ({VALID_READINGS_SQL}) LEFT JOIN meters USING (meter_id) GROUP BY ALL
"""

SITE_USAGE_SQL = f"""
WITH RECURSIVE replaced AS (
    SELECT meter_id AS a, replaces_meter_id AS b FROM meters WHERE replaces_meter_id IN (SELECT meter_id FROM meters)
), links AS (
    SELECT a, b FROM replaced UNION SELECT b, a FROM replaced
), reach(meter_id, other) AS (
    SELECT meter_id, meter_id FROM meters UNION SELECT meter_id, b FROM reach JOIN links ON a = other
), sites AS (
    SELECT meter_id, min(other) AS site_id FROM reach GROUP BY ALL
), usage AS (
    SELECT meter_id, sum(usage_kwh) AS kwh, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({VALID_READINGS_SQL}) GROUP BY ALL
)
SELECT meter_id, site_id, count(*) OVER site AS site_meters, (sum(kwh) OVER site)::DOUBLE AS site_usage_kwh,
       min(first_ts) OVER site AS site_first_ts, max(last_ts) OVER site AS site_last_ts
FROM sites LEFT JOIN usage USING (meter_id) WINDOW site AS (PARTITION BY site_id)
"""
