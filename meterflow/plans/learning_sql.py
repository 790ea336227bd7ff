"""DuckDB reference queries for the jobs in ``learning``, excluding model prediction columns."""

from meterflow.plans.billing_sql import PERIOD_DAYS_SQL
from meterflow.plans.shared_sql import (
    DAILY_USAGE_SQL,
    HOURLY_USAGE_SQL,
    VALID_READINGS_SQL,
    band,
    to_local,
)

SLOT_MEANS_SQL = f"""
SELECT meter_id, list(kwh ORDER BY weekend, hour) AS means
FROM (SELECT meter_id, isodow(local_ts) >= 6 AS weekend, hour(local_ts) AS hour,
             avg(greatest(usage_kwh, 0)::DOUBLE) AS kwh
      FROM ({VALID_READINGS_SQL}) GROUP BY ALL)
GROUP BY meter_id HAVING count(*) = 48 AND sum(kwh) > 0
"""

FORECAST_DAYS_SQL = f"""
SELECT meter_id, local_date, kwh::DOUBLE AS actual_kwh, baseline_kwh
FROM (SELECT meter_id, avg(kwh::DOUBLE) AS baseline_kwh, DATE '2026-06-01' + unnest(range(14))::INT AS local_date
      FROM ({DAILY_USAGE_SQL}) d WHERE d.local_date < DATE '2026-06-01' GROUP BY meter_id HAVING count(*) >= 28)
LEFT JOIN ({DAILY_USAGE_SQL}) USING (meter_id, local_date)
"""

ESTIMATED_DAYS_SQL = f"""
WITH days AS (SELECT *, day(local_date) NOT IN (5, 15, 25) AS known FROM ({DAILY_USAGE_SQL}))
SELECT meter_id, local_date, kwh::DOUBLE AS actual_kwh, baseline_kwh
FROM (SELECT meter_id, avg(kwh::DOUBLE) FILTER (known) AS baseline_kwh,
             unnest(generate_series(min(d.local_date), max(d.local_date), INTERVAL 1 DAY))::DATE AS local_date
      FROM days d GROUP BY meter_id HAVING count(*) FILTER (known) >= 28)
LEFT JOIN days USING (meter_id, local_date) WHERE known IS NOT TRUE
"""

FORECAST_HOURS_SQL = f"""
WITH loads AS (
    SELECT area, date_trunc('hour', v.ts) AS ts, avg(usage_kwh::DOUBLE) AS kwh
    FROM ({VALID_READINGS_SQL}) v JOIN meters USING (meter_id) GROUP BY ALL
)
SELECT a.area, a.ts, a.kwh AS actual_kwh, b.kwh AS baseline_kwh
FROM loads a JOIN loads b ON b.area = a.area AND b.ts = a.ts - INTERVAL 168 HOUR
WHERE date_trunc('month', {to_local("a.ts")}) = DATE '2026-06-01'
"""

SCORED_PERIODS_SQL = f"""
SELECT period_id, meter_id, sum(total_charge) AS actual_charge,
       sum(total_charge) FILTER (day_no <= 10) * period_days / 10 AS flat_projection
FROM ({PERIOD_DAYS_SQL}) WHERE period_days > 10 AND first_date >= DATE '2026-04-01'
GROUP BY period_id, meter_id, period_days
"""

SCORED_METERS_SQL = f"""
SELECT meter_id, has_ev,
       CASE WHEN has_ev IS NULL THEN 'unlabelled' WHEN meter_id % 5 = 0 THEN 'test' ELSE 'train' END AS data_split
FROM meters SEMI JOIN ({VALID_READINGS_SQL}) USING (meter_id)
"""

SPLIT_HOURS_SQL = f"SELECT meter_id, ts, {band('local_ts')} AS band, kwh::DOUBLE AS usage_kwh FROM ({HOURLY_USAGE_SQL})"
