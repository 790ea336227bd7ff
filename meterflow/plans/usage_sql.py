"""DuckDB SQL equivalents of the jobs in ``usage``."""

from meterflow.plans.shared_sql import DAILY_USAGE_SQL, HOURLY_USAGE_SQL, band

WEEKLY_LOAD_PROFILE_SQL = f"""
SELECT meter_id, (isodow(local_ts) - 1)::INT AS day_of_week, hour(local_ts)::INT AS hour_of_day, count(*) AS hour_count,
       avg(kwh::DOUBLE) AS mean_kwh, median(kwh::DOUBLE) AS median_kwh, max(kwh)::DOUBLE AS max_kwh
FROM ({HOURLY_USAGE_SQL}) GROUP BY ALL
"""

MONTHLY_PEAK_DEMAND_SQL = f"""
SELECT meter_id, month_start, kwh::DOUBLE AS max_kwh, ts AS max_ts, {band("local_ts")} AS max_band,
       avg(kwh::DOUBLE) OVER (PARTITION BY meter_id, month_start) AS mean_kwh,
       CASE WHEN kwh > 0 THEN mean_kwh / kwh END AS load_factor
FROM ({HOURLY_USAGE_SQL}) QUALIFY row_number() OVER (PARTITION BY meter_id, month_start ORDER BY kwh DESC, ts) = 1
"""

BASELOAD_ESTIMATE_SQL = f"""
WITH drawn AS (FROM ({HOURLY_USAGE_SQL}) WHERE kwh > 0),
bases AS (
    SELECT meter_id, month_start, list_sort(list(kwh))[(count(*) + 9) // 10] AS base
    FROM drawn GROUP BY meter_id, month_start
)
SELECT meter_id, month_start, count(*) AS hour_count, sum(kwh)::DOUBLE AS usage_kwh, base::DOUBLE AS baseload_kw,
       sum(least(kwh, base))::DOUBLE AS baseload_kwh, 100 * baseload_kwh / usage_kwh AS baseload_perc
FROM drawn JOIN bases USING (meter_id, month_start) GROUP BY meter_id, month_start, base
"""

ROLLING_DAILY_USAGE_SQL = f"""
SELECT meter_id, local_date, kwh::DOUBLE AS usage_kwh, avg(kwh::DOUBLE) OVER last_7 AS mean_7d_kwh,
       avg(kwh::DOUBLE) OVER last_28 AS mean_28d_kwh, (count(*) OVER last_28)::INT AS days_28d,
       (sum(kwh) OVER (PARTITION BY meter_id, month_start ORDER BY local_date))::DOUBLE AS month_to_date_kwh
FROM ({DAILY_USAGE_SQL})
WINDOW last_7 AS (PARTITION BY meter_id ORDER BY local_date RANGE INTERVAL 6 DAY PRECEDING),
       last_28 AS (PARTITION BY meter_id ORDER BY local_date RANGE INTERVAL 27 DAY PRECEDING)
"""

MONTHLY_USAGE_SQL = f"""
SELECT meter_id, month_start, count(*)::INT AS days, (sum(kwh) * 1000)::BIGINT / (1000 * count(*)) AS avg_daily_kwh
FROM ({DAILY_USAGE_SQL}) GROUP BY meter_id, month_start
"""

MONTHLY_USAGE_CHANGE_SQL = f"""
WITH months AS ({MONTHLY_USAGE_SQL})
SELECT n.*, m.avg_daily_kwh AS previous_month_kwh, y.avg_daily_kwh AS previous_year_kwh,
       CASE WHEN m.avg_daily_kwh > 0 THEN n.avg_daily_kwh / m.avg_daily_kwh END AS month_ratio,
       CASE WHEN y.avg_daily_kwh > 0 THEN n.avg_daily_kwh / y.avg_daily_kwh END AS year_ratio
FROM months n
LEFT JOIN months m ON m.meter_id = n.meter_id AND m.month_start = n.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.meter_id = n.meter_id AND y.month_start = n.month_start - INTERVAL 12 MONTH
"""

WEATHER_SENSITIVITY_SQL = f"""
SELECT meter_id, count(*)::INT AS days, regr_intercept(kwh, cold) AS base_kwh,
       regr_slope(kwh, cold) AS kwh_per_degree_day,
       CASE WHEN min(kwh) < max(kwh) THEN corr(kwh, cold) ** 2 END AS r_squared
FROM ({DAILY_USAGE_SQL}) JOIN meters USING (meter_id)
JOIN (SELECT area, weather_day AS local_date, greatest(0, 18 - avg(mean_temp_c::DOUBLE)) AS cold
      FROM area_weather WHERE mean_temp_c IS NOT NULL GROUP BY ALL) USING (area, local_date)
GROUP BY meter_id HAVING count(*) >= 28 AND count(DISTINCT cold::DECIMAL(18,9)) > 1
"""
