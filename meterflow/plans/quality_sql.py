"""DuckDB reference queries for the jobs in ``quality``."""

from meterflow.plans.downloads_sql import OFFERED_DAYS_SQL
from meterflow.plans.maintenance_sql import DELIVERY_RANK_SQL
from meterflow.plans.shared_sql import (
    DAILY_USAGE_SQL,
    HOUR_MICROS,
    HOURLY_USAGE_SQL,
    METER_RATES_SQL,
    PRICED_READINGS_SQL,
    VALID_READINGS_SQL,
    from_local,
    hours_between,
    to_local,
    build_hourly_spine_sql,
)

SPINE_COUNTS_SQL = f"""
SELECT meter_id, ts, count(line_no) AS readings
FROM ({build_hourly_spine_sql(VALID_READINGS_SQL)}) LEFT JOIN ({VALID_READINGS_SQL}) USING (meter_id, ts) GROUP BY ALL
"""

SERIES_COVERAGE_SQL = f"""
WITH every_row AS (
    SELECT meter_id, count(*) FILTER (ts IS NULL OR usage_kwh IS NULL) AS invalid_rows FROM readings GROUP BY ALL
), valid AS (
    SELECT meter_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS valid_rows
    FROM ({VALID_READINGS_SQL}) GROUP BY ALL
)
SELECT meter_id, start_ts, end_ts, count(ts) AS spine_hours, count(*) FILTER (readings = 0) AS missing_hours,
       sum(if(readings > 1, readings, 0))::BIGINT AS duplicate_rows,
       coalesce(valid_rows - sum(readings), 0)::BIGINT AS off_spine_rows, invalid_rows,
       100 * (spine_hours - missing_hours) / nullif(spine_hours, 0) AS complete_perc
FROM every_row LEFT JOIN valid USING (meter_id) LEFT JOIN ({SPINE_COUNTS_SQL}) USING (meter_id)
GROUP BY meter_id, start_ts, end_ts, valid_rows, invalid_rows
"""

IRREGULAR_DAYS_SQL = f"""
SELECT meter_id, local_date, readings AS rows_in_day,
       {hours_between(from_local("local_date"), from_local("local_date + 1"))}::INT AS hours_in_day,
       rows_in_day = hours_in_day AS explained
FROM ({DAILY_USAGE_SQL}) WHERE readings <> 24
"""

SORT_READINGS_SQL = f"""
SELECT meter_id, row_number() OVER in_order AS seq_no, ts, source_file, line_no, v.usage_kwh::DOUBLE AS usage_kwh,
       (epoch_us(ts) - epoch_us(lag(ts) OVER in_order)) // 1000000 AS seconds_since_previous
FROM ({VALID_READINGS_SQL}) v WINDOW in_order AS (PARTITION BY meter_id ORDER BY ts, source_file, line_no, v.usage_kwh)
"""

GAP_RUNS_SQL = f"""
SELECT m.meter_id, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS missing_hours,
       count(usage_day) AS offered_hours
FROM (SELECT *, ts - to_hours(row_number() OVER (PARTITION BY meter_id ORDER BY ts)) AS run
      FROM ({SPINE_COUNTS_SQL}) WHERE readings = 0) m
LEFT JOIN ({OFFERED_DAYS_SQL}) o ON o.meter_id = m.meter_id AND usage_day = {to_local("ts")}::DATE
GROUP BY m.meter_id, run
"""

MEASURED_HOURS_SQL = (
    f"SELECT meter_id, ts, kwh::DOUBLE AS usage_kwh FROM ({HOURLY_USAGE_SQL})"
)

FILL_SHORT_GAPS_SQL = f"""
SELECT meter_id, h.ts + to_hours(k) AS ts, kwh + (next_kwh - kwh)::DOUBLE * k / (gap + 1) AS usage_kwh,
       gap::INT AS gap_hours
FROM (SELECT *, unnest(generate_series(1, gap)) AS k
      FROM (SELECT *, lead(kwh) OVER in_order AS next_kwh, {hours_between("ts", "lead(ts) OVER in_order")} - 1 AS gap
            FROM ({HOURLY_USAGE_SQL}) WINDOW in_order AS (PARTITION BY meter_id ORDER BY ts))
      WHERE gap BETWEEN 1 AND 6) h
"""

FLATLINE_RUNS_SQL = f"""
SELECT meter_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS run_hours, kwh::DOUBLE AS hourly_kwh,
       if(kwh = 0, 'zero', 'stuck') AS kind
FROM (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY meter_id ORDER BY ts) AS run
      FROM (SELECT *, lag(kwh) OVER in_order = kwh AND lag(ts) OVER in_order = ts - INTERVAL 1 HOUR AS goes_on
            FROM ({HOURLY_USAGE_SQL}) WINDOW in_order AS (PARTITION BY meter_id ORDER BY ts)))
GROUP BY meter_id, run, kwh HAVING count(*) >= 24
"""

USAGE_SPIKES_SQL = f"""
SELECT meter_id, ts, source_file, line_no, v.usage_kwh::DOUBLE AS usage_kwh, p99::DOUBLE AS p99_kwh,
       v.usage_kwh::DOUBLE / p99 AS times_p99
FROM ({VALID_READINGS_SQL}) v
JOIN (SELECT meter_id, list_sort(list(usage_kwh))[(99 * count(*) + 99) // 100] AS p99
      FROM ({VALID_READINGS_SQL}) GROUP BY meter_id) USING (meter_id)
WHERE p99 > 0 AND v.usage_kwh > 5 * p99
"""

ARRIVAL_LATENESS_SQL = f"""
SELECT area, month_start, count(*) AS reading_count, count(*) FILTER (delay > 72) AS late_count,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_hours,
       list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_hours, max(delay) AS max_hours
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(ts)) / {HOUR_MICROS} AS delay FROM ({VALID_READINGS_SQL}))
LEFT JOIN meters USING (meter_id) GROUP BY area, month_start
"""

UNPRICED_USAGE_SQL = f"""
SELECT v.meter_id, plan_id,
       CASE WHEN m.meter_id IS NULL THEN 'unregistered' WHEN plan_id IS NULL THEN 'no_plan'
            WHEN plan_id NOT IN (SELECT plan_id FROM tariffs) THEN 'unknown_plan' ELSE 'unusable_card' END AS reason,
       count(*) AS reading_count, sum(v.usage_kwh)::DOUBLE AS usage_kwh, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({VALID_READINGS_SQL}) v ANTI JOIN ({METER_RATES_SQL}) r ON r.meter_id = v.meter_id
LEFT JOIN meters m ON m.meter_id = v.meter_id GROUP BY v.meter_id, m.meter_id, plan_id
"""

DUPLICATE_OVERCHARGE_SQL = f"""
SELECT meter_id, month_start, count(*) FILTER (surplus) AS surplus_rows,
       (sum(usage_kwh) FILTER (surplus))::DOUBLE AS surplus_kwh,
       (sum(usage_charge) FILTER (surplus))::DOUBLE AS surplus_charge,
       (sum(usage_kwh) FILTER (NOT surplus))::DOUBLE AS clean_kwh,
       (sum(usage_charge) FILTER (NOT surplus))::DOUBLE AS clean_charge
FROM (SELECT *, {DELIVERY_RANK_SQL} > 1 AS surplus FROM ({PRICED_READINGS_SQL})) GROUP BY ALL HAVING surplus_rows > 0
"""
