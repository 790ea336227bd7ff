"""DuckDB reference queries for the expected results of the streaming jobs after all input is processed."""

from meterflow.plans.downloads_sql import (
    EXPORT_MANIFEST_SQL,
    OFFERED_DAYS_SQL,
    PLAN_DOWNLOADS_SQL,
)
from meterflow.plans.ingest_sql import (
    ACCEPTED_READINGS_SQL,
    EXPORT_LINES_SQL,
    TYPED_ROWS_SQL,
)
from meterflow.plans.shared_sql import (
    HOUR_MICROS,
    PRICED_READINGS_SQL,
    VALID_PERIODS_SQL,
    VALID_READINGS_SQL,
    hours_between,
    build_hourly_spine_sql,
    build_statements_sql,
    to_utc,
)

LOAD_REPORT_SQL = f"""
SELECT meter_id, source_file, count(line_no) - count(reject_reason) AS rows_loaded,
       count(reject_reason) AS rows_rejected,
       (sum(t.usage_kwh) FILTER (reject_reason IS NULL))::DOUBLE AS usage_kwh,
       min(ts) FILTER (reject_reason IS NULL) AS first_ts, max(ts) FILTER (reject_reason IS NULL) AS last_ts
FROM export_files LEFT JOIN ({TYPED_ROWS_SQL}) t USING (meter_id, source_file) GROUP BY meter_id, source_file
"""

ARCHIVED_FIELDS_SQL = f"""
WITH records AS ({EXPORT_LINES_SQL})
SELECT meter_id, source_file, line_no, column_name, field_text, ts
FROM (SELECT meter_id, source_file, r.line_no, unnest(h.fields) AS column_name, unnest(r.fields) AS field_text
      FROM records r JOIN records h USING (meter_id, source_file) WHERE h.line_no = 0)
JOIN ({ACCEPTED_READINGS_SQL}) USING (meter_id, source_file, line_no)
WHERE column_name <> 'date' AND field_text IS NOT NULL
"""

_HISTORY_COLUMNS = "meter_id, ts, usage_kwh, local_ts, local_date, band"
_PERIODS_IN_PROGRESS_SQL = f"FROM ({VALID_PERIODS_SQL}) WHERE DATE '2026-07-22' BETWEEN first_date AND last_date"

BILLS_IN_PROGRESS_SQL = f"""
WITH history AS MATERIALIZED (
    SELECT {_HISTORY_COLUMNS} FROM ({VALID_READINGS_SQL})
    UNION ALL SELECT {_HISTORY_COLUMNS} FROM ({ACCEPTED_READINGS_SQL})
), bills AS MATERIALIZED ({build_statements_sql("FROM history", _PERIODS_IN_PROGRESS_SQL)}
), spine_hours AS (
    SELECT meter_id, ts, count(usage_kwh) AS copies
    FROM ({build_hourly_spine_sql("FROM history")}) LEFT JOIN history USING (meter_id, ts) GROUP BY ALL
), faults AS (
    SELECT period_id, count(*) FILTER (copies = 0) AS gaps, sum(copies) FILTER (copies > 1) AS repeats
    FROM bills JOIN spine_hours USING (meter_id) WHERE ts BETWEEN bill_start AND bill_end GROUP BY ALL
), pending AS (
    SELECT period_id, count(*) AS due FROM ({_PERIODS_IN_PROGRESS_SQL}) JOIN ({PLAN_DOWNLOADS_SQL}) USING (meter_id)
    WHERE usage_day BETWEEN first_date AND last_date GROUP BY ALL
)
SELECT period_id, meter_id, plan_id, days_bill_period, days_current, days_remaining, usage_kwh, usage_charge,
       daily_charge, total_charge, avg_daily_use, avg_daily_charge, projected_charge, estimated_bill, estimated_kwh,
       coalesce(gaps, 0) AS missing_hours, coalesce(repeats, 0)::BIGINT AS duplicate_rows,
       coalesce(due, 0) AS pending_days
FROM bills LEFT JOIN faults USING (period_id) LEFT JOIN pending USING (period_id)
"""

_EXACT_DAILY_COST_SQL = f"""
SELECT meter_id, local_date, discount, count(*) AS reading_count, sum(usage_kwh) AS kwh, sum(usage_charge) AS charge,
       sum(usage_charge) + daily_rate AS total
FROM ({PRICED_READINGS_SQL}) GROUP BY meter_id, local_date, discount, daily_rate
"""

DAILY_COST_SQL = f"""
SELECT meter_id, local_date, reading_count, kwh::DOUBLE AS usage_kwh, charge::DOUBLE AS usage_charge,
       total::DOUBLE AS total_charge
FROM ({_EXACT_DAILY_COST_SQL})
"""

BUDGET_ALERTS_SQL = f"""
SELECT period_id, threshold, meter_id, min(local_date) AS alert_date, arg_min(bill, local_date)::DOUBLE AS bill_to_date
FROM (SELECT *, unnest([100, 200, 400]) AS threshold
      FROM (SELECT *, (1 - discount) * sum(total) OVER (PARTITION BY period_id ORDER BY local_date) AS bill
            FROM ({VALID_PERIODS_SQL}) JOIN ({_EXACT_DAILY_COST_SQL}) USING (meter_id)
            WHERE local_date BETWEEN first_date AND last_date))
WHERE bill > threshold GROUP BY ALL
"""

METER_HEALTH_SQL = f"""
WITH seen AS (
    SELECT meter_id, date_trunc('hour', ts) AS seen_hour, count(*) AS readings FROM ({VALID_READINGS_SQL}) GROUP BY ALL
), stepped AS (
    SELECT *, {hours_between("lag(seen_hour) OVER (PARTITION BY meter_id ORDER BY seen_hour)", "seen_hour")} - 1 AS gap
    FROM seen
)
SELECT meter_id, min(seen_hour) AS first_hour, max(seen_hour) AS last_hour, count(*) AS hours_seen,
       coalesce(sum(gap), 0)::BIGINT AS missing_hours, count(*) FILTER (gap > 0) AS open_gaps,
       sum(readings - 1)::BIGINT AS surplus_rows,
       max(seen_hour) + INTERVAL 168 HOUR < (SELECT max(seen_hour) FROM seen) AS is_silent
FROM stepped GROUP BY meter_id
"""

AREA_LOAD_SQL = f"""
SELECT area, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS reading_count,
       sum(w.usage_kwh)::DOUBLE AS usage_kwh, max(w.usage_kwh)::DOUBLE AS max_reading_kwh
FROM (SELECT *, date_trunc('hour', ts) - to_hours(unnest([0, 1, 2])) AS window_start
      FROM (SELECT DISTINCT * FROM ({VALID_READINGS_SQL}))) w
LEFT JOIN meters USING (meter_id) GROUP BY area, window_start
"""

DOWNLOAD_DELAYS_SQL = f"""
SELECT *, (epoch_us(landed_at) - epoch_us(offered_at)) / {HOUR_MICROS} AS delay_hours, delay_hours > 48 AS is_slow
FROM ({OFFERED_DAYS_SQL})
JOIN (SELECT meter_id, held_day AS usage_day, {to_utc("min(f.landed_at)")} AS landed_at
      FROM ({EXPORT_MANIFEST_SQL}) JOIN export_files f USING (meter_id, source_file) GROUP BY meter_id, held_day)
    USING (meter_id, usage_day)
"""

HIGH_USE_SESSIONS_SQL = f"""
SELECT meter_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS reading_count,
       sum(s.usage_kwh)::DOUBLE AS usage_kwh, sum(if(band = 'peak', s.usage_kwh, 0))::DOUBLE AS peak_kwh
FROM (SELECT *, count(*) FILTER (ts > earlier + INTERVAL 1 HOUR) OVER (PARTITION BY meter_id ORDER BY ts) AS session_no
      FROM (SELECT *, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS earlier
            FROM ({VALID_READINGS_SQL}) WHERE usage_kwh >= 3)) s
GROUP BY meter_id, session_no
"""
