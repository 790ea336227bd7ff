"""DuckDB SQL equivalents of the jobs in ``steps``."""

from meterflow.plans.billing_sql import BILLING_BOUNDS_SQL, BILLING_STATEMENT_SQL
from meterflow.plans.ingest_sql import TYPED_ROWS_SQL
from meterflow.plans.quality_sql import SPINE_COUNTS_SQL
from meterflow.plans.shared_sql import (
    METER_RATES_SQL,
    PRICED_READINGS_SQL,
    PRICE_COMPONENTS,
    SHARE_BANDS,
    VALID_PERIODS_SQL,
    VALID_READINGS_SQL,
    format_columns,
    hours_between,
    to_local,
    build_monthly_metrics_sql,
    build_unpivoted_metrics_sql,
    build_hourly_spine_sql,
    to_utc,
)

_LINE_KEYS = "meter_id, source_file, line_no"
_SHARE_COLUMNS = format_columns("{0}_perc", SHARE_BANDS)

READING_TIMES_SQL = f"SELECT {_LINE_KEYS}, date_text, local_ts FROM ({TYPED_ROWS_SQL})"

LOCALIZED_READINGS_SQL = f"""
SELECT {_LINE_KEYS}, local_ts, ts, nullif(reject_reason, 'bad_usage') AS time_fault FROM ({TYPED_ROWS_SQL})
"""

PARSED_USAGE_SQL = f"SELECT {_LINE_KEYS}, usage_text, usage_kwh::DOUBLE AS usage_kwh FROM ({TYPED_ROWS_SQL})"

ARCHIVE_AND_EXPORTS_SQL = f"""
SELECT {_LINE_KEYS}, {to_utc("ts")} AS ts, usage_kwh::DOUBLE AS usage_kwh, {to_utc("landed_at")} AS landed_at FROM readings
UNION ALL BY NAME
SELECT {_LINE_KEYS}, ts, usage_kwh::DOUBLE AS usage_kwh, {to_utc("landed_at")} AS landed_at, read_type, note
FROM ({TYPED_ROWS_SQL}) JOIN export_files USING (meter_id, source_file) WHERE reject_reason IS NULL
"""

LOCAL_CALENDAR_SQL = f"""
SELECT meter_id, ts, local_ts, local_date, {format_columns("{0}(local_ts)::INT AS {0}", ("year", "month", "day"))},
       dayofyear(local_ts)::INT AS day_of_year
FROM ({VALID_READINGS_SQL})
"""

TIME_OF_USE_SQL = f"""
SELECT meter_id, ts, hour(local_ts) NOT BETWEEN 7 AND 20 AS night, isodow(local_ts) >= 6 AS weekend,
       hour(local_ts) IN (7, 8, 17, 18, 19, 20) AS peak, hour(local_ts) BETWEEN 9 AND 16 AS off_peak, band
FROM ({VALID_READINGS_SQL})
"""

USAGE_BY_BAND_SQL = f"""
SELECT meter_id, ts, kwh AS usage_kwh, {format_columns("if(band = '{0}', kwh, 0) AS {0}_kwh", ("weekend", "night"))},
       if(band LIKE '%peak', kwh, 0) AS weekday_kwh, {format_columns("if(band = '{0}', kwh, 0) AS {0}_kwh", ("off_peak", "peak"))}
FROM (SELECT *, usage_kwh::DOUBLE AS kwh FROM ({VALID_READINGS_SQL}))
"""

GROSS_RATES_SQL = f"""
SELECT meter_id, plan_id, {format_columns("{0}_rate::DOUBLE AS {0}_rate", PRICE_COMPONENTS)}, discount::DOUBLE AS discount
FROM ({METER_RATES_SQL})
"""

ASSIGNED_RATES_SQL = f"""
SELECT meter_id, ts, plan_id, band, rate::DOUBLE AS rate, daily_rate::DOUBLE AS daily_rate FROM ({PRICED_READINGS_SQL})
"""

DAILY_CHARGE_SHARES_SQL = f"""
SELECT DISTINCT meter_id, local_date, rows_in_day, daily_rate::DOUBLE AS daily_rate, daily_charge
FROM ({PRICED_READINGS_SQL})
"""

SERIES_BOUNDS_SQL = f"SELECT meter_id, min(ts) AS start_ts, max(ts) AS end_ts FROM ({VALID_READINGS_SQL}) GROUP BY ALL"

HOURLY_SPINE_SQL = f"SELECT *, {to_local('ts')} AS local_ts FROM ({build_hourly_spine_sql(VALID_READINGS_SQL)})"

MISSING_HOURS_SQL = f"SELECT meter_id, ts, {to_local('ts')} AS local_ts FROM ({SPINE_COUNTS_SQL}) WHERE readings = 0"

DUPLICATE_READINGS_SQL = f"""
SELECT {_LINE_KEYS}, ts, usage_kwh::DOUBLE AS usage_kwh, landed_at
FROM ({VALID_READINGS_SQL}) JOIN ({SPINE_COUNTS_SQL}) USING (meter_id, ts) WHERE readings > 1
"""

ALIGNED_SERIES_SQL = f"""
SELECT meter_id, m.plan_id, ts, s.local_ts, rate::DOUBLE AS rate, usage_kwh::DOUBLE AS usage_kwh, total_charge
FROM ({HOURLY_SPINE_SQL}) s JOIN ({METER_RATES_SQL}) m USING (meter_id)
LEFT JOIN ({PRICED_READINGS_SQL}) USING (meter_id, ts)
"""

MONTHLY_SHARES_SQL = f"SELECT meter_id, year, month, {_SHARE_COLUMNS} FROM ({build_monthly_metrics_sql(VALID_READINGS_SQL)})"

MONTHLY_AVERAGES_SQL = f"""
SELECT meter_id, plan_id, metric, avg(metric_value) AS avg FROM ({build_unpivoted_metrics_sql(VALID_READINGS_SQL)}) GROUP BY ALL
"""

PERIOD_SLICES_SQL = f"""
SELECT period_id, meter_id, local_date, count(*) AS reading_count, sum(v.usage_kwh)::DOUBLE AS usage_kwh
FROM ({VALID_PERIODS_SQL}) JOIN ({VALID_READINGS_SQL}) v USING (meter_id)
WHERE local_date BETWEEN first_date AND last_date GROUP BY ALL
"""

BILLING_PROGRESS_SQL = f"""
SELECT period_id, b.meter_id, (({hours_between("bill_start", "bill_end")} + 1) // 24)::INT AS days_bill_period,
       (count(ts) // 24)::INT AS days_current, greatest(days_bill_period - days_current, 0) AS days_remaining
FROM ({BILLING_BOUNDS_SQL}) b
LEFT JOIN ({build_hourly_spine_sql(VALID_READINGS_SQL)}) s ON s.meter_id = b.meter_id AND ts BETWEEN bill_start AND bill_end
GROUP BY period_id, b.meter_id, bill_start, bill_end
"""

BILLING_TOTALS_SQL = f"SELECT period_id, meter_id, {format_columns('{0}')} FROM ({BILLING_STATEMENT_SQL})"

BILLING_SHARES_SQL = (
    f"SELECT period_id, meter_id, {_SHARE_COLUMNS} FROM ({BILLING_STATEMENT_SQL})"
)

BILLING_AVERAGES_SQL = f"SELECT period_id, meter_id, avg_daily_use, avg_daily_charge FROM ({BILLING_STATEMENT_SQL})"

PROJECTED_BILLS_SQL = f"""
SELECT period_id, meter_id, projected_charge, estimated_bill, estimated_kwh FROM ({BILLING_STATEMENT_SQL})
"""
