"""Shared DuckDB SQL fragments used to build the queries of multiple jobs.

Input tables are registered as views with the same names. Timestamps are handled as timezone-naive UTC values, so
results do not depend on the connection's time zone.
"""

ZONE = "Pacific/Auckland"
HOUR_MICROS = 3_600_000_000

MEASURE_COLUMNS = (
    "usage_kwh",
    "usage_charge",
    "daily_charge",
    "total_charge",
    "weekend_kwh",
    "night_kwh",
    "weekday_kwh",
    "off_peak_kwh",
    "peak_kwh",
)
PRICE_COMPONENTS = ("daily", "night", "peak", "off_peak", "weekend")
SHARE_BANDS = ("night", "weekend", "weekday", "off_peak", "peak")


def to_utc(aware_ts: str) -> str:
    return f"timezone('UTC', {aware_ts})"


def to_local(utc_ts: str) -> str:
    return f"timezone('{ZONE}', timezone('UTC', {utc_ts}))"


def from_local(local_ts: str) -> str:
    return f"timezone('UTC', timezone('{ZONE}', ({local_ts})::TIMESTAMP))"


def hours_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // {HOUR_MICROS})"


def band(local_ts: str) -> str:
    return f"""CASE WHEN hour({local_ts}) NOT BETWEEN 7 AND 20 THEN 'night'
                    WHEN isodow({local_ts}) >= 6 THEN 'weekend'
                    WHEN hour({local_ts}) BETWEEN 9 AND 16 THEN 'off_peak' ELSE 'peak' END"""


def rate_for_band(band_expr: str) -> str:
    return f"""CASE {band_expr} WHEN 'night' THEN night_rate WHEN 'weekend' THEN weekend_rate
                                WHEN 'peak' THEN peak_rate ELSE off_peak_rate END"""


def format_columns(template: str, names: tuple[str, ...] = MEASURE_COLUMNS) -> str:
    return ", ".join(template.format(name) for name in names)


SHARES_SQL = format_columns(
    "100 * {0}_kwh::DOUBLE / nullif(usage_kwh, 0) AS {0}_perc", SHARE_BANDS
)

VALID_READINGS_SQL = f"""
SELECT *, local_ts::DATE AS local_date, date_trunc('month', local_ts)::DATE AS month_start, {band("local_ts")} AS band
FROM (SELECT meter_id, source_file, line_no, usage_kwh, {to_utc("r.landed_at")} AS landed_at,
             {to_utc("r.ts")} AS ts, timezone('{ZONE}', r.ts) AS local_ts
      FROM readings r WHERE r.ts IS NOT NULL AND usage_kwh IS NOT NULL)
"""

HOURLY_USAGE_SQL = f"""
SELECT *, {to_local("ts")} AS local_ts, date_trunc('month', {to_local("ts")})::DATE AS month_start
FROM (SELECT meter_id, date_trunc('hour', v.ts) AS ts, sum(usage_kwh) AS kwh FROM ({VALID_READINGS_SQL}) v GROUP BY ALL)
"""

DAILY_USAGE_SQL = f"""
SELECT meter_id, local_date, month_start, count(*) AS readings, sum(usage_kwh) AS kwh
FROM ({VALID_READINGS_SQL}) GROUP BY ALL
"""

USABLE_RATES_SQL = f"""
SELECT plan_id, discount,
       {format_columns("({0}_cents * tax_multiplier * 0.01)::DECIMAL(20,6) AS {0}_rate", PRICE_COMPONENTS)}
FROM (SELECT * FROM tariffs QUALIFY count(*) OVER (PARTITION BY plan_id) = 1)
WHERE COLUMNS(*) IS NOT NULL
"""

METER_RATES_SQL = (
    f"SELECT meter_id, r.* FROM meters JOIN ({USABLE_RATES_SQL}) r USING (plan_id)"
)

PARSED_PERIODS_SQL = r"""
SELECT period_id, meter_id,
       CASE WHEN regexp_full_match(first_day, '\d\d/\d\d/\d{4}') AND first_day NOT LIKE '%0000'
            THEN try_strptime(first_day, '%d/%m/%Y')::DATE END AS first_date,
       CASE WHEN regexp_full_match(last_day, '\d\d/\d\d/\d{4}') AND last_day NOT LIKE '%0000'
            THEN try_strptime(last_day, '%d/%m/%Y')::DATE END AS last_date
FROM billing_periods
"""

VALID_PERIODS_SQL = (
    f"SELECT * FROM ({PARSED_PERIODS_SQL}) WHERE first_date <= last_date"
)


def priced(readings_sql: str, meter_rates_sql: str = METER_RATES_SQL) -> str:
    """Build a query that prices each reading at its meter's rates, including ``on_spine`` and the spine bounds."""
    return f"""
    SELECT *, usage_charge + daily_charge AS total_charge, peak_kwh + off_peak_kwh AS weekday_kwh
    FROM (SELECT *, hour(local_ts) < 7 OR hour(local_ts) >= 21 AS night, isodow(local_ts) >= 6 AS weekend,
                 hour(local_ts) IN (7, 8, 17, 18, 19, 20) AS peak, hour(local_ts) BETWEEN 9 AND 16 AS off_peak,
                 {rate_for_band("band")} AS rate, {rate_for_band("band")} * usage_kwh AS usage_charge,
                 daily_rate::DOUBLE / rows_in_day AS daily_charge,
                 {format_columns("if(band = '{0}', usage_kwh, 0) AS {0}_kwh", ("weekend", "night", "off_peak", "peak"))}
          FROM ({on_spine(readings_sql)}) JOIN ({meter_rates_sql}) USING (meter_id))
    """


def on_spine(readings_sql: str) -> str:
    """Build a query that adds the meter's spine bounds, an ``on_spine`` flag and the daily row count to readings."""
    return f"""
    SELECT *, (epoch_us(ts) - epoch_us(start_ts)) % {HOUR_MICROS} = 0 AS on_spine
    FROM (SELECT *, min(ts) OVER (PARTITION BY meter_id) AS start_ts, max(ts) OVER (PARTITION BY meter_id) AS end_ts,
                 count(*) OVER (PARTITION BY meter_id, local_date) AS rows_in_day
          FROM ({readings_sql}))
    """


def build_hourly_spine_sql(readings_sql: str) -> str:
    """Build a query that generates one row per hour from each meter's first reading to its last."""
    return f"""
    SELECT meter_id, unnest(generate_series(min(r.ts), max(r.ts), INTERVAL 1 HOUR)) AS ts
    FROM ({readings_sql}) r GROUP BY meter_id
    """


def daily(readings_sql: str) -> str:
    """Build a query that sums the nine measures per priced meter and day."""
    return f"""
    SELECT meter_id, plan_id, local_date, {format_columns("sum({0}) AS {0}")}
    FROM ({priced(readings_sql)}) WHERE on_spine GROUP BY ALL
    """


def build_monthly_metrics_sql(readings_sql: str) -> str:
    """Build a query that computes the 15 metrics per priced meter and month."""
    return f"""
    SELECT *, {SHARES_SQL}
    FROM (SELECT meter_id, plan_id, year(local_date)::INT AS year, month(local_date)::INT AS month,
                 {format_columns("sum({0})::DOUBLE AS {0}")}, count(*)::INT AS days
          FROM ({daily(readings_sql)}) GROUP BY ALL)
    """


def build_unpivoted_metrics_sql(readings_sql: str) -> str:
    """Build a query that unpivots the 15 metrics to one row per priced meter, metric and month."""
    return f"""
    SELECT meter_id, plan_id, metric, printf('%04d-%02d', year, month) AS report_column, metric_value
    FROM (SELECT * REPLACE (days::DOUBLE AS days) FROM ({build_monthly_metrics_sql(readings_sql)}))
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN ({format_columns("{0}")}, days, {format_columns("{0}_perc", SHARE_BANDS)}))
    """


def build_statements_sql(
    readings_sql: str,
    periods_sql: str,
    meter_rates_sql: str = METER_RATES_SQL,
    by_calendar: bool = False,
) -> str:
    """Build a query that returns one statement per billing period and each of its meter's plans in ``meter_rates_sql``."""

    def build_day_count_sql(start_ts: str, end_ts: str) -> str:
        bounds = (
            (to_local(start_ts), to_local(end_ts))
            if by_calendar
            else (start_ts, end_ts)
        )
        return f"(({hours_between(*bounds)} + 1) // 24)::INT"

    return f"""
    WITH bounded AS (
        SELECT period_id, meter_id, {from_local("first_date")} AS bill_start,
               {from_local("last_date + INTERVAL 23 HOUR")} AS bill_end
        FROM ({periods_sql})
    ), covered AS (
        SELECT period_id, {build_day_count_sql("min(ts)", "max(ts)")} AS days_current
        FROM bounded JOIN ({build_hourly_spine_sql(readings_sql)}) USING (meter_id) WHERE ts BETWEEN bill_start AND bill_end GROUP BY ALL
    ), summed AS (
        SELECT period_id, plan_id, {format_columns("sum({0})::DOUBLE AS {0}")},
               count(DISTINCT {"local_date" if by_calendar else "dayofyear(local_date)"}) AS days_with_data
        FROM bounded JOIN ({priced(readings_sql, meter_rates_sql)}) USING (meter_id)
        WHERE on_spine AND ts BETWEEN bill_start AND bill_end GROUP BY ALL
    ), stated AS (
        SELECT period_id, meter_id, plan_id, bill_start, bill_end, {build_day_count_sql("bill_start", "bill_end")} AS days_bill_period,
               coalesce(c.days_current, 0) AS days_current,
               greatest(0, days_bill_period - coalesce(c.days_current, 0)) AS days_remaining,
               {format_columns("coalesce(s.{0}, 0) AS {0}")}, days_with_data, discount
        FROM bounded JOIN ({meter_rates_sql}) USING (meter_id)
        LEFT JOIN covered c USING (period_id) LEFT JOIN summed s USING (period_id, plan_id)
    )
    SELECT * EXCLUDE (days_with_data, discount), {SHARES_SQL},
           usage_kwh / days_with_data AS avg_daily_use, total_charge / days_with_data AS avg_daily_charge,
           total_charge + avg_daily_charge * days_remaining AS projected_charge,
           projected_charge * (1 - discount) AS estimated_bill,
           usage_kwh + avg_daily_use * days_remaining AS estimated_kwh
    FROM stated
    """


PRICED_READINGS_SQL = priced(VALID_READINGS_SQL)
