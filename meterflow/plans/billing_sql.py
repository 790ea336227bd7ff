"""DuckDB reference queries for the jobs in ``billing``."""

from meterflow.plans.shared_sql import (
    DAILY_USAGE_SQL,
    HOUR_MICROS,
    METER_RATES_SQL,
    PARSED_PERIODS_SQL,
    PRICED_READINGS_SQL,
    USABLE_RATES_SQL,
    VALID_PERIODS_SQL,
    VALID_READINGS_SQL,
    daily,
    from_local,
    hours_between,
    build_hourly_spine_sql,
    build_statements_sql,
)

BILLING_STATEMENT_SQL = build_statements_sql(VALID_READINGS_SQL, VALID_PERIODS_SQL)

CALENDAR_DAY_PROJECTION_SQL = f"""
SELECT period_id, c.meter_id, c.days_bill_period, c.days_current, c.days_remaining, c.avg_daily_use, c.avg_daily_charge,
       c.projected_charge, c.estimated_bill, c.estimated_kwh, e.estimated_bill AS elapsed_estimated_bill
FROM ({build_statements_sql(VALID_READINGS_SQL, VALID_PERIODS_SQL, by_calendar=True)}) c
JOIN ({BILLING_STATEMENT_SQL}) e USING (period_id)
"""

BILLING_BOUNDS_SQL = f"""
SELECT *, {from_local("first_date")} AS bill_start, {from_local("last_date + INTERVAL 23 HOUR")} AS bill_end
FROM ({VALID_PERIODS_SQL})
"""

ITEMIZED_BILL_HOURS_SQL = f"""
WITH spine_hours AS (
    SELECT meter_id, ts, count(line_no) AS reading_count, sum(p.usage_kwh)::DOUBLE AS usage_kwh,
           sum(p.total_charge) AS total_charge
    FROM ({build_hourly_spine_sql(VALID_READINGS_SQL)}) SEMI JOIN ({METER_RATES_SQL}) USING (meter_id)
    LEFT JOIN ({PRICED_READINGS_SQL}) p USING (meter_id, ts) GROUP BY ALL
)
SELECT period_id, h.*, sum(coalesce(total_charge, 0)) OVER (PARTITION BY period_id ORDER BY ts) AS charge_to_date
FROM ({BILLING_BOUNDS_SQL}) JOIN spine_hours h USING (meter_id) WHERE ts BETWEEN bill_start AND bill_end
"""

RECONCILE_INVOICES_SQL = f"""
WITH latest AS (
    SELECT * FROM invoices
    QUALIFY row_number() OVER (PARTITION BY period_id ORDER BY issued_at DESC, invoice_id DESC) = 1
), metered AS (
    SELECT period_id, count(DISTINCT ts) AS hours_read
    FROM ({BILLING_BOUNDS_SQL}) JOIN ({VALID_READINGS_SQL}) USING (meter_id)
    WHERE ts BETWEEN bill_start AND bill_end AND (epoch_us(ts) - epoch_us(bill_start)) % {HOUR_MICROS} = 0 GROUP BY ALL
)
SELECT period_id, meter_id, invoice_id, usage_kwh, i.billed_kwh::DOUBLE AS billed_kwh,
       total_charge * (1 - discount) AS expected_amount, i.billed_amount::DOUBLE AS billed_amount, is_estimate,
       {hours_between("bill_start", "bill_end")} + 1 - coalesce(hours_read, 0) AS missing_hours,
       CASE WHEN invoice_id IS NULL THEN 'no_invoice' WHEN i.billed_amount IS NULL THEN 'no_amount'
            WHEN missing_hours > 0 THEN 'incomplete'
            WHEN abs(i.billed_amount - expected_amount)::DECIMAL(24,9) <= 2 THEN 'match'
            WHEN i.billed_amount > expected_amount THEN 'overbilled' ELSE 'underbilled' END AS status
FROM ({BILLING_STATEMENT_SQL}) JOIN ({USABLE_RATES_SQL}) USING (plan_id)
LEFT JOIN latest i USING (period_id) LEFT JOIN metered USING (period_id)
"""

PERIOD_DAYS_SQL = f"""
SELECT period_id, meter_id, first_date, last_date, total_charge,
       local_date - first_date + 1 AS day_no, last_date - first_date + 1 AS period_days
FROM ({VALID_PERIODS_SQL}) JOIN ({daily(VALID_READINGS_SQL)}) USING (meter_id)
WHERE local_date BETWEEN first_date AND last_date QUALIFY count(*) OVER (PARTITION BY period_id) = period_days
"""

PROJECTION_BACKTEST_SQL = f"""
SELECT day_no::INT AS days_known, count(*) AS period_count, avg(error) AS mean_error_perc,
       avg(abs(error)) AS mean_abs_error_perc, max(abs(error)) AS max_abs_error_perc
FROM (SELECT *, 100 * (so_far * period_days / day_no - actual) / actual AS error
      FROM (SELECT *, sum(total_charge) OVER (PARTITION BY period_id) AS actual,
                   sum(total_charge) OVER (PARTITION BY period_id ORDER BY day_no) AS so_far
            FROM ({PERIOD_DAYS_SQL})))
WHERE actual > 0 AND day_no < period_days GROUP BY day_no
"""

BILLING_PERIOD_AUDIT_SQL = f"""
WITH spaced AS (
    SELECT period_id, (first_date - 1 - max(last_date) OVER earlier)::INT AS days_apart FROM ({VALID_PERIODS_SQL})
    WINDOW earlier AS (PARTITION BY meter_id ORDER BY first_date, last_date, period_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN first_date IS NULL OR last_date IS NULL THEN 'bad_date' WHEN first_date > last_date THEN 'reversed'
               WHEN days_apart < 0 THEN 'overlap' WHEN days_apart > 0 THEN 'hole' ELSE 'ok' END AS status
FROM ({PARSED_PERIODS_SQL}) LEFT JOIN spaced USING (period_id)
"""

MISBILLED_DAYS_SQL = f"""
SELECT d.meter_id, local_date, count(period_id) AS period_count, kwh::DOUBLE AS usage_kwh
FROM ({DAILY_USAGE_SQL}) d
LEFT JOIN ({VALID_PERIODS_SQL}) p ON p.meter_id = d.meter_id AND local_date BETWEEN first_date AND last_date
GROUP BY ALL HAVING period_count <> 1
"""
