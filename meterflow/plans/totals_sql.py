"""DuckDB SQL equivalents of the jobs in ``totals``."""

from meterflow.plans.maintenance_sql import PLAN_HISTORY_SQL
from meterflow.plans.shared_sql import (
    METER_RATES_SQL,
    PRICED_READINGS_SQL,
    USABLE_RATES_SQL,
    VALID_READINGS_SQL,
    daily,
    format_columns,
    build_monthly_metrics_sql,
    build_unpivoted_metrics_sql,
    rate_for_band,
)

PRICE_READINGS_SQL = f"""
SELECT meter_id, plan_id, ts, night, weekend, peak, off_peak, rate::DOUBLE AS rate, {format_columns("{0}::DOUBLE AS {0}")}
FROM ({PRICED_READINGS_SQL})
"""

DAILY_TOTALS_SQL = f"""
SELECT meter_id, plan_id, local_date, {format_columns("{0}::DOUBLE AS {0}")} FROM ({daily(VALID_READINGS_SQL)})
"""

MONTHLY_TOTALS_SQL = build_monthly_metrics_sql(VALID_READINGS_SQL)

_REPORT_MONTHS = tuple(
    f"{2025 + index // 12}_{index % 12 + 1:02d}" for index in range(5, 19)
)

MONTHLY_REPORT_WIDE_SQL = f"""
SELECT meter_id, plan_id, metric,
       {format_columns("max(metric_value) FILTER (replace(report_column, '-', '_') = '{0}') AS m{0}", _REPORT_MONTHS)},
       avg(metric_value) AS avg
FROM ({build_unpivoted_metrics_sql(VALID_READINGS_SQL)}) GROUP BY ALL
"""

MONTHLY_CHARGE_BREAKDOWN_SQL = f"""
WITH months AS (SELECT *, usage_kwh / days AS pace, usage_charge / usage_kwh AS price FROM ({MONTHLY_TOTALS_SQL}))
SELECT n.meter_id, n.year, n.month, n.total_charge - o.total_charge AS charge_change,
       n.daily_charge - o.daily_charge AS fixed_effect, (n.days - o.days) * o.pace * o.price AS days_effect,
       n.days * (n.pace - o.pace) * o.price AS usage_effect,
       charge_change - fixed_effect - days_effect - usage_effect AS timing_effect
FROM months n JOIN months o ON o.meter_id = n.meter_id AND o.year * 12 + o.month + 1 = n.year * 12 + n.month
WHERE o.usage_kwh > 0
"""

PORTFOLIO_ROLLUP_SQL = f"""
SELECT CASE grouping(account_id, d.plan_id, month_start) WHEN 2 THEN 'account_month' WHEN 3 THEN 'account'
            WHEN 4 THEN 'plan_month' ELSE 'total' END AS grouping_level,
       account_id, d.plan_id, month_start, count(DISTINCT meter_id) AS meter_count, count(*) AS meter_days,
       {format_columns("sum({0})::DOUBLE AS {0}", ("usage_kwh", "peak_kwh", "total_charge"))},
       sum(d.total_charge * (1 - discount)) AS discounted_charge
FROM (SELECT *, date_trunc('month', local_date)::DATE AS month_start FROM ({daily(VALID_READINGS_SQL)})) d
JOIN meters USING (meter_id) JOIN ({USABLE_RATES_SQL}) r ON r.plan_id = d.plan_id
GROUP BY GROUPING SETS ((account_id, month_start), (account_id), (d.plan_id, month_start), ()) HAVING count(*) > 0
"""

PRICE_WITH_PLAN_HISTORY_SQL = f"""
SELECT * EXCLUDE (charge, discount), charge::DOUBLE AS total_charge,
       charge::DOUBLE * (1 - discount) AS discounted_charge
FROM (SELECT v.meter_id, month_start, h.plan_id, count(DISTINCT local_date)::INT AS days,
             sum(v.usage_kwh)::DOUBLE AS usage_kwh, discount,
             count(DISTINCT local_date) * any_value(daily_rate) + sum(v.usage_kwh * {rate_for_band("band")}) AS charge
      FROM ({VALID_READINGS_SQL}) v
      ASOF LEFT JOIN ({PLAN_HISTORY_SQL}) h ON h.meter_id = v.meter_id AND local_date >= valid_from
      LEFT JOIN ({USABLE_RATES_SQL}) r ON r.plan_id = h.plan_id
      GROUP BY ALL)
"""

GRID_FEED_IN_SQL = f"""
SELECT meter_id, month_start, sum(greatest(usage_kwh, 0))::DOUBLE AS drawn_kwh,
       sum(if(usage_kwh > 0, usage_charge, 0))::DOUBLE AS drawn_charge, -sum(least(usage_kwh, 0))::DOUBLE AS fed_kwh,
       -sum(if(usage_kwh < 0, usage_charge, 0))::DOUBLE AS fed_credit,
       (count(DISTINCT local_date) FILTER (usage_kwh < 0))::INT AS feed_in_days
FROM ({PRICED_READINGS_SQL}) GROUP BY ALL HAVING min(usage_kwh) < 0
"""

SCHEDULED_MONTHS_SQL = f"""
SELECT meter_id, month_start, plan_id, count(DISTINCT local_date)::INT AS days,
       {format_columns("sum(if(own_band = '{0}', usage_kwh, 0))::DOUBLE AS {0}_kwh", ("night", "weekend", "peak", "off_peak"))},
       sum(usage_kwh * {rate_for_band("own_band")})::DOUBLE AS usage_charge,
       sum(usage_kwh * {rate_for_band("band")})::DOUBLE AS standard_usage_charge,
       usage_charge + days * daily_rate AS total_charge
FROM (SELECT *, CASE WHEN plan_id IN ('night_1', 'night_2', 'night_3') AND hour(local_ts) IN (21, 22)
                     THEN if(isodow(local_ts) >= 6, 'weekend', 'off_peak')
                     WHEN plan_id IN ('timed_1', 'timed_2', 'timed_3') AND band = 'weekend'
                     THEN if(hour(local_ts) BETWEEN 9 AND 16, 'off_peak', 'peak') ELSE band END AS own_band
      FROM ({VALID_READINGS_SQL}) JOIN ({METER_RATES_SQL}) USING (meter_id))
GROUP BY meter_id, month_start, plan_id, daily_rate
"""
