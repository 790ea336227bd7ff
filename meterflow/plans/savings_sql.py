"""DuckDB reference queries for the jobs in ``savings``."""

from meterflow.plans.shared_sql import (
    METER_RATES_SQL,
    PRICED_READINGS_SQL,
    USABLE_RATES_SQL,
    VALID_READINGS_SQL,
    band,
    to_local,
    rate_for_band,
    build_statements_sql,
)

_METER_RATE_CARD_PAIRS_SQL = f"""
SELECT meter_id, unnest((SELECT list(r) FROM ({USABLE_RATES_SQL}) r), recursive := true)
FROM (SELECT DISTINCT meter_id FROM readings)
"""

_COMPARISON_PERIODS_SQL = """
SELECT DISTINCT meter_id AS period_id, meter_id, DATE '2025-07-01' AS first_date, DATE '2026-07-01' AS last_date
FROM readings
"""

COMPARE_TARIFFS_SQL = f"""
SELECT meter_id, s.plan_id, usage_kwh, total_charge, estimated_bill,
       (rank() OVER (PARTITION BY meter_id ORDER BY estimated_bill::DECIMAL(24,7)))::INT AS cost_rank,
       s.plan_id IS NOT DISTINCT FROM m.plan_id AS is_current
FROM ({build_statements_sql(VALID_READINGS_SQL, _COMPARISON_PERIODS_SQL, _METER_RATE_CARD_PAIRS_SQL)}) s LEFT JOIN meters m USING (meter_id)
WHERE estimated_bill IS NOT NULL
"""

BEST_PLAN_SAVINGS_SQL = f"""
SELECT meter_id, plan_id AS current_plan_id, estimated_bill AS current_bill, cost_rank AS current_rank,
       first_value(plan_id) OVER preferred AS best_plan_id, first_value(estimated_bill) OVER preferred AS best_bill,
       current_bill - best_bill AS saving
FROM ({COMPARE_TARIFFS_SQL})
WINDOW preferred AS (PARTITION BY meter_id ORDER BY cost_rank, is_current DESC, plan_id) QUALIFY is_current
"""

METER_COSTS_SQL = f"""
SELECT meter_id, plan_id, greatest(sum(if(band = 'peak', usage_kwh, 0)), 0) * 0.2 AS shifted,
       (count(DISTINCT local_date) * daily_rate + sum(usage_kwh * {rate_for_band("band")})) * (1 - discount) AS cost,
       cost + shifted * (night_rate - peak_rate) * (1 - discount) AS shifted_cost
FROM ({VALID_READINGS_SQL}) JOIN ({_METER_RATE_CARD_PAIRS_SQL}) USING (meter_id)
GROUP BY meter_id, plan_id, daily_rate, night_rate, peak_rate, discount
"""

LOAD_SHIFT_SAVINGS_SQL = f"""
SELECT * FROM (
    SELECT meter_id, plan_id, shifted::DOUBLE AS shifted_kwh, cost::DOUBLE AS cost_before,
           shifted_cost::DOUBLE AS cost_after, first_value(plan_id) OVER cheapest AS best_plan_id,
           (first_value(shifted_cost) OVER cheapest)::DOUBLE AS best_cost
    FROM ({METER_COSTS_SQL}) WINDOW cheapest AS (PARTITION BY meter_id ORDER BY shifted_cost, plan_id)
) SEMI JOIN ({METER_RATES_SQL}) USING (meter_id, plan_id)
"""

_SHORTLIST_CTES = "".join(f"""
    , list_{step} AS MATERIALIZED (
        FROM list_{step - 1} UNION ALL
        (SELECT {step}, plan_id, coalesce(sum(least(cost, lowest)), 0),
                count(cost) FILTER (lowest IS NULL OR cost < lowest)
         FROM ({USABLE_RATES_SQL}) ANTI JOIN list_{step - 1} USING (plan_id) LEFT JOIN costs USING (plan_id)
         LEFT JOIN (SELECT meter_id, min(cost) AS lowest FROM costs JOIN list_{step - 1} USING (plan_id) GROUP BY ALL)
             USING (meter_id)
         GROUP BY plan_id ORDER BY 3, 2 LIMIT 1))
    """ for step in range(1, 6))

PLAN_SHORTLIST_SQL = f"""
WITH costs AS MATERIALIZED ({METER_COSTS_SQL}),
list_0 AS (SELECT 0 AS pick_no, plan_id, cost AS total_cost, 0::BIGINT AS meters_moved FROM costs WHERE false) {_SHORTLIST_CTES}
SELECT * REPLACE (total_cost::DOUBLE AS total_cost) FROM list_5
"""

FREE_POWER_SAVINGS_SQL = f"""
WITH clock_hours AS (
    SELECT meter_id, local_date, isodow(local_date) = 7 AS sunday, hour(local_ts)::INT AS clock_hour,
           sum(usage_charge) AS charge
    FROM ({PRICED_READINGS_SQL}) WHERE usage_kwh > 0 GROUP BY ALL
), fixed AS (
    SELECT meter_id, clock_hour AS best_hour, sum(charge) AS saving FROM clock_hours WHERE NOT sunday
    GROUP BY meter_id, clock_hour QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY saving DESC, best_hour) = 1
), chosen AS (
    SELECT meter_id, sum(best) AS saving
    FROM (SELECT meter_id, local_date, max(charge) AS best FROM clock_hours WHERE NOT sunday GROUP BY ALL) GROUP BY ALL
)
SELECT meter_id, sum(charge)::DOUBLE AS usage_charge, sum(if(sunday, charge, 0))::DOUBLE AS sunday_saving, best_hour,
       coalesce(f.saving, 0)::DOUBLE AS fixed_hour_saving, coalesce(c.saving, 0)::DOUBLE AS daily_choice_saving
FROM clock_hours LEFT JOIN fixed f USING (meter_id) LEFT JOIN chosen c USING (meter_id) GROUP BY ALL
"""

HOUR_ENDING_IMPACT_SQL = f"""
SELECT meter_id, month_start, sum(p.usage_kwh)::DOUBLE AS usage_kwh,
       sum(if(band <> second_band, p.usage_kwh, 0))::DOUBLE AS moved_kwh, sum(p.usage_charge)::DOUBLE AS usage_charge,
       sum(p.usage_kwh * {rate_for_band("second_band")})::DOUBLE AS shifted_usage_charge
FROM (SELECT *, {band(to_local("ts - INTERVAL 1 HOUR"))} AS second_band FROM ({PRICED_READINGS_SQL})) p GROUP BY ALL
"""
