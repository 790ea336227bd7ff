"""DuckDB reference queries for the jobs in ``maintenance``."""

from meterflow.plans.ingest_sql import ACCEPTED_READINGS_SQL
from meterflow.plans.shared_sql import VALID_READINGS_SQL, daily

DELIVERY_RANK_SQL = """
row_number() OVER (PARTITION BY meter_id, ts ORDER BY landed_at DESC, source_file DESC, line_no DESC, usage_kwh DESC)
"""

COMPACT_READINGS_SQL = f"""
SELECT meter_id, ts, usage_kwh::DOUBLE AS usage_kwh, landed_at, count(*) OVER instant AS copies,
       count(DISTINCT v.usage_kwh) OVER instant > 1 AS conflicting
FROM ({VALID_READINGS_SQL}) v WINDOW instant AS (PARTITION BY meter_id, ts) QUALIFY {DELIVERY_RANK_SQL} = 1
"""

REVISION_EFFECTS_SQL = f"""
SELECT meter_id, ts, w.source_file, w.usage_kwh::DOUBLE AS usage_kwh, count(o.line_no) AS old_rows,
       sum(o.usage_kwh)::DOUBLE AS old_kwh,
       CASE WHEN old_rows = 0 THEN 'insert' WHEN old_rows = 1 AND sum(o.usage_kwh) = w.usage_kwh THEN 'same'
            ELSE 'update' END AS action
FROM (SELECT * FROM ({ACCEPTED_READINGS_SQL}) QUALIFY {DELIVERY_RANK_SQL} = 1) w
LEFT JOIN ({VALID_READINGS_SQL}) o USING (meter_id, ts) GROUP BY meter_id, ts, w.source_file, w.usage_kwh
"""

REVISED_READINGS_SQL = f"""
WITH incoming AS (SELECT * FROM ({ACCEPTED_READINGS_SQL}) QUALIFY {DELIVERY_RANK_SQL} = 1)
SELECT meter_id, source_file, line_no, ts, usage_kwh, landed_at
FROM (FROM incoming UNION ALL BY NAME FROM ({VALID_READINGS_SQL}) ANTI JOIN incoming USING (meter_id, ts))
"""

_INITIAL_LOAD_READINGS_SQL = (
    f"FROM ({VALID_READINGS_SQL}) WHERE landed_at < TIMESTAMP '2026-06-01'"
)

RESTATED_DAYS_SQL = f"""
SELECT meter_id, local_date,
       CASE WHEN o.plan_id IS NULL THEN 'insert' WHEN n.plan_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       o.usage_kwh::DOUBLE AS old_usage_kwh, n.usage_kwh::DOUBLE AS new_usage_kwh,
       o.total_charge AS old_total_charge, n.total_charge AS new_total_charge
FROM ({daily(_INITIAL_LOAD_READINGS_SQL)}) o FULL JOIN ({daily(VALID_READINGS_SQL)}) n USING (meter_id, local_date)
WHERE action <> 'update' OR abs(n.usage_kwh - o.usage_kwh) > 1e-6 OR abs(n.total_charge - o.total_charge) > 1e-6
"""

PLAN_HISTORY_SQL = """
WITH winners AS (
    SELECT * FROM plan_changes WHERE effective_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, effective_day ORDER BY recorded_at DESC, change_id DESC) = 1
), switches AS (
    SELECT * FROM winners WHERE plan_id IS NOT NULL
    QUALIFY plan_id IS DISTINCT FROM lag(plan_id) OVER (PARTITION BY meter_id ORDER BY effective_day)
)
SELECT meter_id, effective_day AS valid_from,
       lead(effective_day) OVER (PARTITION BY meter_id ORDER BY effective_day) - 1 AS valid_to, plan_id, change_id
FROM switches
"""
