"""DuckDB reference queries for the jobs in ``compiling``."""

from meterflow.plans.ingest_sql import ACCEPTED_READINGS_SQL
from meterflow.plans.reports_sql import (
    build_daily_report_sql,
    build_hourly_report_sql,
    build_monthly_report_cells_sql,
)
from meterflow.plans.shared_sql import (
    to_local,
    build_hourly_spine_sql,
    build_statements_sql,
)

_LOADED_CTE = f"WITH loaded AS MATERIALIZED ({ACCEPTED_READINGS_SQL})"
_FROM_LOADED = "FROM loaded"
_CURRENT_PERIODS_SQL = """
SELECT DISTINCT meter_id AS period_id, meter_id, DATE '2026-06-30' AS first_date, DATE '2026-07-29' AS last_date
FROM loaded
"""

CURRENT_STATEMENTS_SQL = f"{_LOADED_CTE} SELECT * EXCLUDE (period_id) FROM ({build_statements_sql(_FROM_LOADED, _CURRENT_PERIODS_SQL)})"

HOURLY_REPORT_SQL = f"{_LOADED_CTE} {build_hourly_report_sql(_FROM_LOADED, 'source_file, line_no, usage_text')}"

DAILY_REPORT_SQL = f"{_LOADED_CTE} {build_daily_report_sql(_FROM_LOADED)}"

MONTHLY_REPORT_CELLS_SQL = (
    f"{_LOADED_CTE} {build_monthly_report_cells_sql(_FROM_LOADED)}"
)

SERIES_ISSUES_SQL = f"""
{_LOADED_CTE}
SELECT meter_id, if(line_no IS NULL, 'missing', 'duplicate') AS issue, ts, {to_local("ts")} AS local_ts,
       source_file, line_no, usage_text
FROM ({build_hourly_spine_sql(_FROM_LOADED)}) LEFT JOIN loaded USING (meter_id, ts)
QUALIFY count(line_no) OVER (PARTITION BY meter_id, ts) <> 1
"""
