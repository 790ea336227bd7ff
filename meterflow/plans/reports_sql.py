"""DuckDB reference queries for the jobs in ``reports``."""

from meterflow.plans.shared_sql import (
    METER_RATES_SQL,
    VALID_READINGS_SQL,
    daily,
    format_columns,
    to_local,
    build_unpivoted_metrics_sql,
    priced,
    build_hourly_spine_sql,
)

_DATE_PARTS_SQL = format_columns(
    "{0}(local_date)::INT AS {0}", ("year", "month", "day")
)
_MEASURES_SQL = format_columns("{0}::DOUBLE AS {0}")


def build_hourly_report_sql(readings_sql: str, lineage_columns: str) -> str:
    """Build the hourly report query over ``readings_sql``, with ``lineage_columns`` identifying each reading's source."""
    return f"""
    SELECT meter_id, m.plan_id, ts, {to_local("ts")} AS local_ts, {lineage_columns}, {_DATE_PARTS_SQL},
           dayofyear(local_date)::INT AS day_of_year, night, weekend, peak, off_peak, rate::DOUBLE AS rate, {_MEASURES_SQL}
    FROM ({build_hourly_spine_sql(readings_sql)}) JOIN ({METER_RATES_SQL}) m USING (meter_id)
    LEFT JOIN ({priced(readings_sql)}) USING (meter_id, ts)
    """


def build_daily_report_sql(readings_sql: str) -> str:
    """Build the daily report query over ``readings_sql``."""
    return f"SELECT meter_id, plan_id, {_DATE_PARTS_SQL}, {_MEASURES_SQL} FROM ({daily(readings_sql)})"


def build_monthly_report_cells_sql(readings_sql: str) -> str:
    """Build the monthly report query over ``readings_sql`` in long format, with one row per report cell."""
    return f"""
    SELECT meter_id, plan_id, metric, coalesce(c.report_column, 'avg') AS report_column,
           avg(c.metric_value) AS metric_value
    FROM ({build_unpivoted_metrics_sql(readings_sql)}) c GROUP BY meter_id, plan_id, metric, ROLLUP (c.report_column)
    """


ARCHIVE_HOURLY_REPORT_SQL = build_hourly_report_sql(
    VALID_READINGS_SQL, "source_file, line_no"
)
ARCHIVE_DAILY_REPORT_SQL = build_daily_report_sql(VALID_READINGS_SQL)
ARCHIVE_MONTHLY_CELLS_SQL = build_monthly_report_cells_sql(VALID_READINGS_SQL)
