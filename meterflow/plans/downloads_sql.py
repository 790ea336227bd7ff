"""DuckDB reference queries for the jobs in ``downloads``."""

from meterflow.plans.shared_sql import to_utc

_AS_OF = "DATE '2026-07-22'"
_FILE_NAME_PATTERN = r" to 11[_ ]59PM (\d\d?)(?:st|nd|rd|th)? ([A-Za-z]+) (\d{4})\.csv$"


def _build_manifest_sql(file_names_sql: str) -> str:
    return f"""
    SELECT meter_id, source_file, held_day
    FROM (SELECT *, regexp_extract(source_file, '{_FILE_NAME_PATTERN}', ['d', 'm', 'y']) AS named,
                 try_strptime(concat_ws(' ', named['d'], named['m'], named['y']), '%d %B %Y')::DATE AS held_day
          FROM ({file_names_sql}))
    WHERE lower(monthname(held_day)) = lower(named['m']) AND year(held_day) > 0
    """


EXPORT_MANIFEST_SQL = _build_manifest_sql(
    "SELECT meter_id, source_file FROM export_files"
)

HIGH_WATER_MARKS_SQL = f"""
SELECT meter_id, count(DISTINCT held_day) AS days_held, max(held_day) AS newest_day,
       greatest(max(held_day), {_AS_OF} - 365) AS stop_day, ({_AS_OF} - max(held_day))::INT AS days_behind
FROM meters LEFT JOIN ({EXPORT_MANIFEST_SQL}) USING (meter_id) GROUP BY meter_id
"""

OFFERED_DAYS_SQL = f"""
SELECT meter_id, usage_day, {to_utc("min(seen_at)")} AS offered_at
FROM portal_days WHERE has_data AND usage_day IS NOT NULL GROUP BY meter_id, usage_day
"""

VISITED_DAYS_SQL = f"""
SELECT meter_id, usage_day, stop_day, (row_number() OVER newest_first)::INT AS visit_order
FROM ({OFFERED_DAYS_SQL}) JOIN ({HIGH_WATER_MARKS_SQL}) USING (meter_id) WHERE usage_day <= {_AS_OF}
WINDOW newest_first AS (PARTITION BY meter_id ORDER BY usage_day DESC)
QUALIFY lag(usage_day, 1, {_AS_OF} + 1) OVER newest_first > stop_day
"""

PLAN_DOWNLOADS_SQL = f"""
SELECT * FROM ({VISITED_DAYS_SQL}) v
WHERE NOT EXISTS (FROM ({EXPORT_MANIFEST_SQL}) h WHERE h.meter_id = v.meter_id AND held_day = usage_day)
"""

BACKFILL_MISSING_DAYS_SQL = f"""
WITH visits AS (
    SELECT meter_id, usage_day, (row_number() OVER newest_first)::INT AS visit_order, offered_at
    FROM ({OFFERED_DAYS_SQL}) SEMI JOIN meters USING (meter_id) WHERE usage_day <= {_AS_OF}
    WINDOW newest_first AS (PARTITION BY meter_id ORDER BY usage_day DESC)
    QUALIFY count(*) FILTER (usage_day <= DATE '2023-03-05') OVER newest_first <= 1
), held AS (
    {_build_manifest_sql("SELECT meter_id, source_file FROM export_files UNION SELECT meter_id, source_file FROM readings")}
)
SELECT * FROM visits v WHERE NOT EXISTS (FROM held h WHERE h.meter_id = v.meter_id AND held_day = usage_day)
"""
