"""DuckDB reference queries for the jobs in ``ingest``."""

from meterflow.plans.downloads_sql import EXPORT_MANIFEST_SQL
from meterflow.plans.shared_sql import (
    PRICE_COMPONENTS,
    USABLE_RATES_SQL,
    band,
    format_columns,
    from_local,
    to_local,
    to_utc,
)

EXPORT_LINES_SQL = r"""
WITH texts AS (
    SELECT meter_id, source_file,
           list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line <> '') AS lines
    FROM export_files
)
SELECT meter_id, source_file, line_no,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                      lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields
FROM (SELECT meter_id, source_file, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no FROM texts)
"""

SCAN_EXPORT_ROWS_SQL = f"""
WITH records AS ({EXPORT_LINES_SQL})
SELECT meter_id, source_file, r.line_no,
       r.fields[list_position(h.fields, 'date')] AS date_text, r.fields[list_position(h.fields, 'usage')] AS usage_text,
       r.fields[list_position(h.fields, 'read_type')] AS read_type, r.fields[list_position(h.fields, 'note')] AS note
FROM records r JOIN records h USING (meter_id, source_file)
WHERE h.line_no = 0 AND r.line_no > 0 AND list_contains(h.fields, 'date') AND list_contains(h.fields, 'usage')
"""

_TIME_LABEL_PATTERN = (
    r"(?i)^((?:0?[1-9]|1[0-2]):[0-5]\d[ap]m \d\d?)(?:st|nd|rd|th)? ([a-z]+) (\d{4})$"
)
_NUMBER_PATTERN = r"[+-]?\d{1,8}(\.\d+)?"

TYPED_ROWS_SQL = rf"""
WITH read AS (
    SELECT *, trim(left(usage_text, greatest(length(usage_text) - 4, 0)), ' ') AS figure,
           try_strptime(upper(regexp_replace(date_text, '{_TIME_LABEL_PATTERN}', '\1 \2 \3')), '%I:%M%p %d %B %Y') AS clock
    FROM ({SCAN_EXPORT_ROWS_SQL})
), parsed AS (
    SELECT *, CASE WHEN lower(monthname(clock)) = lower(regexp_extract(date_text, '{_TIME_LABEL_PATTERN}', 2)) AND year(clock) > 0
                   THEN clock END AS local_ts,
           CASE WHEN regexp_full_match(figure, '{_NUMBER_PATTERN}') THEN try_cast(figure AS DECIMAL(12,3)) END AS usage_kwh
    FROM read
), placed AS (
    SELECT *, list_filter(list_transform([-60, -30, 0, 30, 60], lambda m: {from_local("local_ts")} + to_minutes(m)),
                          lambda t: {to_local("t")} = local_ts) AS instants,
           count(*) OVER (PARTITION BY meter_id, source_file, local_ts) AS copies,
           row_number() OVER (PARTITION BY meter_id, source_file, local_ts ORDER BY line_no) AS copy_no
    FROM parsed
)
SELECT *, CASE WHEN len(instants) = 1 THEN instants[1] WHEN copies = 2 THEN instants[copy_no] END AS ts,
       CASE WHEN local_ts IS NULL THEN 'bad_date' WHEN len(instants) = 0 THEN 'skipped_time'
            WHEN ts IS NULL THEN 'ambiguous_time' WHEN usage_kwh IS NULL THEN 'bad_usage' END AS reject_reason
FROM placed
"""

NORMALIZE_EXPORTS_SQL = f"""
SELECT meter_id, source_file, line_no, local_ts, ts, usage_kwh::DOUBLE AS usage_kwh, reject_reason
FROM ({TYPED_ROWS_SQL})
"""

ACCEPTED_READINGS_SQL = f"""
SELECT meter_id, source_file, line_no, usage_text, usage_kwh, ts, local_ts, {to_utc("landed_at")} AS landed_at,
       local_ts::DATE AS local_date, {band("local_ts")} AS band
FROM ({TYPED_ROWS_SQL}) JOIN export_files USING (meter_id, source_file) WHERE reject_reason IS NULL
"""

EXPORT_FILE_AUDIT_SQL = f"""
WITH contents AS (
    SELECT meter_id, source_file, count(*) AS accepted, max(local_date) AS last_content_day
    FROM ({ACCEPTED_READINGS_SQL}) GROUP BY ALL
), files AS (
    SELECT *,
           first_value(source_file) OVER (PARTITION BY meter_id, csv_text ORDER BY landed_at, source_file) AS original
    FROM export_files
)
SELECT meter_id, source_file, held_day, coalesce(accepted, 0) AS accepted_rows, last_content_day,
       CASE WHEN csv_text <> '' AND original <> source_file THEN original END AS copy_of,
       CASE WHEN accepted_rows = 0 THEN 'no_readings' WHEN copy_of IS NOT NULL THEN 'copy'
            WHEN held_day IS NULL THEN 'foreign_name' WHEN last_content_day <> held_day THEN 'wrong_day'
            ELSE 'ok' END AS verdict
FROM files LEFT JOIN contents USING (meter_id, source_file)
LEFT JOIN ({EXPORT_MANIFEST_SQL}) USING (meter_id, source_file)
"""

TARIFF_CATALOG_SQL = f"""
SELECT plan_id,
       CASE WHEN cards > 1 THEN 'repeated' WHEN discount IS NULL THEN 'incomplete' ELSE 'accepted' END AS status,
       cards, {format_columns("{0}_rate::DOUBLE AS {0}_rate", PRICE_COMPONENTS)},
       discount::DOUBLE AS discount
FROM (SELECT plan_id, count(*) AS cards FROM tariffs GROUP BY ALL) LEFT JOIN ({USABLE_RATES_SQL}) USING (plan_id)
"""
