"""Parsers for text in exports and manually entered tables. All parsers return null for malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    find_in_set,
    left,
    length,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# The retailer's formats for dates ("9th July 2026"), time labels ("7:00PM 9th July 2026"), export file
# name suffixes ("... to 11_59PM 9th July 2026.csv") and usage units ("1.384 kWh").
_DATE_PATTERN = r"\d{1,2}(?:st|nd|rd|th)? [A-Za-z]+ (?!0000)\d{4}"
_TIME_LABEL_PATTERN = rf"(?i)\A(?:0?[1-9]|1[0-2]):[0-5]\d[AP]M {_DATE_PATTERN}\z"
_EXPORT_NAME_PATTERN = rf" to 11[_ ]59PM ({_DATE_PATTERN})\.csv\z"
_UNIT_SUFFIX = " kWh"

_NUMBER_PATTERN = r"\A[+-]?\d{1,8}(?:\.\d+)?\z"
_DAY_FIRST_DATE_PATTERN = r"\A\d{2}/\d{2}/(?!0000)\d{4}\z"

_BYTE_ORDER_MARK = "\ufeff"
_FIRST_LINE_PATTERN = rf"\A{_BYTE_ORDER_MARK}?(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def parse_long_date(text: Column) -> Column:
    """Parse a date like ``9th July 2026``. Assumes the format has already been validated."""
    day = left(text, when(substring(text, 2, 1).between("0", "9"), 2).otherwise(1))
    month_name = lower(substring_index(substring_index(text, " ", 2), " ", -1))
    month = find_in_set(month_name, lit(",".join(MONTH_NAMES)))
    return concat_ws("-", substring(text, -4, 4), month.cast("string"), day).try_cast(
        "date"
    )


def parse_time_label(label: Column) -> Column:
    """Parse a label like ``7:00PM 9th July 2026`` into a local ``timestamp_ntz``."""
    time_str = substring_index(label, " ", 1)
    is_pm = upper(substring(time_str, -2, 2)) == "PM"
    hour = (
        substring_index(time_str, ":", 1).try_cast("int") % 12 + is_pm.cast("int") * 12
    )
    time_of_day = make_dt_interval(
        hours=hour, mins=substring(time_str, -4, 2).try_cast("int")
    )
    midnight = parse_long_date(substring_index(label, " ", -3)).cast("timestamp_ntz")
    return when(label.rlike(_TIME_LABEL_PATTERN), midnight + time_of_day)


def usage_kwh(text: Column) -> Column:
    """Parse a value like ``1.384 kWh``. The last four characters are stripped as the unit without validation."""
    number_str = trim(left(text, length(text) - len(_UNIT_SUFFIX)))
    return when(number_str.rlike(_NUMBER_PATTERN), number_str.try_cast("decimal(12,3)"))


def extract_export_dates(file_name: Column) -> Column:
    """Extract the trailing date string of an export file name as an array, which is empty if there is no match."""
    return regexp_extract_all(file_name, lit(_EXPORT_NAME_PATTERN), 1)


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``dd/MM/yyyy`` format."""
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    return when(text.rlike(_DAY_FIRST_DATE_PATTERN), iso_date.try_cast("date"))


def split_csv_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping the byte order mark and line endings."""
    body = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    return array_remove(split(replace(body, lit("\r\n"), lit("\n")), "\n"), "")


def parse_csv_header(text: Column) -> Column:
    """Parse the column names from a file's first non-empty line. Empty names become null."""
    return transform(
        split_csv_fields(regexp_extract(text, _FIRST_LINE_PATTERN, 1)),
        unquote_csv_field,
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Lines without quotes take a fast path."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote_csv_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"') & (field != '"'), unquoted)
        .otherwise(field)
    )
