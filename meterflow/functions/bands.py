"""Time-of-use bands, which determine the rate charged for each hour of the week."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from meterflow.functions.amounts import MONEY_TYPE

BANDS = ("night", "peak", "off_peak", "weekend")
BAND_WH_COLUMNS = tuple(f"{band}_wh" for band in BANDS)
TOTAL_WH_EXPR = " + ".join(BAND_WH_COLUMNS)

# Hours are in local time. Weekdays are numbered from Monday = 0.
NIGHT_HOURS = (21, 22, 23, 0, 1, 2, 3, 4, 5, 6)
PEAK_HOURS = (7, 8, 17, 18, 19, 20)
OFF_PEAK_HOURS = (9, 10, 11, 12, 13, 14, 15, 16)
SATURDAY, SUNDAY = 5, 6


def is_hour_in(hours: tuple[int, ...]) -> Column:
    """Check whether the row's ``hour_of_day`` is in ``hours``."""
    return expr(f"hour_of_day IN ({', '.join(map(str, hours))})")


def get_band_rate(band_col: str) -> Column:
    """Return the row's unit rate for the band named in ``band_col``."""
    when_clauses = " ".join(f"WHEN '{band}' THEN {band}_rate" for band in BANDS)
    return expr(f"CASE {band_col} {when_clauses} END")


def sum_usage_by_band() -> list[Column]:
    """Return aggregates that pivot ``usage_wh`` by ``band`` into the four ``BAND_WH_COLUMNS``."""
    return [
        expr(f"sum(if(band = '{band}', usage_wh, 0)) AS {band}_wh") for band in BANDS
    ]


def usage_charge() -> Column:
    """Compute the total charge for the four ``BAND_WH_COLUMNS`` at the row's unit rates."""
    charge_expr = " + ".join(f"{band}_wh * {band}_rate" for band in BANDS)
    return expr(f"CAST(({charge_expr}) * 0.001BD AS {MONEY_TYPE})")
