"""Time-of-use pricing for individual readings and for usage aggregated by band."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from meterflow.functions import bands
from meterflow.functions.amounts import DAYS_TYPE, MONEY_TYPE, wh_to_kwh, sum_columns
from meterflow.functions.bands import BANDS
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import series
from meterflow.operators.joins import fits_broadcast, join_lookup
from meterflow.storage import checkpoint

MEASURE_COLUMNS = (
    "usage_kwh",
    "usage_charge",
    "daily_charge",
    "total_charge",
    "weekend_kwh",
    "night_kwh",
    "weekday_kwh",
    "off_peak_kwh",
    "peak_kwh",
)
TIME_OF_USE_FLAGS = ("night", "weekend", "peak", "off_peak")

_ROWS_IN_FULL_DAY = 24


def flag_time_of_use(rows: DataFrame) -> DataFrame:
    """Add the ``TIME_OF_USE_FLAGS`` columns, which can overlap, and the single ``band`` the hour is charged in."""
    band_expr = "CASE WHEN night THEN 'night' WHEN weekend THEN 'weekend' WHEN peak THEN 'peak' ELSE 'off_peak' END"
    return rows.withColumns(
        {
            "night": bands.is_hour_in(bands.NIGHT_HOURS),
            "weekend": col("day_of_week") >= bands.SATURDAY,
            "peak": bands.is_hour_in(bands.PEAK_HOURS),
            "off_peak": bands.is_hour_in(bands.OFF_PEAK_HOURS),
        }
    ).withColumn("band", expr(band_expr))


def classify_readings(readings: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Return valid readings with local calendar columns, time-of-use flags and band."""
    return flag_time_of_use(
        series.add_calendar(series.filter_valid_readings(readings), zone)
    )


def split_usage_bands(classified: DataFrame) -> DataFrame:
    """Add one kWh column per band, holding the reading's usage for its own band and zero for the others.

    ``weekday_kwh`` is peak plus off-peak, so night, weekend and weekday sum to the total usage.
    """

    def kwh_in_bands(*band_names: str) -> Column:
        return when(col("band").isin(*band_names), col("usage_wh")).otherwise(0) / 1000

    band_columns = {f"{band}_kwh": kwh_in_bands(band) for band in BANDS}
    return classified.withColumns(
        band_columns | {"weekday_kwh": kwh_in_bands("peak", "off_peak")}
    )


def assign_rates(classified: DataFrame, meter_rates: DataFrame) -> DataFrame:
    """Join each row to its meter's rate card and add the ``rate`` for its band. Rows without a rate card are dropped."""
    return join_lookup(classified, meter_rates, ["meter_id"]).withColumn(
        "rate", bands.get_band_rate("band")
    )


def allocate_daily_charge(classified: DataFrame, meter_rates: DataFrame) -> DataFrame:
    """Return the rate card and the per-reading share of the fixed daily charge for each priced meter and day.

    The charge is split evenly across the readings present, so it applies once per day regardless of day length, gaps
    or duplicates. ``start_ts``, the start of the meter's spine, is included to avoid a second join to the readings.
    """
    return (
        classified.groupBy("meter_id", "local_date")
        .agg(count("*").alias("rows_in_day"), F.min("ts").alias("start_ts"))
        .withColumn("start_ts", F.min("start_ts").over(Window.partitionBy("meter_id")))
        .join(meter_rates, "meter_id")
        .withColumn("daily_charge", _daily_charge_per_reading())
    )


def _daily_charge_per_reading() -> Column:
    return col("daily_rate").cast("double") / col("rows_in_day")


def price_readings(
    readings: DataFrame, meter_rates: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the valid readings of priced meters with their flags, rate and ``MEASURE_COLUMNS``, before discount."""
    classified = classify_readings(readings, zone)
    daily_charges = checkpoint(
        allocate_daily_charge(classified, meter_rates).drop("discount")
    )
    rated = _join_days(classified, daily_charges).drop("daily_rate")
    return add_reading_measures(rated.withColumn("rate", bands.get_band_rate("band")))


def _join_days(classified: DataFrame, daily_charges: DataFrame) -> DataFrame:
    """Join each reading of a priced meter to its row in ``daily_charges``.

    A meter's days differ only in reading count. A daily table too large to broadcast may therefore still fit when
    compacted to one row per meter, with a map of the days whose count is not 24. This avoids shuffling the readings.
    """
    keys = ["meter_id", "local_date"]
    if fits_broadcast(daily_charges):
        return classified.join(broadcast(daily_charges), keys)
    irregular_day = when(
        col("rows_in_day") != _ROWS_IN_FULL_DAY, struct("local_date", "rows_in_day")
    )
    meter_columns = daily_charges.drop(
        "local_date", "rows_in_day", "daily_charge"
    ).columns
    meters = checkpoint(
        daily_charges.groupBy(*meter_columns).agg(
            map_from_entries(collect_list(irregular_day)).alias("_odd_days")
        )
    )
    if not fits_broadcast(meters):
        return join_lookup(classified, daily_charges, keys, row_count="rows_in_day")
    rows_in_day = coalesce(
        try_element_at("_odd_days", "local_date"), lit(_ROWS_IN_FULL_DAY)
    )
    joined = classified.join(broadcast(meters), "meter_id").withColumn(
        "rows_in_day", rows_in_day
    )
    return joined.withColumn("daily_charge", _daily_charge_per_reading()).drop(
        "_odd_days"
    )


def add_reading_measures(rated: DataFrame) -> DataFrame:
    """Add the remaining ``MEASURE_COLUMNS`` to classified readings that have a ``rate`` and ``daily_charge``."""
    return (
        split_usage_bands(rated)
        .withColumn("usage_charge", (col("rate") * col("usage_kwh")).cast("double"))
        .withColumn("total_charge", col("usage_charge") + col("daily_charge"))
    )


def aggregate_daily_band_usage(
    readings: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Aggregate valid reading counts and watt-hours per band, by meter and local day. Supports streaming input."""
    return (
        classify_readings(readings, zone)
        .groupBy("meter_id", "local_date")
        .agg(count("*").alias("reading_count"), *bands.sum_usage_by_band())
        .withColumn("charged_days", lit(1))
    )


def sum_band_usage(usage: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum per-band watt-hours and ``charged_days``, grouped by ``keys``."""
    return usage.groupBy(*keys).agg(
        *sum_columns(*bands.BAND_WH_COLUMNS, "charged_days")
    )


def add_charges(usage: DataFrame) -> DataFrame:
    """Add ``MEASURE_COLUMNS`` as decimals to rows with per-band watt-hours, ``charged_days`` and a rate card.

    Charges are linear in usage, so pricing aggregated usage is equivalent to summing priced readings and far cheaper.
    """
    return usage.withColumns(
        {
            **{f"{band}_kwh": wh_to_kwh(f"{band}_wh") for band in BANDS},
            "weekday_kwh": wh_to_kwh("peak_wh + off_peak_wh"),
            "usage_kwh": wh_to_kwh(bands.TOTAL_WH_EXPR),
            "usage_charge": bands.usage_charge(),
            "daily_charge": expr(
                f"CAST(daily_rate * CAST(charged_days AS {DAYS_TYPE}) AS {MONEY_TYPE})"
            ),
        }
    ).withColumn(
        "total_charge", expr(f"CAST(usage_charge + daily_charge AS {MONEY_TYPE})")
    )
