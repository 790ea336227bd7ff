"""Day-ahead forecast of the mean hourly load per meter in each network area."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    pmod,
    stddev,
    timestamp_seconds,
    when,
)

from meterflow.functions.bands import SATURDAY
from meterflow.functions.clock import DEFAULT_TIMEZONE, SECONDS_PER_HOUR
from meterflow.functions.windows import moving_median
from meterflow.models.linear import LinearModel
from meterflow.models.weather import with_degree_days
from meterflow.operators import fleet, series

FEATURES = (
    "yesterday",
    "last_week",
    "week_median",
    "like_days_median",
    "cold_since_week",
    "cold_since_like_days",
)

# A load is plausible if it deviates from the similar-day median by at most that median's magnitude plus this tolerance.
_SPIKE_TOLERANCE_KWH = 0.5

_FALLBACK_MODEL = LinearModel(0.0, {"like_days_median": 1.0}, is_fallback=True)


def build_area_features(
    readings: DataFrame,
    meters: DataFrame,
    area_weather: DataFrame,
    timezone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Build the ``FEATURES`` per area and hour, with the load as ``actual_kwh`` and its 7-day lag as ``baseline_kwh``.

    The features use only loads that are at least 24 hours old and weather up to and including the forecast day.
    """
    loads = fleet.aggregate_area_hourly_usage(readings, meters).withColumns(
        {
            "ts": timestamp_seconds(col("hour") * SECONDS_PER_HOUR),
            "actual_kwh": col("usage_wh") / col("reading_count") / 1000,
        }
    )
    hourly = with_degree_days(
        series.add_calendar(loads, timezone), area_weather
    ).withColumns(
        {
            "utc_hour": pmod("hour", lit(24)),
            "utc_day": floor(col("hour") / 24),
            "weekend": col("day_of_week") >= SATURDAY,
        }
    )
    same_hour_window = Window.partitionBy("area", "utc_hour").orderBy("utc_day")
    week_window = same_hour_window.rangeBetween(-7, -1)
    similar_days_window = (
        Window.partitionBy("area", "utc_hour", "weekend")
        .orderBy("utc_day")
        .rangeBetween(-21, -1)
    )
    median_load = col("like_days_median")

    def get_lagged_load(days: int) -> Column:
        return F.max("actual_kwh").over(same_hour_window.rangeBetween(-days, -days))

    def compute_degree_day_delta(window: WindowSpec) -> Column:
        return coalesce(col("degree_days") - avg("degree_days").over(window), lit(0.0))

    def replace_outliers(load: Column) -> Column:
        return when(_is_plausible(load), load).otherwise(median_load)

    return (
        hourly.withColumns(
            {
                "baseline_kwh": get_lagged_load(7),
                "yesterday": get_lagged_load(1),
                "week_median": moving_median("actual_kwh", week_window),
                "cold_since_week": compute_degree_day_delta(week_window),
            }
        )
        .withColumns(
            {
                "like_days_median": moving_median("actual_kwh", similar_days_window),
                "cold_since_like_days": compute_degree_day_delta(similar_days_window),
            }
        )
        .filter(isnotnull("baseline_kwh"))
        .withColumn("like_days_median", coalesce(median_load, "week_median"))
        .withColumns(
            {
                "yesterday": replace_outliers(col("yesterday")),
                "last_week": replace_outliers(col("baseline_kwh")),
                "cold_since_week": col("cold_since_week") * median_load,
                "cold_since_like_days": col("cold_since_like_days") * median_load,
            }
        )
        .select("area", "ts", "local_date", "actual_kwh", "baseline_kwh", *FEATURES)
    )


def fit_area_model(features: DataFrame, cutoff_date: date) -> LinearModel:
    """Fit one ridge regression across all areas on the hours before ``cutoff_date``, excluding outliers.

    Falls back to predicting the similar-day median only if the training set is empty or its load has no variance.
    """
    train_df = features.filter(
        (col("local_date") < lit(cutoff_date)) & _is_plausible(col("actual_kwh"))
    )
    if not train_df.agg(stddev("actual_kwh")).first()[0]:
        return _FALLBACK_MODEL
    return LinearModel.fit(
        LinearRegression(solver="normal", regParam=1e-4),
        train_df,
        FEATURES,
        col("actual_kwh"),
    )


def forecast_areas(
    features: DataFrame, model: LinearModel, start_date: date, end_date: date
) -> DataFrame:
    """Return hourly forecasts for an inclusive range of local dates, with the actual load and its 7-day lag."""
    return features.filter(col("local_date").between(start_date, end_date)).select(
        "area",
        "ts",
        "actual_kwh",
        "baseline_kwh",
        model.predict().alias("forecast_kwh"),
    )


def _is_plausible(load: Column) -> Column:
    """Check that a load is not an outlier. One bad reading can multiply a small area's mean and is not predictive."""
    median_load = col("like_days_median")
    return F.abs(load - median_load) <= F.abs(median_load) + _SPIKE_TOLERANCE_KWH
