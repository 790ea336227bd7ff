"""Daily usage model per meter, used to forecast future days and impute missing ones.

Daily usage is modelled as the meter's current level plus degree-day and weekend effects. The coefficients are
least-squares slopes, shrunk towards the pooled slopes for the dwelling type when a meter's own history is
uninformative. The level drifts over time, so it is a moving median of usage with those effects removed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    dayofmonth,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    median,
    percentile_approx,
    regr_avgx,
    regr_sxx,
    regr_sxy,
    row_number,
    sequence,
    transform,
    try_divide,
    weekday,
    when,
)

from meterflow.functions.bands import SATURDAY
from meterflow.functions.windows import moving_median
from meterflow.models.weather import with_degree_days
from meterflow.storage import checkpoint

MIN_TRAINING_DAYS = 28

# Prior strength per feature: the sum of squared deviations at which a meter's slope and the pooled slope weigh equally.
_PRIOR_SPREAD = {"degree_days": 100.0, "weekend": 3.0}

# The level averages medians over several windows: trailing N days (recent) or N days on either side (nearby).
_RECENT_WINDOW_DAYS = (7, 21, 42)
_NEARBY_WINDOW_DAYS = (3, 10)

# Usage is winsorized at these quantiles before fitting, so that spikes do not distort the slopes.
_FITTED_QUANTILES = (0.04, 0.96)


def add_day_features(
    meter_days: DataFrame, meters: DataFrame, area_weather: DataFrame
) -> DataFrame:
    """Add the ``dwelling``, ``degree_days`` and ``weekend`` features to each meter-day."""
    with_meter_info = meter_days.join(
        meters.select("meter_id", "area", "dwelling"), "meter_id", "left"
    )
    return with_degree_days(with_meter_info, area_weather).withColumns(
        {
            "dwelling": coalesce("dwelling", lit("")),
            "weekend": (weekday("local_date") >= SATURDAY).cast("double"),
        }
    )


def fit_forecaster(training_days: DataFrame) -> DataFrame:
    """Fit the coefficients, latest ``level`` and baseline mean of each meter with enough training days."""
    history = checkpoint(_add_normalized_usage(training_days))
    recency_rank = row_number().over(
        Window.partitionBy("meter_id").orderBy(desc("local_date"))
    )
    coefficients = _fit_usage_regressions(history)
    medians = [
        median(when(col("age") <= days, col("steady_kwh") - _weather_weekday_effect()))
        for days in _RECENT_WINDOW_DAYS
    ]
    return (
        history.withColumn("age", recency_rank)
        .filter(col("age") <= max(_RECENT_WINDOW_DAYS))
        .join(coefficients, "meter_id")
        .groupBy(*coefficients.columns)
        .agg(
            (sum(medians) / len(medians)).alias("level"),
            avg(when(col("age") <= min(_RECENT_WINDOW_DAYS), col("degree_days"))).alias(
                "recent_degree_days"
            ),
        )
    )


def forecast(
    model: DataFrame,
    meters: DataFrame,
    area_weather: DataFrame,
    first_day: date,
    days: int,
) -> DataFrame:
    """Predict ``forecast_kwh`` per modelled meter for ``days`` days. Missing weather defaults to the recent average."""
    horizon = transform(
        sequence(lit(0), lit(days - 1)), lambda offset: date_add(lit(first_day), offset)
    )
    return (
        add_day_features(
            model.withColumn("local_date", explode(horizon)), meters, area_weather
        )
        .withColumn("degree_days", coalesce("degree_days", "recent_degree_days"))
        .select(
            "meter_id",
            "local_date",
            "baseline_kwh",
            (col("level") + _weather_weekday_effect()).alias("forecast_kwh"),
        )
    )


def impute_missing_days(
    daily: DataFrame,
    meters: DataFrame,
    area_weather: DataFrame,
    holdout_days_of_month: Sequence[int] = (),
) -> DataFrame:
    """Impute ``estimated_kwh`` for each missing day in a meter's history from the observed days on either side.

    Days in ``holdout_days_of_month`` are masked, so that the estimates can be validated against their ``actual_kwh``.
    """
    date_window = Window.partitionBy("meter_id").orderBy("local_date")
    days_to_next = coalesce(
        date_diff(lead("local_date").over(date_window), "local_date"), lit(1)
    )
    date_spine = (
        daily.withColumn("days_to_next", days_to_next)
        .withColumn("offset", explode(sequence(lit(0), col("days_to_next") - 1)))
        .select(
            "meter_id",
            date_add("local_date", "offset").alias("local_date"),
            when(col("offset") == 0, col("usage_kwh")).alias("usage_kwh"),
            "reading_count",
        )
    )
    is_observed = isnotnull("usage_kwh") & ~dayofmonth("local_date").isin(
        list(holdout_days_of_month)
    )
    masked = add_day_features(date_spine, meters, area_weather).withColumns(
        {
            "actual_kwh": col("usage_kwh"),
            "usage_kwh": when(is_observed, col("usage_kwh")),
            "reading_count": when(is_observed, col("reading_count")),
        }
    )
    history = checkpoint(_add_normalized_usage(masked))
    return (
        _add_local_level(history.join(_fit_usage_regressions(history), "meter_id"))
        .filter(isnull("usage_kwh"))
        .withColumn("estimated_kwh", col("level") + _weather_weekday_effect())
        .select("meter_id", "local_date", "actual_kwh", "baseline_kwh", "estimated_kwh")
    )


def _add_normalized_usage(meter_days: DataFrame) -> DataFrame:
    """Add ``steady_kwh`` (usage scaled to the moving median reading count) and its winsorized form ``trimmed_kwh``.

    Scaling corrects for partially metered days and duplicate loads. Days with null usage are ignored.
    """
    meter_window = Window.partitionBy("meter_id")
    centered_window = meter_window.orderBy("local_date").rowsBetween(
        -min(_NEARBY_WINDOW_DAYS), min(_NEARBY_WINDOW_DAYS)
    )
    scale = moving_median("reading_count", centered_window) / col("reading_count")
    winsorized = expr("least(greatest(steady_kwh, limits[0]), limits[1])")
    return (
        meter_days.withColumn("steady_kwh", col("usage_kwh") * scale)
        .withColumn(
            "limits",
            percentile_approx("steady_kwh", _FITTED_QUANTILES).over(meter_window),
        )
        .withColumn("trimmed_kwh", when(isnotnull("usage_kwh"), winsorized))
        .drop("limits")
    )


def _fit_usage_regressions(history: DataFrame) -> DataFrame:
    """Return ``baseline_kwh`` and each feature's ``_mean`` and ``_slope`` for meters with enough training days."""
    usage = col("trimmed_kwh")
    moments = [
        moment
        for feature in _PRIOR_SPREAD
        for moment in (
            regr_avgx(usage, feature).alias(f"{feature}_mean"),
            regr_sxx(usage, feature).alias(f"{feature}_spread"),
            regr_sxy(usage, feature).alias(f"{feature}_joint"),
        )
    ]
    meter_stats = checkpoint(
        history.groupBy("meter_id", "dwelling")
        .agg(
            count(usage).alias("days"),
            avg("usage_kwh").alias("baseline_kwh"),
            avg(F.abs(usage)).alias("size"),
            *moments,
        )
        .filter(col("days") >= MIN_TRAINING_DAYS)
    )
    pooled_slopes = meter_stats.groupBy("dwelling").agg(
        *(
            try_divide(
                F.sum(try_divide(f"{feature}_joint", "size")),
                F.sum(f"{feature}_spread"),
            ).alias(f"{feature}_pooled")
            for feature in _PRIOR_SPREAD
        )
    )

    def shrink_slope(feature: str) -> Column:
        prior = _PRIOR_SPREAD[feature] * col(f"{feature}_pooled") * col("size")
        regularized_sxx = col(f"{feature}_spread") + _PRIOR_SPREAD[feature]
        return ((col(f"{feature}_joint") + prior) / regularized_sxx).alias(
            f"{feature}_slope"
        )

    mean_columns = (f"{feature}_mean" for feature in _PRIOR_SPREAD)
    return meter_stats.join(pooled_slopes, "dwelling").select(
        "meter_id", "baseline_kwh", *mean_columns, *map(shrink_slope, _PRIOR_SPREAD)
    )


def _weather_weekday_effect() -> Column:
    """Return the weather and weekday adjustment to the meter's level. Null terms contribute zero."""
    effects = (
        col(f"{feature}_slope") * (col(feature) - col(f"{feature}_mean"))
        for feature in _PRIOR_SPREAD
    )
    return sum(coalesce(effect, lit(0.0)) for effect in effects)


def _add_local_level(meter_days: DataFrame) -> DataFrame:
    """Add ``level`` from centered moving medians. Within long gaps, average the forward- and backward-filled levels."""
    ascending_window = Window.partitionBy("meter_id").orderBy("local_date")
    descending_window = Window.partitionBy("meter_id").orderBy(desc("local_date"))
    medians = [
        moving_median("own_level", ascending_window.rowsBetween(-radius, radius))
        for radius in _NEARBY_WINDOW_DAYS
    ]
    filled_levels = [
        last("level", ignorenulls=True).over(window)
        for window in (ascending_window, descending_window)
    ]
    return (
        meter_days.withColumn(
            "own_level", col("steady_kwh") - _weather_weekday_effect()
        )
        .withColumn("level", _mean_ignoring_nulls(medians))
        .withColumn("level", _mean_ignoring_nulls(filled_levels))
    )


def _mean_ignoring_nulls(values: Sequence[Column]) -> Column:
    non_null_count = sum(isnotnull(value).cast("int") for value in values)
    return try_divide(
        sum(coalesce(value, lit(0.0)) for value in values), non_null_count
    )
