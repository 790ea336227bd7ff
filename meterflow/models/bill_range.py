"""Prediction interval for a billing period's final charge, based on its first days.

The flat projection's error is normalized by ``at_stake``, the uncertainty scale of the remaining charges, so that it
is comparable across meter sizes and period lengths. The interval is calibrated to a target coverage on completed periods.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    percentile_approx,
    stddev_pop,
    trunc,
    try_divide,
    when,
)

from meterflow.operators.periods import number_period_days
from meterflow.storage import checkpoint


@dataclass(frozen=True)
class BillRange:
    """Prediction interval bounds as offsets from the flat projection, in units of ``at_stake``."""

    low: float = -0.25
    high: float = 0.25


def build_early_projections(
    periods: DataFrame, daily: DataFrame, known_days: int = 10
) -> DataFrame:
    """Project each period's final charge from its first ``known_days`` days.

    Only periods longer than ``known_days`` with data for all of those days are returned. ``actual_charge`` is the
    final charge, and is null until every day of the period has data.
    """
    charges = checkpoint(
        daily.select("meter_id", "local_date", "usage_charge", "total_charge")
    )
    days = number_period_days(periods, charges)
    is_early = col("day_no") <= known_days
    early_charge = when(is_early, col("total_charge"))
    period_days = col("period_days")
    # The fixed charge is known. Usage uncertainty grows with both its magnitude and its variability.
    daily_uncertainty = avg(
        when(is_early, F.abs("usage_charge").cast("double"))
    ) / 2 + stddev_pop(early_charge)
    return (
        days.filter(period_days > known_days)
        .groupBy("period_id", "meter_id", "first_date", "last_date", "period_days")
        .agg(
            count_if(is_early).alias("early_days"),
            when(count("*") == period_days, F.sum("total_charge"))
            .cast("double")
            .alias("actual_charge"),
            (F.sum(early_charge).cast("double") * period_days / known_days).alias(
                "flat_projection"
            ),
            (daily_uncertainty * (period_days - known_days)).alias("at_stake"),
        )
        .filter(col("early_days") == known_days)
    )


def fit_bill_range(completed_periods: DataFrame, coverage: float = 0.8) -> BillRange:
    """Fit the prediction interval on completed periods, falling back to a wide default if there are none.

    A meter's periods that start in the same month overlap and have correlated errors, so they count as one sample.
    """
    error = try_divide(col("actual_charge") - col("flat_projection"), "at_stake")
    errors = completed_periods.groupBy("meter_id", trunc("first_date", "month")).agg(
        percentile_approx(error, 0.5).alias("error")
    )
    bounds = errors.agg(
        percentile_approx("error", [(1 - coverage) / 2, (1 + coverage) / 2])
    ).first()[0]
    return BillRange(*bounds) if bounds else BillRange()


def add_bill_range(projections: DataFrame, model: BillRange) -> DataFrame:
    """Add ``low_charge`` and ``high_charge`` to projected periods, whether completed or in progress."""
    flat_projection = col("flat_projection")
    error_scale = col("at_stake")
    bounds = {
        "low_charge": flat_projection + model.low * error_scale,
        "high_charge": flat_projection + model.high * error_scale,
    }
    return projections.withColumns(bounds)
