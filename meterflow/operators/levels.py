"""Typical daily usage (sigma clipping) and level shift detection (binary segmentation) per meter.

Both algorithms iterate until a meter's result converges. Spark aggregates readings by day and collects each
meter's history into one row, which stays small at one element per day. The iteration then runs within the task on
NumPy arrays, falling back to exact integer arithmetic only for comparisons within floating-point tolerance.
"""

import sys
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline_outer,
    pandas_udf,
    size,
    sort_array,
    struct,
)

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tolerance relative to the variance or sum of squares; values closer than this are compared with exact arithmetic.
_FLOAT_TOLERANCE = 1e-9


def compute_typical_daily_usage(daily_usage: DataFrame, sigma: int = 3) -> DataFrame:
    """Compute each meter's mean daily usage, iteratively dropping days over ``sigma`` standard deviations from the mean."""

    @pandas_udf("days_kept int, rounds int, kept_wh bigint")
    def sigma_clip_udf(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(usage_wh, sigma) for usage_wh in histories],
            columns=["days_kept", "rounds", "kept_wh"],
        )

    return (
        _collect_usage_histories(daily_usage)
        .select(
            "meter_id",
            size("history").alias("days"),
            "total_wh",
            sigma_clip_udf("history.usage_wh").alias("clipped"),
        )
        .select(
            "meter_id",
            "days",
            "clipped.days_kept",
            "clipped.rounds",
            (col("total_wh") / col("days") / 1000).alias("plain_mean_kwh"),
            (col("clipped.kept_wh") / col("clipped.days_kept") / 1000).alias(
                "typical_kwh"
            ),
        )
    )


def detect_usage_level_shifts(
    daily_usage: DataFrame,
    min_days: int = 14,
    max_sse_ratio: Fraction = Fraction(7, 10),
) -> DataFrame:
    """Split each meter's daily usage into constant-level segments using binary segmentation.

    A segment is split at the point that minimizes the sum of squared errors (SSE), provided the result is below
    ``max_sse_ratio`` times the unsplit SSE and both sides have at least ``min_days`` days.
    """

    @pandas_udf("array<struct<first: int, days: int, usage_wh: bigint>>")
    def segmentation_udf(histories: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _run_binary_segmentation(usage_wh, min_days, max_sse_ratio)
                for usage_wh in histories
            ],
            dtype=object,
        )

    dates = col("history.local_date")
    return (
        _collect_usage_histories(daily_usage)
        .select(
            "meter_id", "history", inline_outer(segmentation_udf("history.usage_wh"))
        )
        .select(
            "meter_id",
            get(dates, "first").alias("first_date"),
            get(dates, col("first") + col("days") - 1).alias("last_date"),
            "days",
            (col("usage_wh") / col("days") / 1000).alias("mean_kwh"),
        )
    )


def _collect_usage_histories(daily_usage: DataFrame) -> DataFrame:
    history = sort_array(collect_list(struct("local_date", "usage_wh")))
    return daily_usage.groupBy("meter_id").agg(
        history.alias("history"), F.sum("usage_wh").alias("total_wh")
    )


def _mean_centre(values: np.ndarray) -> np.ndarray:
    shifted = values - values[0]
    return shifted - shifted.mean()


def _exact_sum_of_squares(values: np.ndarray) -> Fraction:
    """Return the exact sum of squared deviations from the mean."""
    python_ints = values.astype(object)
    return python_ints @ python_ints - Fraction(
        python_ints.sum() ** 2, len(python_ints)
    )


def _sigma_clip(values: np.ndarray, sigma: int) -> tuple[int, int, int]:
    """Return the inlier count, the number of iterations that removed outliers, and the sum of the inliers."""
    iterations = 0
    while True:
        count = len(values)
        total = int(values.sum())
        squared_errors = _mean_centre(values) ** 2
        threshold = sigma**2 * squared_errors.mean()
        is_inlier = squared_errors <= threshold
        for value in np.unique(
            values[np.abs(squared_errors - threshold) < _FLOAT_TOLERANCE * threshold]
        ).tolist():
            is_inlier[values == value] = (
                count * value - total
            ) ** 2 <= sigma**2 * count * _exact_sum_of_squares(values)
        if is_inlier.all():
            return count, iterations, total
        values = values[is_inlier]
        iterations = iterations + 1


def _run_binary_segmentation(
    values: np.ndarray, min_size: int, max_sse_ratio: Fraction
) -> list[dict]:
    segments, pending = [], [(0, len(values))]
    while pending:
        start, end = pending.pop()
        if split := _find_best_split(values[start:end], min_size, max_sse_ratio):
            pending += [(start + split, end), (start, start + split)]
        else:
            segments.append(
                {
                    "first": start,
                    "days": end - start,
                    "usage_wh": int(values[start:end].sum()),
                }
            )
    return segments


def _find_best_split(
    values: np.ndarray, min_size: int, max_sse_ratio: Fraction
) -> int | None:
    """Return the earliest split index that minimizes SSE, or None if no split has a ratio below ``max_sse_ratio``."""
    centred = _mean_centre(values)
    splits = np.arange(min_size, len(values) - min_size + 1)
    total_sse = centred @ centred
    if not len(splits) or not total_sse:
        return None
    sse_ratios = (
        1
        - centred.cumsum()[splits - 1] ** 2
        * len(values)
        / (splits * (len(values) - splits))
        / total_sse
    )
    best_splits = splits[sse_ratios < sse_ratios.min() + _FLOAT_TOLERANCE].tolist()
    sse_ratio = sse_ratios.min()
    split = best_splits[0]
    if len(best_splits) > 1 or abs(sse_ratio - max_sse_ratio) < _FLOAT_TOLERANCE:
        split_sse, split = min(
            (_exact_sum_of_squares(values[:i]) + _exact_sum_of_squares(values[i:]), i)
            for i in best_splits
        )
        sse_ratio = split_sse / _exact_sum_of_squares(values)
    return split if sse_ratio < max_sse_ratio else None
