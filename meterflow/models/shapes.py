"""Load shapes: each meter's hourly weekday and weekend usage profile, normalized for total consumption."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from meterflow.functions.bands import SATURDAY
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import series

SHAPE_SIZE = 48


def build_load_shapes(readings: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Build each meter's ``shape``: mean readings for 24 weekday then 24 weekend hours, normalized to sum to 1.

    Negative readings (grid feed-in) count as zero. Meters with an empty hourly slot or no consumption are excluded.
    """
    slot = col("hour_of_day") + when(col("day_of_week") >= SATURDAY, 24).otherwise(0)
    return (
        series.add_calendar(series.filter_valid_readings(readings), zone)
        .groupBy("meter_id", slot.alias("slot"))
        .agg((F.sum(greatest("usage_wh", lit(0))) / count("*")).alias("mean"))
        .groupBy("meter_id")
        .agg(sort_array(collect_list(struct("slot", "mean")))["mean"].alias("means"))
        .withColumn("total", _array_sum(col("means")))
        .filter((size("means") == SHAPE_SIZE) & (col("total") > 0))
        .select(
            "meter_id",
            transform("means", lambda mean: mean / col("total")).alias("shape"),
        )
    )


def distance(shape: Column, other: Column) -> Column:
    """Return the Euclidean distance between two shapes."""
    return sqrt(_array_sum(zip_with(shape, other, lambda a, b: (a - b) * (a - b))))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
