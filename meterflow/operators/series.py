"""Time series operations on meter readings: local calendar columns and usage totals per hour, day and meter.

Readings can be heavily skewed by meter id, so raw rows are never shuffled by meter alone. They are first
pre-aggregated per hour or per day on the map side. That bounds each meter's row count by its time range,
and only those aggregates are shuffled for per-meter window functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    bit_get,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    when,
)

from meterflow import settings
from meterflow.functions import clock
from meterflow.functions.amounts import kwh_to_wh
from meterflow.functions.clock import (
    DEFAULT_TIMEZONE,
    MICROS_PER_HOUR,
    SECONDS_PER_HOUR,
    MICROS_PER_MINUTE,
)
from meterflow.operators.joins import MAX_HOT_KEYS
from meterflow.storage import checkpoint, checkpoint_table

_HOURS_PER_ARRAY = 24

_CALENDAR_PARTS = {
    "month_start": "trunc(local_date, 'month')",
    "year": "year(local_date)",
    "month": "month(local_date)",
    "day": "day(local_date)",
    "day_of_year": "dayofyear(local_date)",
    "day_of_week": "weekday(local_date)",
    "hour_of_day": "int(pmod(clock_hour, 24))",
}


def is_valid() -> Column:
    """Return a predicate that is true for readings with a non-null timestamp and usage."""
    return isnotnull("ts") & isnotnull("usage_kwh")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Filter to valid readings and add ``usage_wh``, the usage in whole watt-hours."""
    return readings.filter(is_valid()).withColumn("usage_wh", kwh_to_wh("usage_kwh"))


def add_phase(readings: DataFrame) -> DataFrame:
    """Add ``phase``, each reading's offset past the hour in microseconds. It may be null for off-spine readings.

    Expects each meter's full history. Time labels have minute precision, so a meter normally has few distinct phases
    and can be aggregated by phase. A preliminary pass finds the meters with the most sub-minute timestamps. Of those
    readings, only the first can start the spine and only the last can end it, so all other sub-minute phases of
    these meters are collapsed to null.
    """
    phase = clock.micros_past_hour("ts")
    is_sub_minute = phase % MICROS_PER_MINUTE != 0
    sub_minute_readings = readings.filter(is_valid() & is_sub_minute)
    hot_key_threshold = settings.get_hot_key_threshold(readings.sparkSession)
    if readings.filter(is_sub_minute).count() <= hot_key_threshold:
        return readings.withColumn("phase", phase)
    hot_meters = checkpoint(
        sub_minute_readings.groupBy("meter_id")
        .agg(
            count("*").alias("strays"),
            array(*map(clock.micros_past_hour, (F.min("ts"), F.max("ts")))).alias(
                "_ends"
            ),
        )
        .orderBy(desc("strays"))
        .limit(MAX_HOT_KEYS)
        .drop("strays")
    )
    collapsed_phase = when(
        is_sub_minute & ~array_contains("_ends", phase), None
    ).otherwise(phase)
    return (
        readings.join(broadcast(hot_meters), "meter_id", "left")
        .withColumn("phase", collapsed_phase)
        .drop("_ends")
    )


def add_calendar(df: DataFrame, zone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Add the local timestamp and calendar columns derived from ``ts``. Spark prunes any that go unused."""
    with_local_ts = df.withColumn("local_ts", clock.to_local_time("ts", zone))
    return add_clock_calendar(with_local_ts, clock.to_local_epoch_hour("ts", zone))


def add_clock_calendar(df: DataFrame, clock_hour: Column) -> DataFrame:
    """Add calendar columns derived from ``clock_hour``, an epoch hour in local time."""
    return (
        df.withColumn("clock_hour", clock_hour)
        .withColumn("local_date", clock.epoch_hour_to_date(col("clock_hour")))
        .withColumns(
            {name: expr(sql_expr) for name, sql_expr in _CALENDAR_PARTS.items()}
        )
    )


def slot_array_aggregates(num_slots: int) -> list[Column]:
    """Return aggregates that pack each ``slot``'s ``usage_wh`` and row count into the arrays ``sums`` and ``counts``."""

    def build_slot_array(agg_expr: str) -> Column:
        return expr(
            f"array({', '.join(f'{agg_expr} FILTER (WHERE slot = {slot})' for slot in range(num_slots))})"
        )

    return [
        build_slot_array("sum(usage_wh)").alias("sums"),
        build_slot_array("count(*)").alias("counts"),
    ]


def sum_by_hour(
    df: DataFrame, hour: Column, keys: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Aggregate ``usage_wh`` and ``reading_count`` by ``keys`` and epoch ``hour``, partitioned by meter.

    Most hours have a single reading, so a plain group by hour would shuffle as many rows as the input has, then
    shuffle them again to partition by meter. Instead, 24 hours are packed into one row and exploded after the last
    shuffle; downstream windows and aggregations by meter need no further shuffle. The input is counted first so that
    the number of tasks, rather than their size, grows with the data. If packing needs more tasks than the session
    default, it runs eagerly and is checkpointed to shared storage.
    """
    spark = df.sparkSession
    slot = col("slot")
    row_count = df.count()
    packed = (
        df.select(*keys, "usage_wh", hour.alias("hour"))
        .withColumn("slot", pmod("hour", lit(_HOURS_PER_ARRAY)).cast("int"))
        .groupBy(*keys, (col("hour") - slot).alias("first_hour"))
        .agg(
            expr("bit_or(shiftleft(1, slot))").alias("filled"),
            *slot_array_aggregates(_HOURS_PER_ARRAY),
        )
        # If no hour has more than one reading, the counts are redundant with the ``filled`` bitmask.
        .withColumn("counts", when(array_max("counts") > 1, col("counts")))
    )
    packing_tasks = settings.estimate_window_tasks(spark, row_count / _HOURS_PER_ARRAY)
    if packing_tasks > settings.estimate_window_tasks(spark, 0):
        with settings.target_parallelism(spark, packing_tasks):
            packed = checkpoint_table(packed)
    return (
        packed.repartition(settings.estimate_window_tasks(spark, row_count), "meter_id")
        .withColumn("slot", explode(sequence(lit(0), lit(_HOURS_PER_ARRAY - 1))))
        .filter(bit_get("filled", slot) == 1)
        .select(
            *keys,
            (col("first_hour") + slot).alias("hour"),
            get("sums", slot).alias("usage_wh"),
            when(isnull("counts"), 1)
            .otherwise(get("counts", slot))
            .alias("reading_count"),
        )
    )


def aggregate_hourly_usage(readings: DataFrame) -> DataFrame:
    """Aggregate valid readings by meter and UTC hour; ``hour`` is the epoch hour and ``ts`` its start."""
    hourly_usage = sum_by_hour(
        filter_valid_readings(readings), clock.to_epoch_hour("ts")
    )
    return hourly_usage.withColumn(
        "ts", timestamp_seconds(col("hour") * SECONDS_PER_HOUR)
    )


def aggregate_usage_by_timestamp(readings: DataFrame) -> DataFrame:
    """Aggregate valid readings by meter and exact timestamp ``ts``, which is null where ``phase`` is null."""
    usage = sum_by_hour(
        filter_valid_readings(add_phase(readings)),
        clock.to_epoch_hour("ts"),
        ["meter_id", "phase"],
    )
    return usage.withColumn(
        "ts", timestamp_micros(col("hour") * MICROS_PER_HOUR + col("phase"))
    )


def aggregate_daily_usage(
    readings: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Aggregate valid readings by meter and local date."""
    return (
        filter_valid_readings(readings)
        .groupBy("meter_id", clock.local_date("ts", zone).alias("local_date"))
        .agg(count("*").alias("reading_count"), F.sum("usage_wh").alias("usage_wh"))
        .withColumn("usage_kwh", col("usage_wh") / 1000)
    )


def aggregate_meter_usage(readings: DataFrame) -> DataFrame:
    """Return the count, total usage and first and last timestamp of each meter's valid readings."""
    return (
        filter_valid_readings(readings)
        .groupBy("meter_id")
        .agg(
            count("*").alias("reading_count"),
            F.sum("usage_wh").alias("usage_wh"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("usage_kwh", col("usage_wh") / 1000)
    )
