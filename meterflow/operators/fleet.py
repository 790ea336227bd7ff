"""Fleet-level analytics: network area aggregates, peer benchmarks, sketches and sampling."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    trunc,
    when,
    xxhash64,
)

from meterflow.functions import clock
from meterflow.functions.amounts import percentage, sum_columns
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import pricing, profiles, series
from meterflow.operators.joins import fits_broadcast, join_lookup
from meterflow.operators.ranking import contains_position, rank_buckets, rank_values
from meterflow.storage import checkpoint

# Quantile rank error is at most 1/5,000; 2^14 HLL registers give a distinct count error of about 0.8%.
_QUANTILE_ACCURACY = 5000
_HLL_LG_CONFIG_K = 14

_PEER_BUCKETS_PER_KWH = 4
_SAMPLE_HASH_BUCKET_BITS = 14


def aggregate_area_hourly_usage(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Aggregate usage and valid reading counts by network area and UTC epoch ``hour``.

    A small meter table is broadcast. Otherwise, readings are pre-aggregated by meter and hour before the join.
    """
    meter_areas = meters.filter(isnotnull("area")).select("meter_id", "area")
    if fits_broadcast(meter_areas):
        hourly_columns = {"hour": clock.to_epoch_hour("ts"), "reading_count": lit(1)}
        joined = (
            series.filter_valid_readings(readings)
            .withColumns(hourly_columns)
            .join(broadcast(meter_areas), "meter_id")
        )
    else:
        joined = series.aggregate_hourly_usage(readings).join(meter_areas, "meter_id")
    return joined.groupBy("area", "hour").agg(*sum_columns("usage_wh", "reading_count"))


def compute_area_peak_contribution(
    readings: DataFrame, meters: DataFrame, top_hours: int = 100
) -> DataFrame:
    """Compute each meter's share of the load in its area's ``top_hours`` peak hours; ties go to the earlier hour.

    The second pass filters readings to the peak hours of any area before joining the meter table.
    """
    usage = series.filter_valid_readings(readings).select(
        "meter_id", clock.to_epoch_hour("ts").alias("hour"), "usage_wh"
    )
    usage_rank_window = Window.partitionBy("area").orderBy(desc("usage_wh"), "hour")
    peak_hours = checkpoint(
        aggregate_area_hourly_usage(readings, meters)
        .withColumn("place", row_number().over(usage_rank_window))
        .filter(col("place") <= top_hours)
        .select(
            "area",
            "hour",
            F.sum("usage_wh").over(Window.partitionBy("area")).alias("area_wh"),
        )
    )
    meter_hours = (
        join_lookup(usage, peak_hours.select("hour"), ["hour"], "left_semi")
        .groupBy("meter_id", "hour")
        .agg(F.sum("usage_wh").alias("usage_wh"))
    )
    return (
        meter_hours.join(meters.select("meter_id", "area"), "meter_id")
        .join(peak_hours, ["area", "hour"])
        .groupBy("meter_id", "area", "area_wh")
        .agg(count("*").alias("hours_present"), F.sum("usage_wh").alias("usage_wh"))
        .select(
            "meter_id",
            "area",
            "hours_present",
            (col("usage_wh") / 1000).alias("usage_kwh"),
            (col("area_wh") / 1000).alias("area_kwh"),
            percentage("usage_wh", "area_wh").alias("share_perc"),
        )
    )


def compute_peer_benchmark(daily_usage: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute each meter's exact rank and peer median for mean daily usage, by area, dwelling and month."""
    peer_keys = ["area", "dwelling", "month_start"]
    usage_col = "avg_daily_kwh"
    meter_attributes = meters.select("meter_id", "area", "dwelling").dropna()
    bucket = floor(col(usage_col) * _PEER_BUCKETS_PER_KWH)
    monthly = checkpoint(
        profiles.aggregate_monthly_usage(daily_usage)
        .join(meter_attributes, "meter_id")
        .withColumn("bucket", bucket)
    )
    ranked = checkpoint(
        rank_values(monthly, rank_buckets(monthly, peer_keys), peer_keys, [usage_col])
    )

    median_pos = (col("group_rows") + 1) / 2
    lower, upper = (
        F.max(when(contains_position(pos), col(usage_col)))
        for pos in (floor(median_pos), ceil(median_pos))
    )
    medians = ranked.groupBy(*peer_keys).agg(
        ((lower + upper) / 2).alias("peer_median_kwh")
    )
    return join_lookup(
        join_lookup(monthly, ranked, [*peer_keys, usage_col]), medians, peer_keys
    ).select(
        "meter_id",
        "month_start",
        "area",
        "dwelling",
        usage_col,
        col("group_rows").alias("peer_count"),
        "peer_median_kwh",
        (col("rows_below") + 1).alias("usage_rank"),
    )


def estimate_usage_quantiles(
    readings: DataFrame, meters: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of usage per reading, by area and band."""
    probabilities = {"p50_kwh": 0.5, "p90_kwh": 0.9, "p99_kwh": 0.99}
    quantiles = percentile_approx(
        "usage_wh", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        join_lookup(
            pricing.classify_readings(readings, zone),
            meters.select("meter_id", "area"),
            ["meter_id"],
            "left",
        )
        .groupBy("area", "band")
        .agg(
            count("*").alias("reading_count"),
            *(
                (quantiles[i] / 1000).alias(name)
                for i, name in enumerate(probabilities)
            ),
        )
    )


def build_reporting_sketches(
    readings: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Return the valid reading count and a HyperLogLog sketch of reporting meters for each local day."""
    return (
        series.aggregate_daily_usage(readings, zone)
        .groupBy("local_date")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            hll_sketch_agg("meter_id", _HLL_LG_CONFIG_K).alias("meters"),
        )
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("reading_count").alias("reading_count"),
        hll_sketch_estimate(hll_union_agg("meters")).alias("meter_count"),
    ]


def estimate_reporting_meters(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into reading counts and approximate distinct meter counts by day, month and overall."""
    granularity = (
        when(grouping("local_date") == 0, "day")
        .when(grouping("month_start") == 0, "month")
        .otherwise("all")
    )
    return (
        sketches.withColumn("month_start", trunc("local_date", "month"))
        .rollup("month_start", "local_date")
        .agg(granularity.alias("span"), *_sketch_merge_aggregates())
        .select(
            "span",
            coalesce("local_date", "month_start").alias("span_start"),
            "reading_count",
            "meter_count",
        )
    )


def estimate_reporting_meters_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Merge daily sketches into a reading count and approximate distinct meter count for an inclusive date range."""
    return sketches.filter(col("local_date").between(first_day, last_day)).agg(
        *_sketch_merge_aggregates()
    )


def draw_stratified_sample(
    meter_usage: DataFrame, meters: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(N / one_in)`` of the N reporting meters per area and dwelling, with sampling weights.

    Meters are ranked by a hash of the seed and meter ID, and the lowest hashes in each stratum are selected. This
    makes the sample independent of row order and partitioning.
    """
    strata = ["area", "dwelling"]
    population = checkpoint(
        meter_usage.join(meters, "meter_id")
        .select(
            "meter_id",
            *strata,
            "usage_kwh",
            xxhash64(lit(seed), "meter_id").alias("lot"),
        )
        .withColumn("bucket", shiftright("lot", 64 - _SAMPLE_HASH_BUCKET_BITS))
    )
    sample_size = ceil(col("group_rows") / one_in)
    return (
        rank_values(
            population,
            rank_buckets(population, strata),
            strata,
            ["lot", "meter_id", "usage_kwh"],
        )
        .filter(col("rows_below") < sample_size)
        .select(
            "meter_id",
            *strata,
            col("group_rows").alias("stratum_meters"),
            (col("group_rows") / sample_size).alias("weight"),
            "usage_kwh",
        )
    )
