"""Fleet-level jobs: area peaks, peer benchmarks, site grouping, approximate aggregates and sampling."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import fleet, series, sites
from meterflow.operators.joins import join_lookup
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import InputTables


def area_peak_contribution(
    spark: SparkSession, data_dir: str, *, top_hours: int = 100
) -> DataFrame:
    """Compute each meter's share of the load during its network area's ``top_hours`` highest-load hours."""
    tables = InputTables(spark, data_dir)
    return fleet.compute_area_peak_contribution(
        tables.readings, tables.meters, top_hours
    )


def peer_benchmark(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Rank each meter's monthly usage among meters with the same area and dwelling type."""
    tables = InputTables(spark, data_dir)
    return fleet.compute_peer_benchmark(
        series.aggregate_daily_usage(tables.readings, zone), tables.meters
    )


def meter_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into sites by replacement chain, so a site's usage history spans meter replacements."""
    tables = InputTables(spark, data_dir)
    return sites.aggregate_site_usage(
        tables.meters, series.aggregate_meter_usage(tables.readings)
    )


def approx_usage_quantiles(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute approximate quantiles of per-reading usage for each network area and time-of-use band."""
    tables = InputTables(spark, data_dir)
    return fleet.estimate_usage_quantiles(tables.readings, tables.meters, zone)


def approx_reporting_meters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Estimate the distinct count of reporting meters per day, per month and overall.

    Writes one sketch per day to ``reporting_sketches``. ``fleet.estimate_reporting_meters_between`` uses them to
    estimate the count for any date range without rescanning the readings.
    """
    sketches = fleet.build_reporting_sketches(
        InputTables(spark, data_dir).readings, zone
    )
    return fleet.estimate_reporting_meters(
        OutputStore(spark, output_dir).publish("reporting_sketches", sketches)
    )


def load_research_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    one_in: int = 10,
    seed: int = 0
) -> DataFrame:
    """Draw a deterministic, weighted sample of meters for load research, stratified by area and dwelling type.

    Writes the sampled meters to ``sample_meters`` and all their valid readings to ``sample_readings``.
    """
    tables = InputTables(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    sampled_meters = fleet.draw_stratified_sample(
        series.aggregate_meter_usage(tables.readings), tables.meters, one_in, seed
    )
    sample = outputs.publish("sample_meters", sampled_meters)
    valid_readings = tables.readings.filter(series.is_valid())
    outputs.write(
        "sample_readings",
        join_lookup(valid_readings, sample.select("meter_id", "weight"), ["meter_id"]),
    )
    return sample
