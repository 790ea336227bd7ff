"""Jobs that compare plans and estimate the cost impact of changes to usage patterns or plan terms."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.amounts import cast_decimals_to_double
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import billing, plan_choice, pricing, scenarios, tariffs
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import InputTables

# Default date range for plan comparisons; both bounds are inclusive.
COMPARISON_FIRST_DAY = date(2025, 7, 1)
COMPARISON_LAST_DAY = date(2026, 7, 1)


def compare_tariffs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_day: date = COMPARISON_FIRST_DAY,
    last_day: date = COMPARISON_LAST_DAY,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Price each meter's usage in a period under every valid rate card, and rank the plans by cost.

    Writes the excluded rate cards to ``rejected_cards`` with their reject reason.
    """
    tables = InputTables(spark, data_dir)
    OutputStore(spark, output_dir).write(
        "rejected_cards", tariffs.rejected_cards(tables.tariffs)
    )
    quotes = _build_quotes(tables, first_day, last_day, zone)
    return cast_decimals_to_double(
        quotes.select(
            "meter_id",
            "plan_id",
            "usage_kwh",
            "total_charge",
            "estimated_bill",
            "cost_rank",
            "is_current",
        )
    )


def best_plan_savings(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = COMPARISON_FIRST_DAY,
    last_day: date = COMPARISON_LAST_DAY,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Recommend the cheapest plan for each meter and compute the savings from switching over the period."""
    return plan_choice.compute_best_plan_savings(
        _build_quotes(InputTables(spark, data_dir), first_day, last_day, zone)
    )


def load_shift_savings(
    spark: SparkSession,
    data_dir: str,
    *,
    share: Decimal = Decimal("0.2"),
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Compute each meter's cost and cheapest plan after shifting ``share`` of its peak usage to the night band."""
    tables = InputTables(spark, data_dir)
    daily_band_usage = pricing.aggregate_daily_band_usage(tables.readings, zone)
    return cast_decimals_to_double(
        plan_choice.compute_load_shift_savings(
            daily_band_usage, tables.meter_rates, tables.rates, share
        )
    )


def plan_shortlist(
    spark: SparkSession, data_dir: str, *, size: int = 5, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Greedily select ``size`` plans to minimize total cost, assuming each meter uses its cheapest selected plan."""
    tables = InputTables(spark, data_dir)
    return plan_choice.build_plan_shortlist(
        pricing.aggregate_daily_band_usage(tables.readings, zone), tables.rates, size
    )


def free_power_savings(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Compute the savings from free Sundays plus one free hour on all other days, and find each meter's best hour."""
    tables = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        scenarios.compute_free_power_savings(tables.readings, tables.meter_rates, zone)
    )


def hour_ending_impact(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Measure how charges would change if timestamps were treated as hour-ending rather than hour-beginning."""
    tables = InputTables(spark, data_dir)
    return cast_decimals_to_double(
        scenarios.compute_hour_ending_impact(tables.readings, tables.meter_rates, zone)
    )


def _build_quotes(
    tables: InputTables, first_day: date, last_day: date, zone: str
) -> DataFrame:
    billing_cells = billing.build_billing_cells_between(
        tables.readings, first_day, last_day, zone
    )
    usage = billing.aggregate_usage_between(billing_cells, first_day, last_day, zone)
    return plan_choice.compare_tariffs(usage, tables.rates, tables.meters, zone)
