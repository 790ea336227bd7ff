"""Jobs that generate, itemize and reconcile bills."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meterflow.concurrency import run_concurrently
from meterflow.functions.amounts import cast_decimals_to_double
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import billing, itemizing, periods, rollups, series
from meterflow.sources.merge_table import MergeTable
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import InputTables
from meterflow.storage import checkpoint


def billing_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    day_count: str = billing.ELAPSED,
) -> DataFrame:
    """Build a statement per billing period: usage and charges to date, band shares, days remaining and estimated bill.

    Upserts the results into the ``statements`` table by ``period_id`` and writes ``skipped_periods`` with the
    reason each period was skipped. Any existing statement for a skipped period is deleted.
    """
    tables = InputTables(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    columns = ("period_id", *billing.STATEMENT_COLUMNS)
    period_statements, skipped_periods = run_concurrently(
        spark,
        lambda: checkpoint(
            cast_decimals_to_double(
                statements(tables, zone, day_count).select(*columns)
            )
        ),
        lambda: outputs.publish(
            "skipped_periods",
            periods.skipped_periods(tables.billing_periods, tables.meter_rates),
        ),
    )
    # Each run updates nearly all periods, so a full snapshot for downstream consumers costs no more than the merge.
    merge_table = MergeTable(
        outputs, "merged_statements", period_statements.schema, ["period_id"]
    )
    merge_table.replace(skipped_periods, period_statements)
    outputs.write("statements", merge_table.read())
    return period_statements


def calendar_day_projection(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Project bills by calendar days, which DST changes and long periods do not distort, alongside the default estimate."""
    projected = billing.project_by_calendar_days(
        statements(InputTables(spark, data_dir), zone), zone
    )
    return projected.select(
        "period_id",
        "meter_id",
        *billing.PROGRESS_COLUMNS,
        *billing.AVERAGE_COLUMNS,
        *billing.PROJECTION_COLUMNS,
        "elapsed_estimated_bill",
    )


def itemized_bill_hours(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Itemize each billing period by hour, including gaps, with a running total of charges."""
    tables = InputTables(spark, data_dir)
    return itemizing.itemize_hours(
        tables.readings, tables.valid_periods, tables.meter_rates, zone
    )


def reconcile_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tolerance: Decimal = Decimal(2),
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Reconcile the retailer's latest invoice for each period against the bill computed from the readings.

    Amounts match if they differ by at most ``tolerance`` dollars. Writes invoices with no statement to ``unmatched_invoices``.
    """
    tables = InputTables(spark, data_dir)
    reconciled = checkpoint(
        cast_decimals_to_double(
            billing.reconcile_invoices(
                statements(tables, zone), tables.invoices, tolerance
            )
        )
    )
    OutputStore(spark, output_dir).write(
        "unmatched_invoices", billing.unmatched_invoices(tables.invoices, reconciled)
    )
    return reconciled


def projection_backtest(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Backtest the daily-average projection on completed periods, reporting its error by number of elapsed days."""
    tables = InputTables(spark, data_dir)
    daily_totals = rollups.daily_totals(tables.readings, tables.meter_rates, zone)
    return billing.compute_projection_errors(tables.valid_periods, daily_totals)


def billing_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the manually entered billing periods and find overlaps and gaps between each meter's periods."""
    return periods.audit_periods(InputTables(spark, data_dir).billing_periods)


def unbilled_or_double_billed_days(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Find the metered days that fall in no billing period, or in more than one."""
    tables = InputTables(spark, data_dir)
    return periods.find_misbilled_days(
        series.aggregate_daily_usage(tables.readings, zone), tables.valid_periods
    )


def statements(
    tables: InputTables, zone: str, day_count: str = billing.ELAPSED
) -> DataFrame:
    """Build a statement for each valid period of a priced meter, including all intermediate columns."""
    usage = billing.aggregate_period_usage(tables.readings, tables.valid_periods, zone)
    return billing.build_billing_statements(usage, tables.meter_rates, zone, day_count)
