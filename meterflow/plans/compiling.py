"""End-to-end jobs that turn raw exports into CSV reports, a data quality audit and bill estimates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.concurrency import run_concurrently
from meterflow.functions.amounts import cast_decimals_to_double
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import billing, exports, pricing, rollups, spine, tariffs
from meterflow.operators.exports import EXTRA_COLUMNS
from meterflow.plans.ingest import load_exports
from meterflow.sources import csv_reports
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import InputTables
from meterflow.storage import checkpoint, checkpoint_table

# Default billing period for bill estimates.
CURRENT_FIRST_DAY = date(2026, 6, 30)
CURRENT_LAST_DAY = date(2026, 7, 29)


class ExportCompilation:
    """A single pipeline run that parses the exports once and builds the reports from the resulting readings."""

    def __init__(
        self,
        tables: InputTables,
        outputs: OutputStore,
        zone: str,
        strict: bool,
        extra_columns: Sequence[str] = EXTRA_COLUMNS,
    ):
        self.tables = tables
        self.outputs = outputs
        self.zone = zone
        self.extra_columns = (*extra_columns, "other_fields")
        normalized, self.meter_rates = run_concurrently(
            outputs.spark,
            lambda: load_exports(
                tables.export_files, outputs, zone, strict, extra_columns
            ),
            lambda: checkpoint(tables.meter_rates),
        )
        self.readings = exports.get_accepted_rows(normalized)

    def faults(self) -> DataFrame:
        """Return the gaps and duplicates, checkpointed for reuse by the hourly report and the audit."""
        return checkpoint(spine.spine_faults(self.readings))

    def cells(self) -> DataFrame:
        """Return usage by day and band, checkpointed for reuse by the totals and the bills."""
        return checkpoint(billing.build_billing_cells(self.readings, self.zone))

    def priced(self) -> DataFrame:
        """Return the readings of all priced meters with their charges."""
        return pricing.price_readings(self.readings, self.meter_rates, self.zone)

    def daily(self) -> DataFrame:
        """Compute daily totals from the readings, for runs that do not otherwise need the billing cells."""
        return rollups.daily_totals(self.readings, self.meter_rates, self.zone)

    def write_hourly(self, priced_readings: DataFrame, faults: DataFrame) -> DataFrame:
        """Write and return the ``hourly`` report."""
        hourly = spine.align_to_spine(
            priced_readings, faults, self.meter_rates, self.zone
        )
        return csv_reports.write_hourly_csv(
            hourly, self.outputs, self.extra_columns, self.zone
        )

    def write_totals(self, cells: DataFrame) -> None:
        """Write the ``daily`` and ``monthly`` reports."""
        daily_totals = checkpoint(rollups.price_days(cells, self.meter_rates))
        run_concurrently(
            self.outputs.spark,
            lambda: csv_reports.write_daily_csv(daily_totals, self.outputs),
            lambda: csv_reports.write_monthly_csv(
                rollups.compute_monthly_totals(daily_totals), self.outputs
            ),
        )

    def write_series_issues(self, faults: DataFrame) -> None:
        """Write the audit of missing and duplicate hours. Large outputs are compressed, as for the hourly report."""
        issues = spine.series_issues(self.readings, faults, self.zone)
        codec = csv_reports.codec_for(self.outputs.spark, spine.count_issues(faults))
        self.outputs.publish_csv("audit/series_issues", issues, compression=codec)

    def write_unpriced(self, cells: DataFrame) -> None:
        """Write the audits of rejected rate cards and of meters that have readings but cannot be priced."""
        rate_cards = self.tables.tariffs
        reading_counts = cells.groupBy("meter_id").agg(
            F.sum("reading_count").alias("reading_count")
        )
        self.outputs.publish_csv(
            "audit/rejected_cards", tariffs.rejected_cards(rate_cards)
        )
        self.outputs.publish_csv(
            "audit/unpriced_meters",
            tariffs.find_unpriced_meters(
                reading_counts, self.tables.meters, rate_cards
            ),
        )

    def write_statements(
        self, cells: DataFrame, first_day: date, last_day: date, day_count: str
    ) -> DataFrame:
        """Write and return the ``bill_estimates`` report."""
        usage = billing.aggregate_usage_between(cells, first_day, last_day, self.zone)
        statements = billing.build_billing_statements(
            usage, self.meter_rates, self.zone, day_count
        )
        return self.outputs.publish_csv(
            "bill_estimates",
            cast_decimals_to_double(statements.select(*billing.STATEMENT_COLUMNS)),
        )


def compile_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    first_day: date = CURRENT_FIRST_DAY,
    last_day: date = CURRENT_LAST_DAY,
    day_count: str = billing.ELAPSED,
    strict: bool = False,
    extra_columns: Sequence[str] = EXTRA_COLUMNS,
) -> DataFrame:
    """Build hourly, daily and monthly reports, an audit and a bill estimate from each meter's exports.

    Returns each priced meter's statement for ``first_day`` to ``last_day`` inclusive. All outputs are fully
    overwritten, so an interrupted run can be recovered by rerunning; ``status.json`` records whether the last run completed.
    """
    outputs = OutputStore(spark, output_dir)
    outputs.write_json("status.json", {"complete": False})
    run = ExportCompilation(
        InputTables(spark, data_dir, exports_dir), outputs, zone, strict, extra_columns
    )
    cells, priced_readings, faults = run_concurrently(
        spark, run.cells, run.priced, run.faults
    )
    statements, *_ = run_concurrently(
        spark,
        lambda: run.write_statements(cells, first_day, last_day, day_count),
        lambda: run.write_hourly(priced_readings, faults),
        lambda: run.write_totals(cells),
        lambda: run.write_series_issues(faults),
        lambda: run.write_unpriced(cells),
    )
    outputs.write_json("status.json", {"complete": True})
    return statements


def compile_hourly_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    strict: bool = False,
    extra_columns: Sequence[str] = EXTRA_COLUMNS,
) -> DataFrame:
    """Write the priced hourly series of the exports to ``hourly``, including gaps and duplicates."""
    run = ExportCompilation(
        InputTables(spark, data_dir, exports_dir),
        OutputStore(spark, output_dir),
        zone,
        strict,
        extra_columns,
    )
    hourly = run.write_hourly(*run_concurrently(spark, run.priced, run.faults))
    return cast_decimals_to_double(hourly.select(*csv_reports.HOURLY_COLUMNS))


def compile_daily_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    strict: bool = False,
) -> DataFrame:
    """Write the exports' usage and cost per meter and day to ``daily``."""
    run = ExportCompilation(
        InputTables(spark, data_dir, exports_dir),
        OutputStore(spark, output_dir),
        zone,
        strict,
    )
    return csv_reports.write_daily_csv(run.daily(), run.outputs)


def compile_monthly_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    strict: bool = False,
) -> DataFrame:
    """Write the exports' metric-by-month report to ``monthly`` and return it in long format, one row per cell."""
    run = ExportCompilation(
        InputTables(spark, data_dir, exports_dir),
        OutputStore(spark, output_dir),
        zone,
        strict,
    )
    monthly_totals = checkpoint(rollups.compute_monthly_totals(run.daily()))
    csv_reports.write_monthly_csv(monthly_totals, run.outputs)
    return rollups.build_monthly_report_cells(monthly_totals)


def audit_export_series(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """List the hours missing from each meter's exports and all readings for duplicated hours."""
    raw_rows = exports.scan_rows(
        InputTables(spark, data_dir, exports_dir).export_files, extra_columns=()
    )
    normalized = checkpoint_table(
        exports.normalize(raw_rows, zone).drop("landed_at", "date_text", "other_fields")
    )
    readings = exports.get_accepted_rows(normalized)
    return spine.series_issues(readings, checkpoint(spine.spine_faults(readings)), zone)
