"""Ingestion jobs for export files and rate cards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterflow.concurrency import run_concurrently
from meterflow.functions import clock
from meterflow.functions.amounts import cast_decimals_to_double
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import exports, tariffs
from meterflow.operators.exports import EXTRA_COLUMNS, FILE_KEYS
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import READING_COLUMNS, InputTables
from meterflow.storage import checkpoint_partitioned, checkpoint_table


class InvalidExportError(ValueError):
    """Raised when a strict load encounters a file or row that cannot be parsed."""


def load_exports(
    files: DataFrame,
    outputs: OutputStore,
    zone: str = DEFAULT_TIMEZONE,
    strict: bool = False,
    extra_columns: Sequence[str] = EXTRA_COLUMNS,
) -> DataFrame:
    """Parse export files once and return all their rows, normalized and checkpointed.

    Rejected files and rows are written to ``quarantine/files`` and ``quarantine/rows`` with their raw text and
    reject reason. A ``strict`` load raises ``InvalidExportError`` instead, before any output is written.

    The checkpoint is partitioned by ``reject_reason``, so the quarantine writes do not scan accepted rows.
    """
    scanned = checkpoint_partitioned(
        exports.normalize(exports.scan_files(files, extra_columns), zone),
        "reject_reason",
    )
    normalized = exports.extract_records(scanned)
    # File-level rows have no date, so they are always among the rejected rows.
    rejected_files = exports.get_rejected_files(exports.get_rejected_rows(scanned))
    rejected_rows = exports.get_rejected_rows(normalized)
    if strict:
        for rejected_df in (rejected_files.drop("csv_text"), rejected_rows):
            example = rejected_df.drop("landed_at").first()
            if example is not None:
                raise InvalidExportError(f"cannot read {example.asDict()}")
    run_concurrently(
        outputs.spark,
        lambda: outputs.write("quarantine/files", rejected_files),
        lambda: outputs.write("quarantine/rows", rejected_rows),
    )
    return normalized


def scan_export_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    extra_columns: Sequence[str] = EXTRA_COLUMNS,
) -> DataFrame:
    """Read exports with varying schemas into one raw table by column name, preserving file and line order.

    Files that are unreadable, empty, or missing a ``date`` or ``usage`` column are listed in ``refused_files``.
    """
    scanned = checkpoint_table(
        exports.scan_files(
            InputTables(spark, data_dir, exports_dir).export_files, extra_columns
        )
    )
    OutputStore(spark, output_dir).write(
        "refused_files", exports.get_rejected_files(scanned).drop("csv_text")
    )
    return exports.extract_records(scanned).drop("landed_at", "other_fields")


def normalize_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    strict: bool = False,
) -> DataFrame:
    """Parse export rows into typed columns, resolve DST transitions, and tag invalid rows with a reject reason.

    Writes the accepted rows to ``loaded_readings``, partitioned by local date, and the rest to ``quarantine``.
    """
    outputs = OutputStore(spark, output_dir)
    normalized = load_exports(
        InputTables(spark, data_dir, exports_dir).export_files, outputs, zone, strict
    )
    readings = exports.get_accepted_rows(normalized).select(
        *READING_COLUMNS, clock.local_date("ts", zone).alias("local_date")
    )
    outputs.write(
        "loaded_readings", readings.hint("rebalance", "local_date"), "local_date"
    )
    return cast_decimals_to_double(
        normalized.select(
            *FILE_KEYS, "line_no", "local_ts", "ts", "usage_kwh", "reject_reason"
        )
    )


def export_file_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Detect silent download failures: files with no readings, duplicate files, and data for the wrong day."""
    return exports.audit_files(
        InputTables(spark, data_dir, exports_dir).export_files, zone
    )


def load_tariff_catalog(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the manually entered rate cards and return each plan's status and tax-inclusive rates in dollars.

    Writes accepted rates to ``rates`` and rejected rate cards to ``rejected_cards``.
    """
    rate_cards = InputTables(spark, data_dir).tariffs
    outputs = OutputStore(spark, output_dir)
    outputs.write("rates", tariffs.get_usable_rates(rate_cards))
    outputs.write("rejected_cards", tariffs.rejected_cards(rate_cards))
    return cast_decimals_to_double(tariffs.build_tariff_catalog(rate_cards))
