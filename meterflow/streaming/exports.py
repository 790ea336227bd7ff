"""Incremental ingestion of export files, and updates to the current bills based on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, lit, map_from_arrays

from meterflow.concurrency import run_concurrently
from meterflow.functions import clock
from meterflow.functions.amounts import cast_decimals_to_double
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import billing, periods, series, spine
from meterflow.operators.exports import FILE_KEYS
from meterflow.plans import downloads
from meterflow.sources.export_archive import ExportArchive
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import READING_COLUMNS, SCHEMAS, InputTables
from meterflow.storage import checkpoint, checkpoint_table
from meterflow.streaming.runner import FILES_PER_BATCH, run_available_batches

_MEASURE_COLUMNS = ("usage_kwh", "usage_charge", "daily_charge", "total_charge")


def ingest_new_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the readings of newly landed export files to the table ``readings.parquet``, exactly once.

    What cannot be read goes to ``rejected_rows`` and ``rejected_files``. A file is always in one batch, so its line
    order can resolve clock changes. Returns what the tables hold of every file taken in so far.
    """
    archive = _ingest_exports(
        InputTables(spark, data_dir, exports_dir),
        OutputStore(spark, output_dir),
        zone,
        files_per_batch,
    )
    return cast_decimals_to_double(archive.load_report())


def archive_export_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new exports and return one row per non-null archived text field, with its original column header.

    Also writes ``duplicated_hours`` using only the archive: every reading of a duplicated hour with its raw usage text.
    """
    outputs = OutputStore(spark, output_dir)
    archive = _ingest_exports(
        InputTables(spark, data_dir, exports_dir), outputs, zone, files_per_batch
    )
    readings = archive.read()
    duplicates = spine.find_duplicate_readings(
        readings, checkpoint(spine.spine_faults(readings))
    )
    outputs.write(
        "duplicated_hours", duplicates.select(*FILE_KEYS, "line_no", "ts", "usage_text")
    )
    fields_by_header = map_from_arrays(
        lit(list(archive.text_columns)), array(*archive.text_columns.values())
    )
    exploded_fields = readings.select(
        *FILE_KEYS,
        "line_no",
        explode(fields_by_header).alias("column_name", "field_text"),
        "ts",
    )
    return exploded_fields.filter(isnotnull("field_text"))


def update_current_bills(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    as_of: date | None = downloads.AS_OF,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run the scheduled job: ingest new exports, recompute the current bills and plan the next downloads.

    The reading history is the union of ``archived_readings`` (an incremental copy of the archive) and the exports
    ingested so far; duplicates are summed. Each bill includes counts of missing hours, duplicate rows and days pending
    download. Overwrites ``current_statements`` and the ``downloads_due`` work list.
    """
    tables = InputTables(spark, data_dir, exports_dir)
    outputs = OutputStore(spark, output_dir)
    as_of = as_of or clock.get_local_today(zone)
    export_readings = _ingest_exports(tables, outputs, zone, files_per_batch).read()

    def append_archived_readings(readings: DataFrame, batch_id: int) -> None:
        outputs.append_batch("archived_readings", readings, batch_id)

    run_available_batches(
        tables.stream("readings", files_per_batch).filter(series.is_valid()),
        outputs,
        "archive",
        append_archived_readings,
    )
    current_periods = tables.valid_periods.filter(
        lit(as_of).between(col("first_date"), col("last_date"))
    )
    history = outputs.read("archived_readings", SCHEMAS["readings"]).unionByName(
        export_readings.select(*READING_COLUMNS)
    )
    billable_readings = checkpoint_table(
        billing.prune_readings_to_periods(history, current_periods, zone)
    )
    usage, faults, pending_downloads = run_concurrently(
        spark,
        lambda: billing.aggregate_period_usage(
            billable_readings, current_periods, zone
        ),
        lambda: checkpoint(spine.spine_faults(billable_readings)),
        lambda: downloads.plan_downloads(
            spark,
            data_dir,
            exports_dir=exports_dir,
            output_dir=outputs.folder,
            as_of=as_of,
        ),
    )
    statements = billing.build_billing_statements(usage, tables.meter_rates, zone)
    report = billing.add_data_quality_counts(
        statements,
        periods.add_billing_bounds(current_periods, zone),
        faults,
        pending_downloads,
        zone,
    ).select(
        "period_id",
        "meter_id",
        "plan_id",
        *billing.PROGRESS_COLUMNS,
        *_MEASURE_COLUMNS,
        *billing.AVERAGE_COLUMNS,
        *billing.PROJECTION_COLUMNS,
        *billing.DATA_QUALITY_COLUMNS,
    )
    return outputs.publish("current_statements", cast_decimals_to_double(report))


def _ingest_exports(
    tables: InputTables, outputs: OutputStore, zone: str, files_per_batch: int
) -> ExportArchive:
    archive = ExportArchive(outputs, zone)
    run_available_batches(
        tables.export_stream(outputs, files_per_batch),
        outputs,
        "ingest",
        archive.append,
    )
    return archive
