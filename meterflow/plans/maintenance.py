"""Table maintenance jobs. Rerunning with the same ``output_dir`` resumes from the stored state."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from meterflow import settings
from meterflow.functions import clock
from meterflow.functions.amounts import cast_decimals_to_double
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import exports, plan_history, revisions, series
from meterflow.operators.joins import join_lookup
from meterflow.plans.ingest import load_exports
from meterflow.sources.daily_totals import DailyTotals
from meterflow.sources.merge_table import (
    CommitManifest,
    MergeTable,
    partition_by_local_date,
)
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import READING_COLUMNS, SCHEMAS, InputTables
from meterflow.storage import checkpoint, checkpoint_table

# The initial load of the daily totals table covers readings that landed before this timestamp.
INITIAL_LOAD_CUTOFF = datetime(2026, 6, 1, tzinfo=UTC)

_SPAN_SCHEMA = (
    "meter_id bigint, valid_from date, valid_to date, plan_id string, change_id bigint"
)


def compact_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Deduplicate the archive by meter and timestamp, keeping the most recently delivered reading.

    Writes the deduplicated readings to ``compact_readings``, partitioned by local date, and all discarded rows to
    ``displaced_readings``.
    """
    readings = InputTables(spark, data_dir).readings
    outputs = OutputStore(spark, output_dir)
    latest_readings = revisions.deduplicate_readings(readings).drop("delivered_wh")
    dated_readings = latest_readings.withColumn(
        "local_date", clock.local_date("ts", zone)
    )
    # This sort order compresses well and lets downstream jobs aggregate each meter-day map-side.
    sort_keys = ("local_date", "meter_id", "ts")
    partitioned = dated_readings.repartitionByRange(
        settings.estimate_sort_tasks(spark, readings.count()), *sort_keys
    )
    outputs.write(
        "compact_readings", partitioned.sortWithinPartitions(*sort_keys), "local_date"
    )
    compacted = outputs.read("compact_readings", dated_readings.schema)
    outputs.write(
        "displaced_readings", revisions.displaced_readings(readings, compacted)
    )
    return cast_decimals_to_double(
        compacted.select(
            "meter_id", "ts", "usage_kwh", "landed_at", "copies", "conflicting"
        )
    )


def revised_readings_table(
    outputs: OutputStore, zone: str = DEFAULT_TIMEZONE
) -> MergeTable:
    """Return the target table of ``upsert_revised_readings``."""
    return MergeTable(
        outputs,
        "revised_readings",
        SCHEMAS["readings"],
        revisions.READING_KEYS,
        partition_by_local_date("ts", zone),
    )


def upsert_revised_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Upsert the exports into a copy of the archive, so re-downloaded readings replace existing ones.

    The ``revised_readings`` table is initialized from the archive's valid readings. Returns the upsert action for
    each deduplicated incoming reading.
    """
    tables = InputTables(spark, data_dir, exports_dir)
    outputs = OutputStore(spark, output_dir)
    incoming = exports.get_accepted_rows(
        load_exports(tables.export_files, outputs, zone)
    )
    latest_readings = checkpoint_table(
        revisions.deduplicate_readings(incoming).select(*READING_COLUMNS)
    )
    target = revised_readings_table(outputs, zone)
    if target.is_new:
        archive = tables.readings.filter(series.is_valid())
        _upsert_by_day(target, archive, *_count_rows_and_days(archive, zone))
    row_count, day_count = _count_rows_and_days(latest_readings, zone)
    with settings.target_parallelism(
        spark, settings.estimate_sort_tasks(spark, row_count)
    ):
        upsert_actions = checkpoint_table(
            cast_decimals_to_double(
                revisions.classify_upsert_actions(
                    latest_readings, target.read(near=latest_readings)
                )
            )
        )
    _upsert_by_day(target, latest_readings, row_count, day_count)
    return upsert_actions


def _count_rows_and_days(readings: DataFrame, zone: str) -> tuple[int, int]:
    return readings.agg(
        count("*"), count_distinct(clock.local_date("ts", zone))
    ).first()


def _upsert_by_day(
    target: MergeTable, readings: DataFrame, rows: int, days: int
) -> None:
    """Upsert readings, sizing each task to have either few enough date partitions to skip sorting or few rows to sort."""
    spark = readings.sparkSession
    num_tasks = settings.estimate_write_tasks(spark, rows, days)
    with settings.target_parallelism(
        spark, num_tasks
    ), settings.concurrent_partition_writers(spark):
        target.upsert(readings, tasks=num_tasks)


def refresh_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_load_before: datetime = INITIAL_LOAD_CUTOFF,
    landed_before: datetime | None = None,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Refresh ``daily_totals`` with new and late-arriving readings and rate card changes; return the restated days.

    A new table is first loaded with the readings that landed before ``first_load_before``.
    """
    tables = InputTables(spark, data_dir)
    daily_totals = DailyTotals(OutputStore(spark, output_dir), zone)
    meter_rates = checkpoint(tables.meter_rates)
    if daily_totals.totals.is_new:
        daily_totals.refresh(tables.readings, meter_rates, first_load_before)
    return cast_decimals_to_double(
        daily_totals.refresh(tables.readings, meter_rates, landed_before)
    )


class PlanHistory:
    """Persisted plan history for each meter (SCD Type 2).

    The ``plan_decisions`` table stores the latest change per meter and effective day. It includes withdrawals and
    switches to the same plan, since a backdated change can make them relevant. ``plan_history`` is derived from it.
    """

    def __init__(self, outputs: OutputStore):
        self._ledger = CommitManifest(outputs, "plan_history")
        self.decisions = MergeTable(
            outputs,
            "plan_decisions",
            SCHEMAS["plan_changes"],
            ["meter_id"],
            ledger=self._ledger,
        )
        self.spans = MergeTable(
            outputs, "plan_history", _SPAN_SCHEMA, ["meter_id"], ledger=self._ledger
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes and rebuild the plan spans of the affected meters. Replaying a batch is idempotent."""
        affected_meters = changes.select("meter_id").distinct()
        existing_changes = join_lookup(
            self.decisions.read(), affected_meters, ["meter_id"], "left_semi"
        )
        latest_changes = checkpoint(
            plan_history.get_latest_changes(existing_changes.unionByName(changes))
        )
        self.decisions.upsert(latest_changes)
        self.spans.replace(
            affected_meters, plan_history.build_plan_spans(latest_changes)
        )
        self._ledger.commit()


def merge_plan_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed of plan switches, corrections and withdrawals into the ``plan_history`` table."""
    history = PlanHistory(OutputStore(spark, output_dir))
    history.merge(InputTables(spark, data_dir).plan_changes)
    return history.spans.read()
