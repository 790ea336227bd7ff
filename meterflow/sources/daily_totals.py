"""Daily totals, updated incrementally from the archive and rate cards without rescanning old readings."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    struct,
    to_json,
    unix_micros,
)

from meterflow.concurrency import run_concurrently
from meterflow.functions import clock
from meterflow.functions.amounts import KWH_TYPE, MONEY_TYPE
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import revisions, rollups, spine
from meterflow.operators.joins import join_lookup
from meterflow.operators.pricing import MEASURE_COLUMNS
from meterflow.operators.tariffs import RATE_CARD_COLUMNS
from meterflow.sources.merge_table import CommitManifest, MergeTable, partition_by_month
from meterflow.sources.outputs import OutputStore
from meterflow.storage import checkpoint

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_NEVER, _ALWAYS = -(2**63), 2**63 - 1

_DAY_KEYS = ["meter_id", "local_date"]
_DAILY_SCHEMA = "meter_id bigint, plan_id string, local_date date, " + ", ".join(
    f"{name} {KWH_TYPE if name.endswith('_kwh') else MONEY_TYPE}"
    for name in MEASURE_COLUMNS
)
_FILE_KEYS = ["file_path", "file_size", "file_modification_time"]
_FILE_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp, taken_before bigint"
_METER_SCHEMA = "meter_id bigint, start_ts timestamp, card string"


class DailyTotals:
    """The ``totals`` table and the state needed to recompute only the days that may have changed.

    * ``taken_files`` tracks processed archive files, so a row is counted regardless of when it landed.
    * ``usage_cells`` holds their pre-aggregated readings, from which days are repriced.
    * ``meter_terms`` stores each meter's spine start and the rate card it was priced with.

    All four tables are committed atomically, so the next run simply retries an interrupted one.
    """

    def __init__(self, outputs: OutputStore, zone: str = DEFAULT_TIMEZONE):
        self._zone = zone
        self._ledger = CommitManifest(outputs, "daily_totals")
        make_table = partial(MergeTable, outputs, ledger=self._ledger)
        self.totals = make_table(
            "daily_totals", _DAILY_SCHEMA, _DAY_KEYS, partition_by_month("local_date")
        )
        self._cells = make_table(
            "usage_cells",
            rollups.CELL_SCHEMA,
            rollups.CELL_KEYS,
            partition_by_month("local_date"),
        )
        self._files = make_table("taken_files", _FILE_SCHEMA, ["file_path"])
        self._meters = make_table("meter_terms", _METER_SCHEMA, ["meter_id"])

    def refresh(
        self,
        readings: DataFrame,
        meter_rates: DataFrame,
        landed_before: datetime | None = None,
    ) -> DataFrame:
        """Process new rows in ``readings``, which must be file-backed, and return the restated days.

        If ``landed_before`` is set, rows that landed at or after it are deferred to the next refresh. A previously
        processed file that has been modified or deleted triggers a full refresh.
        """
        spark = readings.sparkSession
        self._ledger.roll_back()
        files = checkpoint(
            readings.select(*map(_file_metadata_column, _FILE_KEYS)).distinct()
        )
        full_refresh = (
            not self._files.is_new
            and not self._files.read().join(files, _FILE_KEYS, "left_anti").isEmpty()
        )
        for table in (self._files, self._cells, self._meters) if full_refresh else ():
            table.clear()

        cutoff_micros = (
            _ALWAYS
            if landed_before is None
            else (landed_before - _EPOCH) // timedelta(microseconds=1)
        )
        pending_files = files.join(self._files.read(), _FILE_KEYS, "left")
        pending_files = checkpoint(
            pending_files.withColumn(
                "taken_before", coalesce("taken_before", lit(_NEVER))
            )
        )
        pending_files = pending_files.filter(col("taken_before") < cutoff_micros)
        new_cells = checkpoint(
            rollups.aggregate_usage_cells(
                _filter_unprocessed_rows(readings, pending_files, cutoff_micros),
                self._zone,
                whole_histories=False,
            )
        )
        changed_meters = checkpoint(self._changed_meters(new_cells, meter_rates))
        affected_cells = checkpoint(self._affected_cells(new_cells, changed_meters))

        days = affected_cells.select(*_DAY_KEYS)
        old_totals, new_totals = run_concurrently(
            spark,
            lambda: checkpoint(
                self.totals.read()
                if full_refresh
                else join_lookup(
                    self.totals.read(near=days), days, _DAY_KEYS, "left_semi"
                )
            ),
            lambda: checkpoint(rollups.price_days(affected_cells, meter_rates)),
        )
        run_concurrently(
            spark,
            lambda: self.totals.replace(
                old_totals.join(new_totals, _DAY_KEYS, "left_anti"), new_totals
            ),
            lambda: self._cells.accumulate(new_cells, rollups.cell_merge_aggregates()),
            lambda: self._files.upsert(
                pending_files.withColumn("taken_before", lit(cutoff_micros))
            ),
            lambda: self._meters.upsert(changed_meters.filter("has_new_terms")),
        )
        self._ledger.commit()
        return revisions.find_restated_days(old_totals, new_totals)

    def _changed_meters(
        self, new_cells: DataFrame, meter_rates: DataFrame
    ) -> DataFrame:
        """Return meters with new readings or a new rate card. ``restate_all`` flags a changed rate card or spine."""
        stored_terms = self._meters.read().toDF("meter_id", "old_start", "old_card")
        earliest_new_readings = new_cells.groupBy("meter_id").agg(
            F.min("first_ts").alias("first_arrived")
        )
        rate_cards = meter_rates.select(
            "meter_id", to_json(struct("plan_id", *RATE_CARD_COLUMNS)).alias("card")
        )
        is_same_card = col("card").eqNullSafe(col("old_card"))
        return (
            stored_terms.join(earliest_new_readings, "meter_id", "full")
            .join(rate_cards, "meter_id", "left")
            .withColumn("start_ts", least("old_start", "first_arrived"))
            .filter(isnotnull("first_arrived") | ~is_same_card)
            .select(
                "meter_id",
                "start_ts",
                "card",
                (
                    isnotnull("old_start")
                    & ~(is_same_card & spine.is_on_spine("old_start"))
                ).alias("restate_all"),
                (~(is_same_card & col("start_ts").eqNullSafe(col("old_start")))).alias(
                    "has_new_terms"
                ),
            )
        )

    def _affected_cells(
        self, new_cells: DataFrame, changed_meters: DataFrame
    ) -> DataFrame:
        """Return the cells to reprice. Scans only months with new data, unless a meter's full history is restated."""
        restated_meters = changed_meters.filter("restate_all").select("meter_id")
        stored_cells = join_lookup(
            self._cells.read(near=new_cells),
            new_cells.select(*_DAY_KEYS),
            _DAY_KEYS,
            "left_semi",
        )
        if not restated_meters.isEmpty():
            history_cells = join_lookup(
                self._cells.read(), restated_meters, ["meter_id"], "left_semi"
            )
            stored_cells = join_lookup(
                stored_cells, restated_meters, ["meter_id"], "left_anti"
            ).unionByName(history_cells)
        cells = (
            stored_cells.unionByName(new_cells)
            .groupBy(*rollups.CELL_KEYS)
            .agg(*rollups.cell_merge_aggregates())
        )
        return rollups.apply_spine(
            join_lookup(
                cells, changed_meters.select("meter_id", "start_ts"), ["meter_id"]
            )
        )


def _file_metadata_column(name: str) -> Column:
    return col(f"_metadata.{name}").alias(name, metadata={})


def _filter_unprocessed_rows(
    readings: DataFrame, pending_files: DataFrame, cutoff_micros: int
) -> DataFrame:
    """Return the unprocessed rows of the pending files. Older files are pruned without being opened."""
    min_mtime_micros = pending_files.agg(
        unix_micros(F.min("file_modification_time"))
    ).first()[0]
    recent_readings = readings.filter(
        col("_metadata.file_modification_time")
        >= clock.timestamp_literal(min_mtime_micros)
    )
    pending_rows = join_lookup(
        recent_readings.select("*", _file_metadata_column("file_path")),
        pending_files.select("file_path", "taken_before"),
        ["file_path"],
    )
    landed_micros = coalesce(unix_micros("landed_at"), lit(_NEVER))
    return pending_rows.filter(
        (landed_micros >= col("taken_before")) & (landed_micros < cutoff_micros)
    )
