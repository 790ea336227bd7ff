"""The input tables and their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from meterflow import storage
from meterflow.operators import periods, tariffs
from meterflow.sources import export_folders
from meterflow.sources.outputs import OutputStore

SCHEMAS = {
    "export_files": "meter_id bigint, source_file string, landed_at timestamp, csv_text string",
    "readings": (
        "meter_id bigint, source_file string, line_no bigint, ts timestamp, usage_kwh decimal(12,3), "
        "landed_at timestamp"
    ),
    "portal_days": "meter_id bigint, usage_day date, has_data boolean, seen_at timestamp",
    "meters": (
        "meter_id bigint, account_id bigint, plan_id string, area string, dwelling string, "
        "replaces_meter_id bigint, has_ev boolean, site_note string"
    ),
    "tariffs": (
        "plan_id string, daily_cents decimal(7,2), night_cents decimal(7,2), peak_cents decimal(7,2), "
        "off_peak_cents decimal(7,2), weekend_cents decimal(7,2), tax_multiplier decimal(3,2), "
        "discount decimal(5,4)"
    ),
    "billing_periods": "period_id bigint, meter_id bigint, first_day string, last_day string",
    "invoices": (
        "invoice_id bigint, period_id bigint, issued_at timestamp, billed_kwh decimal(12,3), "
        "billed_amount decimal(12,2), is_estimate boolean"
    ),
    "plan_changes": "change_id bigint, meter_id bigint, effective_day date, plan_id string, recorded_at timestamp",
    "area_weather": "area string, weather_day date, mean_temp_c decimal(4,1)",
    "appliance_readings": "meter_id bigint, ts timestamp, appliance string, usage_kwh decimal(12,3)",
}
READING_COLUMNS = ("meter_id", "source_file", "line_no", "ts", "usage_kwh", "landed_at")

# By default, a file stream skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class InputTables:
    """The tables in a data directory, each loaded lazily as a snapshot taken on first access.

    A table is the Parquet file or directory ``<name>.parquet``; manually maintained tables may use ``<name>.csv``.
    If ``exports_dir`` is set, export files are read from per-meter download directories instead of ``export_files``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, exports_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.exports_dir = exports_dir and str(exports_dir)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. CSV files fail on mismatched headers or malformed values."""
        reader = self.spark.read.schema(SCHEMAS[name])
        parquet_path = f"{self.data_dir}/{name}.parquet"
        csv_path = f"{self.data_dir}/{name}.csv"
        if not storage.exists(self.spark, parquet_path) and storage.exists(
            self.spark, csv_path
        ):
            return reader.csv(
                csv_path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
            )
        return _select_declared_columns(reader.parquet(parquet_path), name)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream."""
        # A plain path must be a directory, whereas a glob with one alternative can also match a single file.
        pattern = f"{self.data_dir}/{{{name}.parquet}}"
        return _select_declared_columns(
            self._stream_reader(files_per_batch).schema(SCHEMAS[name]).parquet(pattern),
            name,
        )

    def export_stream(
        self, outputs: OutputStore, files_per_batch: int, with_content: bool = True
    ) -> DataFrame:
        """Stream the export files. New files in download directories are first landed in a table in ``outputs``."""
        if not self.exports_dir:
            return self.stream("export_files", files_per_batch)
        land_files = (
            export_folders.land_new_exports
            if with_content
            else export_folders.land_new_file_names
        )
        reader = self._stream_reader(files_per_batch).schema(
            export_folders.LANDED_SCHEMA
        )
        return reader.parquet(
            land_files(outputs, self.exports_dir), recursiveFileLookup=True
        )

    def _stream_reader(self, files_per_batch: int) -> DataStreamReader:
        return self.spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch
        )

    @cached_property
    def export_files(self) -> DataFrame:
        """One row per export file, with its content. Files in download directories are read only once."""
        if self.exports_dir:
            return storage.checkpoint_table(
                export_folders.read_exports(self.export_listing, self.exports_dir)
            )
        return self.read("export_files")

    @cached_property
    def export_listing(self) -> DataFrame:
        """One row per export file, with metadata only. Download directories are listed only once."""
        if self.exports_dir:
            return storage.checkpoint_table(
                export_folders.list_exports(self.spark, self.exports_dir)
            )
        return self.read("export_files").drop("csv_text")

    @cached_property
    def readings(self) -> DataFrame:
        return self.read("readings")

    @cached_property
    def portal_days(self) -> DataFrame:
        return self.read("portal_days")

    @cached_property
    def meters(self) -> DataFrame:
        return self.read("meters")

    @cached_property
    def tariffs(self) -> DataFrame:
        return self.read("tariffs")

    @cached_property
    def billing_periods(self) -> DataFrame:
        return self.read("billing_periods")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.read("invoices")

    @cached_property
    def plan_changes(self) -> DataFrame:
        return self.read("plan_changes")

    @cached_property
    def area_weather(self) -> DataFrame:
        return self.read("area_weather")

    @cached_property
    def rates(self) -> DataFrame:
        """The usable rate cards, in dollars including tax."""
        return tariffs.get_usable_rates(self.tariffs)

    @cached_property
    def meter_rates(self) -> DataFrame:
        """Meters joined to their plan's rate card, excluding those without a usable one."""
        return tariffs.meter_rates(self.meters, self.rates)

    @cached_property
    def valid_periods(self) -> DataFrame:
        """The billing periods whose start and end dates are parseable and in order."""
        return periods.valid_periods(self.billing_periods)


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Project to the declared schema, dropping any extra columns added by partition discovery."""
    return df.to(StructType.fromDDL(SCHEMAS[name]))
