"""A readings archive that ingests export files in batches and evolves its schema to include their columns."""

import hashlib
import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, map_keys, to_date, try_element_at

from meterflow.concurrency import run_concurrently
from meterflow.functions.clock import DEFAULT_TIMEZONE
from meterflow.operators import exports
from meterflow.operators.exports import FILE_KEYS
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import READING_COLUMNS, SCHEMAS
from meterflow.storage import checkpoint_table

# Follows the input table naming convention, so other jobs can use the output directory as their data directory.
READINGS_TABLE = "readings.parquet"

_COLUMNS_FILE = "archive_columns.json"
_FILE_SCHEMA = "meter_id bigint, source_file string"


def header_to_column_name(header: str) -> str:
    """Return the archive column name for a CSV header.

    The prefix avoids collisions with the archive's built-in columns. Spark does not distinguish names by case or
    special characters, so headers with uppercase or special characters also get a hash.
    """
    if re.fullmatch(r"[a-z0-9_]{1,64}", header):
        return f"field_{header}"
    return f"field{hashlib.sha256(header.encode()).hexdigest()[:16]}_{re.sub('[^a-z0-9]+', '_', header.lower())[:40]}"


class ExportArchive:
    """The table ``readings.parquet`` of an output folder, partitioned by local date, and its quarantine.

    ``archive_columns.json`` maps each header name to its column. Earlier batches read as null in later columns.
    """

    def __init__(self, outputs: OutputStore, zone: str = DEFAULT_TIMEZONE):
        self._outputs = outputs
        self._zone = zone
        self.text_columns: dict[str, str] = outputs.read_json(_COLUMNS_FILE) or {
            "usage": "usage_text"
        }

    def append(self, files: DataFrame, batch_id: int) -> None:
        """Append a batch of complete files. Idempotent: replaying a batch overwrites its previous output."""
        scanned = checkpoint_table(
            exports.normalize(exports.scan_files(files, extra_columns=()), self._zone)
        )
        writes_by_table = {
            READINGS_TABLE: (
                self._with_columns(exports.get_accepted_rows(scanned)),
                "local_date",
            ),
            "rejected_rows": (
                exports.get_rejected_rows(exports.extract_records(scanned)),
            ),
            "rejected_files": (exports.get_rejected_files(scanned),),
            "ingested_files": (
                scanned.filter("line_no = 0").select(*FILE_KEYS, "landed_at"),
            ),
        }
        append = self._outputs.append_batch
        write_tasks = (
            partial(append, name, df, batch_id, *partition_by)
            for name, (df, *partition_by) in writes_by_table.items()
        )
        run_concurrently(self._outputs.spark, *write_tasks)

    def read(self) -> DataFrame:
        """Return all readings with their ``local_date`` and all text columns."""
        text_columns_ddl = "".join(
            f", {column} string" for column in self.text_columns.values()
        )
        return self._outputs.read(
            READINGS_TABLE, f"{SCHEMAS['readings']}, local_date date{text_columns_ddl}"
        )

    def load_report(self) -> DataFrame:
        """Summarize the archived and quarantined rows of each ingested file."""
        files = self._outputs.read("ingested_files", _FILE_SCHEMA).distinct()
        return exports.load_report(
            files, self.read(), self._outputs.read("rejected_rows", _FILE_SCHEMA)
        )

    def _with_columns(self, readings: DataFrame) -> DataFrame:
        """Add a column for each header in the batch, persisting the mapping before any rows are written."""
        headers = [
            row[0]
            for row in readings.select(explode(map_keys("other_values")))
            .distinct()
            .collect()
        ]
        self.text_columns |= {
            header: header_to_column_name(header) for header in sorted(headers)
        }
        self._outputs.write_json(_COLUMNS_FILE, self.text_columns)
        extra_columns = (
            try_element_at("other_values", lit(header)).alias(
                header_to_column_name(header)
            )
            for header in headers
        )
        archive_df = readings.select(
            *READING_COLUMNS,
            "usage_text",
            *extra_columns,
            to_date("local_ts").alias("local_date"),
        )
        return archive_df.hint("rebalance", "local_date")
