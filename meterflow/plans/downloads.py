"""Jobs that plan which exports to download. Fetching them from the retailer's portal is left to an external client."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.clock import DEFAULT_TIMEZONE, get_local_today
from meterflow.operators import downloads
from meterflow.operators.downloads import LOOKBACK_DAYS
from meterflow.operators.exports import FILE_KEYS
from meterflow.sources.outputs import OutputStore
from meterflow.sources.tables import InputTables

# Default planning date and backfill cutoff. An ``as_of`` of None, which is the CLI default, means the current
# date in the meters' time zone.
AS_OF = date(2026, 7, 22)
BACKFILL_STOP_DAY = date(2023, 3, 5)

_DOWNLOAD_ORDER = ("meter_id", "visit_order")


def export_manifest(
    spark: SparkSession, data_dir: str, *, exports_dir: str | None = None
) -> DataFrame:
    """List the date each export file covers, parsed from the file name alone."""
    return downloads.build_export_manifest(
        InputTables(spark, data_dir, exports_dir).export_listing.select(*FILE_KEYS)
    )


def high_water_marks(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    as_of: date | None = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report each meter's export freshness and the date at which its next download run would stop."""
    tables = InputTables(spark, data_dir, exports_dir)
    as_of = as_of or get_local_today(zone)
    manifest = downloads.build_export_manifest(tables.export_listing)
    return downloads.compute_high_water_marks(
        tables.meters, manifest, as_of, lookback_days
    )


def plan_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    as_of: date | None = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    stop_day: date | None = None,
) -> DataFrame:
    """List each meter's pending download dates, newest first, and overwrite the ``downloads_due`` work list.

    A run stops at each meter's high-water mark, unless ``stop_day`` sets a single cutoff for all meters.
    """
    tables = InputTables(spark, data_dir, exports_dir)
    as_of = as_of or get_local_today(zone)
    manifest = downloads.build_export_manifest(tables.export_listing)
    if stop_day is None:
        watermarks = downloads.compute_high_water_marks(
            tables.meters, manifest, as_of, lookback_days
        )
    else:
        watermarks = downloads.build_fixed_marks(tables.meters, stop_day)
    pending_exports = downloads.find_pending_exports(
        downloads.list_backfill_days(tables.portal_days, watermarks, as_of), manifest
    )
    work_list = pending_exports.select(
        "meter_id", "usage_day", "stop_day", "visit_order"
    ).sortWithinPartitions(*_DOWNLOAD_ORDER)
    return OutputStore(spark, output_dir).publish("downloads_due", work_list)


def backfill_missing_days(
    spark: SparkSession,
    data_dir: str,
    *,
    exports_dir: str | None = None,
    output_dir: str | None = None,
    zone: str = DEFAULT_TIMEZONE,
    as_of: date | None = AS_OF,
    stop_day: date = BACKFILL_STOP_DAY,
) -> DataFrame:
    """List the historical gaps that incremental runs never revisit, and overwrite the ``backfill_due`` work list.

    Files that no longer exist count as downloaded if their readings are in the archive.
    """
    tables = InputTables(spark, data_dir, exports_dir)
    as_of = as_of or get_local_today(zone)
    known_files = tables.export_listing.select(*FILE_KEYS).unionByName(
        tables.readings.select(*FILE_KEYS).distinct()
    )
    candidate_days = downloads.list_backfill_days(
        tables.portal_days, downloads.build_fixed_marks(tables.meters, stop_day), as_of
    )
    pending_exports = downloads.find_pending_exports(
        candidate_days, downloads.build_export_manifest(known_files)
    )
    work_list = pending_exports.select(
        "meter_id", "usage_day", "visit_order", "offered_at"
    ).sortWithinPartitions(*_DOWNLOAD_ORDER)
    return OutputStore(spark, output_dir).publish("backfill_due", work_list)
