"""Track which daily exports have been downloaded from the retailer's portal and which are still pending."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_diff,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    row_number,
)

from meterflow.functions import text

LOOKBACK_DAYS = 365


def build_export_manifest(listing: DataFrame) -> DataFrame:
    """Return the listed files whose name ends with a date, parsed as ``held_day``. Other files are ignored."""
    return (
        listing.withColumn(
            "held_day", explode(text.extract_export_dates(col("source_file")))
        )
        .withColumn("held_day", text.parse_long_date(col("held_day")))
        .filter(isnotnull("held_day"))
    )


def offers(portal_days: DataFrame) -> DataFrame:
    """Return the portal checks that found an available export with a non-null ``usage_day``."""
    return portal_days.filter(col("has_data") & isnotnull("usage_day"))


def compute_high_water_marks(
    meters: DataFrame,
    manifest: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each registered meter's latest downloaded day and the ``stop_day`` for its next download run.

    A run stops at the latest downloaded day or at the start of the lookback window, whichever is later.
    """
    download_stats = manifest.groupBy("meter_id").agg(
        count_distinct("held_day").alias("days_held"),
        F.max("held_day").alias("newest_day"),
    )
    return (
        meters.select("meter_id")
        .join(download_stats, "meter_id", "left")
        .fillna(0, ["days_held"])
        .withColumns(
            {
                "stop_day": greatest(
                    "newest_day", lit(as_of - timedelta(days=lookback_days))
                ),
                "days_behind": date_diff(lit(as_of), "newest_day"),
            }
        )
    )


def build_fixed_marks(meters: DataFrame, stop_day: date) -> DataFrame:
    """Assign the same manually specified ``stop_day`` to every registered meter."""
    return meters.select("meter_id", lit(stop_day).alias("stop_day"))


def list_backfill_days(
    portal_days: DataFrame, high_water_marks: DataFrame, as_of: date
) -> DataFrame:
    """List the days a download run processes, ranked newest first by ``visit_order``.

    A run iterates backwards over the available days and ends after processing a day on or before the stop day.
    """
    newest_first = Window.partitionBy("meter_id").orderBy(desc("usage_day"))
    last_processed_day = coalesce(
        lag("usage_day").over(newest_first), lit(as_of + timedelta(days=1))
    )
    return (
        offers(portal_days)
        .filter(col("usage_day") <= lit(as_of))
        .groupBy("meter_id", "usage_day")
        .agg(F.min("seen_at").alias("offered_at"))
        .withColumns(
            {
                "came_from": last_processed_day,
                "visit_order": row_number().over(newest_first),
            }
        )
        .join(high_water_marks.select("meter_id", "stop_day"), "meter_id")
        .filter(col("came_from") > col("stop_day"))
        .drop("came_from")
    )


def find_pending_exports(backfill_days: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the backfill days that have no file in the manifest yet."""
    downloaded_days = manifest.select(
        "meter_id", col("held_day").alias("usage_day")
    ).distinct()
    return backfill_days.join(downloaded_days, ["meter_id", "usage_day"], "left_anti")
