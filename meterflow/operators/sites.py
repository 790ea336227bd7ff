"""Group meters into sites, the connected components of the meter replacement graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, least

from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint


def assign_site_labels(meters: DataFrame) -> DataFrame:
    """Assign each meter a component ``label`` that two meters share if and only if they belong to the same site.

    Each meter has at most one outgoing edge, so all paths in a site lead to a single root or a single cycle.
    The label is the root's id, or the minimum id in the cycle. Pointer jumping doubles the distance covered in each
    iteration, so a chain of n meters takes about log2(n) iterations.
    """
    edges = meters.filter(col("replaces_meter_id") != col("meter_id")).select(
        "meter_id",
        col("replaces_meter_id").alias("ahead"),
        col("meter_id").alias("lowest"),
    )
    pointers = checkpoint(
        join_lookup(
            edges, meters.select(col("meter_id").alias("ahead")), ["ahead"], "left_semi"
        )
    )
    prev_target_count = None
    while True:
        pointers = checkpoint(_pointer_jump(pointers))
        target_count, lowered_count = pointers.agg(
            count_distinct("ahead"), count_if("lowered")
        ).first()
        # The set of pointer targets stops shrinking only when it contains just roots and cycle members.
        if target_count == prev_target_count and not lowered_count:
            break
        prev_target_count = target_count
    return (
        meters.select("meter_id")
        .join(pointers, "meter_id", "left")
        .select("meter_id", coalesce("label", "meter_id").alias("label"))
    )


def _pointer_jump(pointers: DataFrame) -> DataFrame:
    """Advance each meter's ``ahead`` pointer to its target's target; ``lowest`` tracks the minimum id on the path."""
    next_hops = pointers.select(
        col("meter_id").alias("ahead"),
        col("ahead").alias("beyond"),
        col("lowest").alias("lowest_ahead"),
    )
    label = coalesce("lowest_ahead", "ahead")
    return join_lookup(pointers, next_hops, ["ahead"], "left").select(
        "meter_id",
        coalesce("beyond", "ahead").alias("ahead"),
        least("lowest", label).alias("lowest"),
        (label < col("lowest")).alias("lowered"),
        label.alias("label"),
    )


def aggregate_site_usage(meters: DataFrame, meter_usage: DataFrame) -> DataFrame:
    """Return each registered meter with its site's id (the minimum meter id in the site), meter count and usage."""
    labeled_meters = checkpoint(assign_site_labels(meters))
    sites = (
        labeled_meters.join(meter_usage, "meter_id", "left")
        .groupBy("label")
        .agg(
            F.min("meter_id").alias("site_id"),
            count("*").alias("site_meters"),
            (F.sum("usage_wh") / 1000).alias("site_usage_kwh"),
            F.min("first_ts").alias("site_first_ts"),
            F.max("last_ts").alias("site_last_ts"),
        )
    )
    return join_lookup(labeled_meters, checkpoint(sites), ["label"]).drop("label")
