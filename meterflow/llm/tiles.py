"""Partitioning of the remaining pairwise comparisons in large candidate groups into tasks of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from meterflow.llm.components import with_components
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint_table

TILE_KEYS = ["group", "first_block", "second_block"]


def open_tiles(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Assign nodes to tiles (block pairs) that cover, exactly once, each pair in a group not yet known to be connected.

    ``members`` has ``group``, ``node`` and ``weight`` columns. Each group is hash-partitioned into blocks of about
    ``block_weight``, with its largest component by weight (the core) in separate blocks. Core blocks are never paired
    with each other, so the cost for a group of near-duplicates is its size times its few non-core nodes, and a group
    with a single component produces no tiles.

    Returns the ``TILE_KEYS`` columns with each ``node``, its ``component`` and its assigned ``block``.
    """
    members = with_components(members, components)
    groups = checkpoint_table(
        members.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            max_by("component", "weight").alias("core"),
            ceil(F.max("weight") / block_weight).alias("core_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
                "outer_blocks"
            ),
        )
        .filter(col("outer_blocks") > 0)
    )
    in_core = col("component") == col("core")
    outer_blocks = col("outer_blocks")
    node_hash = xxhash64("node")
    block = when(in_core, outer_blocks + pmod(node_hash, "core_blocks")).otherwise(
        pmod(node_hash, outer_blocks)
    )
    num_tiles = when(in_core, outer_blocks).otherwise(outer_blocks + col("core_blocks"))
    return (
        join_lookup(members, groups, ["group"])
        .select(
            "*",
            block.alias("block"),
            explode(sequence(lit(0), num_tiles - 1)).alias("partner"),
        )
        .withColumns(
            {
                "first_block": least("block", "partner"),
                "second_block": greatest("block", "partner"),
            }
        )
        .select(*TILE_KEYS, "block", "node", "component")
    )
