"""Connected components by iterative graph contraction, using only the DataFrame API.

Each node is labelled with the lowest-ranked node among itself and its neighbours, nodes with the same label are
merged, and the process repeats on the contracted graph until no edges remain. Ranking nodes by a new hash at each
level shrinks even a path graph by a constant factor. Based on Łącki, Mirrokni and Włodarczyk, "Connected components
at scale via local contractions" (2018).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint_table


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list ``(a, b)`` with the smallest reachable node ID as its ``component``."""
    return _contract_graph(checkpoint_table(edges_df.select("a", "b")), 0)


def with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return join_lookup(df, components_df, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def merge_components(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Update the components with new edges, whose endpoints must be current component IDs."""
    edges_df = checkpoint_table(edges_df.select("a", "b"))
    if edges_df.isEmpty():
        return components_df
    merged_df = _contract_graph(edges_df, 0)
    return checkpoint_table(
        _relabel_nodes(components_df, "component", merged_df)
        .unionByName(merged_df)
        .distinct()
    )


def _contract_graph(edges_df: DataFrame, level: int) -> DataFrame:
    """Contract the graph recursively and return the ``component`` of each ``node``.

    Level 0 ranks nodes by ID, so the smallest ID in each component is preserved as a label.
    """

    def rank(col_name: str) -> Column:
        return xxhash64(lit(level), col_name) if level else col(col_name)

    min_endpoint = when(rank("a") <= rank("b"), col("a")).otherwise(col("b"))
    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("name")
    )
    labels_df = checkpoint_table(
        endpoints_df.groupBy("node").agg(
            min_by("name", rank("name")).alias("component")
        )
    )
    contracted_df = checkpoint_table(
        _relabel_nodes(_relabel_nodes(edges_df, "a", labels_df), "b", labels_df)
        .filter("a != b")
        .distinct()
    )
    if contracted_df.isEmpty():
        return labels_df
    merged_df = _contract_graph(contracted_df, level + 1)
    if not level:
        min_ids_df = (
            merged_df.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        merged_df = _relabel_nodes(merged_df, "component", min_ids_df)
    return checkpoint_table(_relabel_nodes(labels_df, "component", merged_df))


def _relabel_nodes(df: DataFrame, col_name: str, labels_df: DataFrame) -> DataFrame:
    """Replace the node IDs in ``col_name`` with their components from ``labels_df``, keeping unmatched IDs.

    A high-degree node is a hot key in this join. No downstream step relies on the join's partitioning, so Spark
    can split the skewed partitions.
    """
    lookup_df = labels_df.select(
        col("node").alias(col_name), col("component").alias("new_name")
    )
    relabeled_df = df.join(lookup_df, col_name, "left").withColumn(
        col_name, coalesce("new_name", col_name)
    )
    return relabeled_df.select(*df.columns)
