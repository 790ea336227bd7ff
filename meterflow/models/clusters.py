"""K-means segmentation of meters by load shape."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    desc,
    expr,
    from_json,
    get,
    lit,
    transform,
)

from meterflow.models.shapes import SHAPE_SIZE, distance

Centres = list[list[float]]

# Distances within this tolerance are treated as floating-point error.
_SAME_SHAPE_TOLERANCE = 1e-12


def fit_centres(shapes: DataFrame, num_clusters: int = 5, seed: int = 0) -> Centres:
    """Fit k-means centres to ``shapes``, which should be checkpointed.

    Returns fewer than ``num_clusters`` centres if there are fewer distinct shapes. If k-means leaves a cluster empty,
    it is reinitialized with the shape furthest from its nearest centre.
    """
    if shapes.isEmpty():
        return []
    vectors = shapes.select(array_to_vector(col("shape")).alias("features"))
    # The default solver fails when it finds fewer than k centres.
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-4, solver="row").fit(
        vectors
    )
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while len(means := _compute_cluster_means(shapes, centres)) < num_clusters:
        furthest = (
            assign_clusters(shapes, means).orderBy(desc("distance"), "meter_id").first()
        )
        if furthest.distance <= _SAME_SHAPE_TOLERANCE:
            return sorted(means)
        centres = [*means, furthest["shape"]]
    return sorted(centres)


def assign_clusters(shapes: DataFrame, centres: Centres) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centre and the ``distance`` to it. Also works for unseen meters."""
    distances = transform(
        _centres_literal(centres), lambda centre: distance(col("shape"), centre)
    )
    return (
        shapes.withColumn("distances", distances)
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "cluster_id", (array_position("distances", col("distance")) - 1).cast("int")
        )
        .drop("distances")
    )


def segment_meters(shapes: DataFrame, centres: Centres) -> tuple[DataFrame, Centres]:
    """Return the training meters' assignments, with their ``distance`` to the exact cluster mean, and those means."""
    means = _compute_cluster_means(shapes, centres)
    cluster_mean = get(_centres_literal(means), "cluster_id")
    assignments = assign_clusters(shapes, centres)
    return (
        assignments.select(
            "meter_id",
            "cluster_id",
            distance(col("shape"), cluster_mean).alias("distance"),
        ),
        means,
    )


def _compute_cluster_means(shapes: DataFrame, centres: Centres) -> Centres:
    """Return the mean shape of each non-empty cluster, in the order of ``centres``."""
    mean = expr(
        f"array({', '.join(f'avg(shape[{slot}])' for slot in range(SHAPE_SIZE))})"
    )
    return [
        means
        for _, means in sorted(
            assign_clusters(shapes, centres).groupBy("cluster_id").agg(mean).collect()
        )
    ]


def _centres_literal(centres: Centres) -> Column:
    return from_json(lit(json.dumps(centres)), "array<array<double>>")
