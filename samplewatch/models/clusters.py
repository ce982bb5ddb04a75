"""Group vectors into a fixed number of clusters using MLlib's k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplewatch.functions.vectors import distance
from samplewatch.sources.scratch import materialize_with_count, materialize_with_metrics

NUM_INITIALIZATIONS = 2


def cluster(items: DataFrame, k: int, axes: int) -> DataFrame:
    """Assign each item (``name``, ``vector``) to a ``cluster`` and add its ``distance`` to the centroid.

    Produces ``k`` clusters, or one per distinct vector if there are fewer than ``k``. Since k-means can
    converge to a poor local optimum, the lowest-cost model from several initializations is used.
    """
    items, num_items = materialize_with_count(items)
    assignments = items.withColumn("cluster", F.lit(0))
    if num_items > 1:
        features = items.withColumn("features", array_to_vector("vector"))
        models = (
            KMeans(k=k, seed=seed, maxIter=50, predictionCol="cluster").fit(features)
            for seed in range(NUM_INITIALIZATIONS)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = fill_empty_clusters(
            best_model.transform(features).drop("features"), k, axes
        )
    return _with_centroid_distance(assignments, axes)


def fill_empty_clusters(assignments: DataFrame, k: int, axes: int) -> DataFrame:
    """Fill each empty cluster by reassigning the vector farthest from its centroid.

    Vectors are only taken from clusters with more than one distinct vector.
    """
    assignments, metrics = materialize_with_metrics(
        assignments, used=F.collect_set("cluster")
    )
    for empty_cluster in sorted(set(range(k)) - set(metrics["used"])):
        splittable = (
            assignments.groupBy("cluster")
            .agg((F.min("vector") != F.max("vector")).alias("mixed"))
            .where("mixed")
        )
        candidates = _with_centroid_distance(assignments, axes).join(
            F.broadcast(splittable), "cluster", "left_semi"
        )
        farthest = candidates.orderBy(F.desc("distance"), "name").first()
        if farthest is None:
            break
        is_reassigned = F.col("vector") == F.lit(farthest.vector)
        assignments = assignments.withColumn(
            "cluster", F.when(is_reassigned, empty_cluster).otherwise(F.col("cluster"))
        )
    return assignments


def _with_centroid_distance(assignments: DataFrame, axes: int) -> DataFrame:
    centroid = F.array(*(F.avg(F.col("vector")[axis]) for axis in range(axes)))
    # Safe to broadcast: there is only one row per cluster.
    centroids = F.broadcast(
        assignments.groupBy("cluster").agg(centroid.alias("centre"))
    )
    centroid_distance = distance(F.col("vector"), F.col("centre"))
    return (
        assignments.join(centroids, "cluster")
        .withColumn("distance", centroid_distance)
        .drop("centre")
    )
