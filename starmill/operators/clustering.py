"""k-means clustering that runs to convergence with no empty clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, lit, sqrt, zip_with

from starmill.sources.scratch import checkpoint

_NUM_INITIALIZATIONS = 20
_MAX_ITERATIONS = 1_000


def assign_clusters(df: DataFrame, point_col: str, k: int) -> DataFrame:
    """Cluster on the array column ``point_col``, adding ``cluster`` and the Euclidean ``distance`` to its centroid.

    With fewer than ``k`` distinct points, each point gets its own cluster.
    """
    features = array_to_vector(col(point_col))
    points = checkpoint(df.groupBy(point_col).count().withColumn("features", features))
    k = min(k, points.count())
    if k < 2:
        return df.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    for seed in range(_NUM_INITIALIZATIONS):
        model = KMeans(
            k=k,
            seed=seed,
            weightCol="count",
            predictionCol="cluster",
            tol=1e-12,
            maxIter=_MAX_ITERATIONS,
        ).fit(points)
        # A cluster can become empty during training, or initialization can yield fewer than k centroids.
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_non_empty == k and model.summary.numIter < _MAX_ITERATIONS:
            centroid = lit([centroid.tolist() for centroid in model.clusterCenters()])[
                col("cluster")
            ]
            squared_diffs = zip_with(point_col, centroid, lambda x, y: (x - y) ** 2)
            distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
            predictions = model.transform(df.withColumn("features", features))
            return predictions.select(
                *df.columns, "cluster", distance.alias("distance")
            )
    raise RuntimeError(
        f"k-means found no {k} stable clusters in {_NUM_INITIALIZATIONS} starts"
    )
