"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.runtime.parallel import parallel_map
from starmart.runtime.workspace import materialize

RFM_FEATURES = ("RecencyDays", "Orders", "NetAmt")


def cluster_customers(
    activity: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each customer a k-means ``Cluster`` based on their RFM features.

    Features are log-transformed, so that a few large buyers do not dominate the clusters, and then
    standardised. k-means can converge to a poor local optimum, so the best of several runs is used.
    """
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_FEATURES]
    means, stddevs = activity.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return activity.withColumn("Cluster", F.lit(0))

    scaled = [
        (x - mean) / (stddev or 1.0)
        for x, mean, stddev in zip(log_features, means, stddevs)
    ]
    points = materialize(
        activity.withColumn("Point", F.array(*scaled)), "customer-points"
    )
    points = points.withColumn("features", array_to_vector("Point"))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, tol=0.01, maxIter=30, predictionCol="Cluster"
        )
        return kmeans.fit(points)

    models = parallel_map(activity.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("Point", "features")
