"""Grouping series by the shape of their yearly profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_profiles(profiles: DataFrame, k: int = 8, seed: int = 7,
                     max_iter: int = 30) -> DataFrame:
    """K-means over z-scored yearly profiles: series_id, cluster, n_years, distance.

    Spark ML's k-means runs distributed (each iteration is one pass and a
    small aggregation of k centres), so it scales with the number of series.
    """
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    n = vectors.count()
    if n == 0:
        return profiles.sparkSession.createDataFrame(
            [], "series_id string, cluster int, n_years bigint, distance double")
    model = KMeans(k=min(k, n), seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    centres = model.clusterCenters()
    assigned = model.transform(vectors)
    centre_of = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    own = F.get(centre_of, F.col("cluster"))
    squares = F.zip_with(F.col("profile"), own, lambda p, c: (p - c) * (p - c))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.select("series_id", F.col("cluster").cast("int").alias("cluster"),
                           "n_years", distance.alias("distance"))
