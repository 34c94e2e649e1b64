"""Clustering of processes with complete KPIs into working-time profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netclock.definitions import KPI_NAMES
from netclock.session import pin


def assign_profiles(fact: DataFrame, num_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Return the processes with no null KPIs, with a ``cluster_no`` from k-means on the log1p-transformed KPIs."""
    feature_vector = array_to_vector(F.array(*[F.log1p(name) for name in KPI_NAMES]))
    complete_df = pin(fact.select("process_id", *KPI_NAMES).dropna())
    if complete_df.isEmpty():
        return complete_df.withColumn("cluster_no", F.lit(0))
    features_df = complete_df.withColumn("features", feature_vector)
    # The row solver handles fewer distinct points than clusters; the block solver does not. The tolerance allows
    # only for rounding error, so that the centroids converge even when the points are very close together.
    model = KMeans(
        k=num_clusters,
        seed=seed,
        solver="row",
        maxIter=500,
        tol=1e-12,
        predictionCol="cluster_no",
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def summarize_profiles(assignments: DataFrame) -> DataFrame:
    """Return each cluster's ``process_count`` and centroid, both in log space and converted back to minutes."""
    log_means = {name: F.avg(F.log1p(name)) for name in KPI_NAMES}
    return assignments.groupBy("cluster_no").agg(
        F.count("*").alias("process_count"),
        *[mean.alias(f"mean_log_{name}") for name, mean in log_means.items()],
        *[F.expm1(mean).alias(f"typical_{name}") for name, mean in log_means.items()],
    )
