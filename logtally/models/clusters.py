"""Cluster IPs by behaviour: one-time visitors, repeat visitors, bursts, shared gateways, etc."""

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators.activity import (
    address_activity,
    agent_usage,
    filter_attributable,
    minute_activity,
)
from logtally.sinks.folders import save_parquet
from logtally.sources.archive import archive_records
from logtally.workspace import materialize, scratch_path

# Each feature is log1p of a count column.
FEATURES = {
    "log_connections": "connection_count",
    "log_minutes": "active_minutes",
    "log_days": "active_days",
    "log_agents": "agent_count",
}

_MAX_FIT_ATTEMPTS = 10


def behaviour_features(records: DataFrame) -> DataFrame:
    activity = address_activity(minute_activity(records), "minute")
    counts = activity.join(agent_usage(filter_attributable(records)), "ip")
    return counts.select(
        "ip", *(F.log1p(column).alias(name) for name, column in FEATURES.items())
    )


def cluster_addresses(
    records: DataFrame, folder: str, num_clusters: int = 5
) -> DataFrame:
    """Return each IP's features and cluster_id, and save cluster centroids and sizes to ``folder``.

    Most IPs have the same counts as many others, so k-means runs on the distinct feature
    vectors, weighted by the number of IPs that share them.
    """
    features = materialize(behaviour_features(records))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    vectors = materialize(assembler.transform(features.groupBy(*FEATURES).count()))
    assign_clusters = _fit_kmeans(vectors, min(num_clusters, vectors.count()))

    size = F.sum("count")
    centroid = [
        (F.sum(F.col(name) * F.col("count")) / size).alias(name) for name in FEATURES
    ]
    by_cluster = assign_clusters(vectors).groupBy("cluster_id")
    save_parquet(by_cluster.agg(size.alias("address_count"), *centroid), folder)
    return assign_clusters(assembler.transform(features)).drop("features")


def _fit_kmeans(
    vectors: DataFrame, num_clusters: int
) -> Callable[[DataFrame], DataFrame]:
    """Fit k-means, retrying if a cluster is empty, and return a function that adds cluster_id."""
    if num_clusters < 2:
        return lambda df: df.withColumn("cluster_id", F.lit(0))
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            weightCol="count",
            predictionCol="cluster_id",
            seed=attempt,
            # With few vectors, a step may add only one centroid, and Spark fails with fewer than k.
            initSteps=num_clusters,
            maxIter=200,
            tol=1e-3,
        ).fit(vectors)
        if all(model.summary.clusterSizes):
            return model.transform
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_FIT_ATTEMPTS} attempts"
    )


def client_behaviour_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Group the archive's IPs into five behavioural clusters."""
    folder = model_dir or scratch_path(spark, "cluster_centres")
    return cluster_addresses(archive_records(spark, data_dir), folder)
