"""K-means customer clustering, as a counterpart to the fixed RFM segments."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.draws import SEED
from larder.ml.fitting import training_rows
from larder.operators.features import RFM_SCORES
from larder.operators.joins import join_dimension
from larder.operators.profiling import aggregate_to_rows
from larder.workspace import materialize

FEATURES = (*RFM_SCORES.values(), "product_diversity_score", "user_reorder_ratio")
NUM_CLUSTERS = 7
MAX_ITERATIONS = 100
# K-means has converged when no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.005


class Clustering(NamedTuple):
    """Cluster assignments, with the scaling statistics and centroids to assign new customers."""

    members: DataFrame  # the customers, with cluster_id and distance
    scaling: DataFrame  # coordinate, mean, deviation
    centres: (
        DataFrame  # cluster_id, customers, and the mean of each standardised feature
    )


def cluster_customers(
    customers: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> Clustering:
    """Cluster customers on their standardised `FEATURES`, filling nulls with 0 before scaling."""
    customers = materialize(customers.fillna(0, list(FEATURES)))
    scaling_stats = _compute_scaling_stats(customers)
    scaled_columns = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in scaling_stats.collect()
    }
    scaled = customers.withColumns(scaled_columns)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    k_means = KMeans(
        k=num_clusters, maxIter=MAX_ITERATIONS, tol=CENTRE_TOLERANCE, seed=SEED
    )
    with training_rows(scaled, ["user_id"]) as training_data:
        model = k_means.fit(assembler.transform(training_data)).setPredictionCol(
            "cluster_id"
        )
    assignments = materialize(
        model.transform(assembler.transform(scaled)).drop("features")
    )

    means = [F.avg(name).alias(f"mean_{name}") for name in FEATURES]
    centroids = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("customers"), *means
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in FEATURES)
    )
    members = join_dimension(assignments, centroids, "cluster_id", how="left").select(
        *assignments.drop(*FEATURES).columns, distance.alias("distance")
    )
    return Clustering(members, scaling_stats, centroids)


def _compute_scaling_stats(customers: DataFrame) -> DataFrame:
    feature_stats = [
        F.struct(
            F.lit(name).alias("coordinate"),
            F.avg(name).alias("mean"),
            # Floating-point error can give a constant column a non-zero standard deviation.
            F.when(F.min(name) < F.max(name), F.stddev_pop(name))
            .otherwise(0.0)
            .alias("deviation"),
        )
        for name in FEATURES
    ]
    return aggregate_to_rows(customers, feature_stats)
