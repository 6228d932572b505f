"""K-means clustering of dealers into peer groups with a similar category mix."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.config import DEFAULT_RUN, Period, Run
from channelkpi.operators.reshape import collect_map
from channelkpi.session import materialize, run_concurrently
from channelkpi.sources.categories import Categories
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.store import publish_table

PEER_GROUPS_TABLE = "peer_groups"


def build_mix_vectors(
    sales: DataFrame, categories: Categories, period: Period
) -> DataFrame:
    """Return each dealer's category ``shares`` of its positive sales, in display order."""
    top_position = F.expr("int(array_position(amounts, array_max(amounts)))")
    return (
        sales.filter(period.holds() & categories.lists())
        .filter("dealer_code IS NOT NULL AND amount > 0")
        .groupBy("dealer_code", "aftersales_category")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("dealer_code")
        .agg(
            collect_map("aftersales_category", "amount").alias("amounts"),
            F.expr("double(sum(amount)) AS total"),
        )
        .withColumn("amounts", categories.in_order("amounts", F.lit(0)))
        .select(
            "dealer_code",
            F.element_at(categories.label_array, top_position).alias("top_category"),
            F.expr("transform(amounts, amount -> double(amount) / total) AS shares"),
        )
    )


def assign_clusters(
    vectors: DataFrame, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Add ``cluster_id`` from the best of ``n_init`` runs, as k-means can hit poor local minima."""
    vectors = materialize(vectors)
    if vectors.isEmpty():
        return vectors.withColumn("cluster_id", F.lit(0))
    points = vectors.withColumn("features", array_to_vector(F.col("shares")))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=50, tol=1e-3, solver="row")
        for seed in range(n_init)
    ]
    models = run_concurrently(
        vectors.sparkSession, *[partial(kmeans.fit, points) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("cluster_id").transform(points).drop("features")


def describe_clusters(assignments: DataFrame, categories: Categories) -> DataFrame:
    """Return each cluster's size and its centroid ``mean_mix``, a map from category to share."""
    means = F.expr(
        f"array({', '.join(f'avg(shares[{i}])' for i in range(len(categories)))})"
    )
    return assignments.groupBy("cluster_id").agg(
        F.expr("count(*) AS dealer_count"),
        F.map_from_arrays(categories.label_array, means).alias("mean_mix"),
    )


def dealer_peer_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Fit and publish five peer groups, and return each dealer's distance from its centroid."""
    inputs = Inputs(spark, input_dir)
    assignments = assign_clusters(
        build_mix_vectors(inputs.sales, inputs.categories, run.last_months(12))
    )
    clusters = publish_table(
        describe_clusters(assignments, inputs.categories), output_dir, PEER_GROUPS_TABLE
    )
    squared_diffs = (
        "zip_with(shares, map_values(mean_mix), (own, mean) -> pow(own - mean, 2))"
    )
    return assignments.join(F.broadcast(clusters), "cluster_id").selectExpr(
        "dealer_code",
        "top_category",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)) AS distance",
    )
