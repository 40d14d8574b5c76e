"""Clustering of creatives by video viewer retention."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from adtally.functions.counters import counter_sums, safe_divide, has_monotonic_views
from adtally.model import CREATIVE
from adtally.scratch import materialize
from adtally.session import run_concurrently

RATES = {f"rate{quartile}": f"viewed{quartile}_count" for quartile in (25, 50, 75, 100)}


def build_view_profiles(
    creative_facts_df: DataFrame, min_impressions: int = 1000
) -> DataFrame:
    """Compute the share of impressions that reach each video quartile, per creative.

    Facts with invalid view counts are ignored, and creatives left with fewer than ``min_impressions`` are dropped.
    """
    return (
        creative_facts_df.filter(has_monotonic_views() & (col("viewed100_count") >= 0))
        .groupBy(CREATIVE.id)
        .agg(*counter_sums())
        .filter(col("impression_count") >= min_impressions)
        .select(
            CREATIVE.id,
            *(
                safe_divide(views_col, "impression_count").alias(name)
                for name, views_col in RATES.items()
            ),
        )
    )


def cluster_profiles(
    profiles_df: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Add a k-means ``cluster_id``, numbered in ascending order of viewer retention.

    k-means can converge to a poor local optimum, so the model with the lowest training cost out of
    ``n_init`` runs is used.
    """
    profiles_df = materialize(profiles_df)
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster_id", lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector(array(*RATES)))
    # The default solver fails when there are fewer distinct profiles than clusters.
    fit_tasks = (
        partial(
            KMeans(k=n_clusters, seed=seed, maxIter=50, solver="row").fit, features_df
        )
        for seed in range(n_init)
    )
    best_model = min(
        run_concurrently(profiles_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    sorted_centers = sorted(
        enumerate(best_model.clusterCenters()),
        key=lambda indexed_center: indexed_center[1].sum(),
    )
    cluster_id = (
        array_position(lit([index for index, _ in sorted_centers]), col("prediction"))
        - 1
    )
    return best_model.transform(features_df).select(
        *profiles_df.columns, cluster_id.cast("int").alias("cluster_id")
    )
