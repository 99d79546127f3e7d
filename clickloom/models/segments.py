"""Behavioural user segmentation with k-means."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    log1p,
    when,
)

from clickloom.functions.events import has_user, has_event_name
from clickloom.session import run_concurrently
from clickloom.settings import TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import materialize, scratch_folder
from clickloom.sources.inputs import read_events

# Maps each count column to the event whose distinct timestamps it counts.
ACTIVITY_EVENT_NAMES = {
    "page_views": "page_view",
    "searches": "view_search_results",
    "item_views": "view_item",
    "cart_additions": "add_to_cart",
    "purchases": "purchase",
}
SEEDS = (1, 2, 3)
POINTS_PER_TASK = 200_000


def activity_counts(events: DataFrame) -> DataFrame:
    """Count each user's deduplicated events for each activity in `ACTIVITY_EVENT_NAMES`."""
    is_activity = has_event_name(*ACTIVITY_EVENT_NAMES.values())
    return (
        events.filter(has_user())
        .select(
            USER_COL,
            *(
                when(is_activity, col(name)).alias(name)
                for name in ("event_name", TIMESTAMP_COL)
            ),
        )
        .distinct()
        .groupBy(USER_COL)
        .agg(
            *(
                count_if(has_event_name(event)).alias(name)
                for name, event in ACTIVITY_EVENT_NAMES.items()
            )
        )
    )


def _log_features() -> Column:
    return array(*map(log1p, ACTIVITY_EVENT_NAMES))


def _sort_by_activity(centers: list[list[float]]) -> list[list[float]]:
    return sorted(centers, key=lambda center: (sum(center), center))


def fit_cluster_centers(users: DataFrame, num_clusters: int) -> list[list[float]]:
    """Run k-means on log counts per seed and return the lowest-cost centers, least active first.

    Users with identical counts are collapsed into one weighted point, which gives the same fit on
    a table that barely grows with the number of users.
    """
    spark = users.sparkSession
    with scratch_folder(spark) as scratch:
        points = scratch.keep(users.groupBy(*ACTIVITY_EVENT_NAMES).count())
        num_points = points.count()
        if num_points <= num_clusters:
            centers = [point for (point,) in points.select(_log_features()).collect()]
            return _sort_by_activity(centers) or [[0.0] * len(ACTIVITY_EVENT_NAMES)]

        # K-means initialization depends on partitioning and row order, so fix both for reproducibility.
        vectors = (
            points.repartition(
                math.ceil(num_points / POINTS_PER_TASK), *ACTIVITY_EVENT_NAMES
            )
            .sortWithinPartitions(*ACTIVITY_EVENT_NAMES)
            .select(array_to_vector(_log_features()).alias("features"), "count")
        )

        def fit(seed: int) -> KMeansModel:
            return KMeans(
                k=num_clusters, weightCol="count", seed=seed, maxIter=100
            ).fit(vectors)

        models = run_concurrently(spark, fit, SEEDS, len(SEEDS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _sort_by_activity(
        [center.tolist() for center in best_model.clusterCenters()]
    )


def clustered_users(events: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each user's activity counts and `cluster`, numbered from 0 by increasing activity."""
    users = materialize(activity_counts(events))
    distances = array(
        *(
            sum(
                (log1p(name) - mean) ** 2
                for name, mean in zip(ACTIVITY_EVENT_NAMES, center)
            )
            for center in fit_cluster_centers(users, num_clusters)
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return users.withColumn("cluster", nearest_cluster.cast("int"))


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by browsing, search, cart and purchase activity."""
    return clustered_users(read_events(spark, data_dir))
