"""Reconciliation of the externally maintained item table against event data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from clickloom.functions.events import has_event_name, session_key
from clickloom.operators.counting import DistinctCount, distinct_counts
from clickloom.operators.flatten import explode_items
from clickloom.reports.items import ITEM_DAY_KEY, with_canonical_labels
from clickloom.sources.inputs import read_events, read_input

METRIC_COLUMNS = ("table_views", "table_purchases", "event_views", "event_purchases")


def reconcile_item_metrics(events: DataFrame, item_metrics: DataFrame) -> DataFrame:
    """Compare both sources' daily view and purchase sessions per item; a missing side is null.

    The union and aggregation act as a null-safe full outer join.
    """
    item_events = events.filter(has_event_name("view_item", "purchase")).withColumn(
        "session", session_key(":")
    )
    event_metrics = distinct_counts(
        with_canonical_labels(explode_items(item_events, "item_category", "item_name")),
        ITEM_DAY_KEY,
        event_views=DistinctCount("session", has_event_name("view_item")),
        event_purchases=DistinctCount("session", has_event_name("purchase")),
    )
    table_metrics = with_canonical_labels(item_metrics).select(
        *ITEM_DAY_KEY,
        coalesce("view_item_sessions", lit(0)).alias("table_views"),
        coalesce("sessions_purchase", lit(0)).alias("table_purchases"),
    )
    combined_metrics = (
        table_metrics.unionByName(event_metrics, allowMissingColumns=True)
        .groupBy(*ITEM_DAY_KEY)
        .agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS))
    )
    table_views, table_purchases, event_views, event_purchases = map(
        col, METRIC_COLUMNS
    )
    side = (
        when(event_views.isNull(), "table_only")
        .when(table_views.isNull(), "events_only")
        .otherwise("both")
    )
    metrics_match = (table_views == event_views) & (table_purchases == event_purchases)
    return combined_metrics.select(
        *ITEM_DAY_KEY,
        side.alias("side"),
        *METRIC_COLUMNS,
        coalesce(metrics_match, lit(False)).alias("agrees"),
    )


def reconcile_item_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the external item table against events before it is used in the item view."""
    return reconcile_item_metrics(
        read_events(spark, data_dir),
        read_input(spark, data_dir, "item_sessions_market"),
    )
