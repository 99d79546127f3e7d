"""Page-level tables for classification, product enrichment and traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickloom.functions.events import has_user, is_page_view
from clickloom.functions.urls import clean_address, full_path, page_path
from clickloom.operators.counting import DistinctCount, distinct_counts
from clickloom.operators.page_labels import with_page_labels
from clickloom.operators.product_labels import PRODUCT_LABELS, label_page_views
from clickloom.settings import SESSION_KEY, TIMESTAMP_COL, USER_COL
from clickloom.sources.inputs import read_events, read_input


def summarize_traffic_by_url(events: DataFrame) -> DataFrame:
    """Count distinct views, users and sessions by normalized URL, page path and full path."""
    url = col("page_location")
    url_cols = {
        "join_key": clean_address(url),
        "page_path": page_path(url),
        "full_path": full_path(url),
    }
    # Each view and session belongs to one user, so the per-user distinct counts are additive.
    user_counts = distinct_counts(
        events.filter(is_page_view()).withColumns(url_cols),
        [*url_cols, USER_COL],
        page_views=DistinctCount(TIMESTAMP_COL, has_user()),
        sessions=DistinctCount("ga_session_id", has_user()),
    )
    return user_counts.groupBy(*url_cols).agg(
        F.sum("page_views").alias("page_views"),
        count(USER_COL).alias("users"),
        F.sum("sessions").alias("sessions"),
    )


def enrich_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich page views with product labels from item events for the same session and page."""
    views = label_page_views(read_events(spark, data_dir))
    return views.select(*SESSION_KEY, TIMESTAMP_COL, "join_key", *PRODUCT_LABELS)


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct URL with its brand, category, master category and page type."""
    return with_page_labels(
        read_events(spark, data_dir).select("page_location").distinct(),
        read_input(spark, data_dir, "brand_rules"),
        read_input(spark, data_dir, "category_rules"),
    )


def url_path_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, users and sessions by normalized URL, page path and full path."""
    return summarize_traffic_by_url(read_events(spark, data_dir))
