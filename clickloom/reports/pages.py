"""Daily traffic and add-to-cart conversion metrics per page."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, when

from clickloom.functions.events import has_event_name
from clickloom.functions.text import lower_trimmed
from clickloom.operators.counting import DistinctCount, distinct_counts
from clickloom.operators.joins import flag_members
from clickloom.operators.page_labels import PAGE_LABELS, with_page_labels
from clickloom.operators.product_labels import SkuSource, label_page_views
from clickloom.reports.run import Events, Report, ReportRun, SharedStep
from clickloom.settings import DEFAULT_RUN_DATE, TIMESTAMP_COL, USER_COL

PAGE_DIMENSIONS = (
    "date",
    "market_id",
    "priority_region",
    "line_of_business",
    "item_sku",
    "product_class",
    "super_class",
)
PAGE_KEY = ("page_location", "page_title")


def cart_sessions_by_page(events: DataFrame) -> DataFrame:
    """Count add-to-cart sessions per page and market, with the page's sessions across markets."""
    is_add_to_cart = has_event_name("add_to_cart")
    page_events = events.filter(
        has_event_name("page_view", "view_item", "add_to_cart")
        & col("ga_session_id").isNotNull()
    ).select(
        "date",
        lower_trimmed("hostname").alias("hostname"),
        lower_trimmed("page_location").alias("page_location"),
        is_add_to_cart.alias("is_addition"),
        when(is_add_to_cart, col("market_id")).alias("market_id"),
        "session_id",
    )
    page_day_key = ["date", "hostname", "page_location"]
    counts = distinct_counts(
        page_events,
        [*page_day_key, "is_addition", "market_id"],
        sessions=DistinctCount("session_id"),
    )

    # Each page and date now has one row for views and one per market with add-to-cart events.
    is_known_page = col("hostname").isNotNull() & col("page_location").isNotNull()
    view_sessions = when(~col("is_addition") & is_known_page, col("sessions"))
    return (
        counts.withColumn(
            "sessions_on_page",
            F.max(view_sessions).over(Window.partitionBy(*page_day_key)),
        )
        .filter("is_addition")
        .select(
            "date",
            "market_id",
            "hostname",
            "sessions_on_page",
            col("sessions").alias("sessions_with_add_to_cart"),
            "page_location",
        )
    )


def flagged_page_views(events: DataFrame) -> DataFrame:
    """Return page views with their labels, both SKU columns and a session add-to-cart flag."""
    labelled_df = label_page_views(events, "item_sku", item_id="item_id")
    cart_events = events.filter(has_event_name("add_to_cart"))
    return flag_members(
        labelled_df, cart_events, ["session_id"], "added_to_cart", TIMESTAMP_COL
    ).select(
        *PAGE_DIMENSIONS,
        *PAGE_KEY,
        "item_id",
        "session_id",
        USER_COL,
        TIMESTAMP_COL,
        "added_to_cart"
    )


def aggregate_page_traffic(
    events: DataFrame,
    brand_rules: DataFrame,
    category_rules: DataFrame,
    sku_source: SkuSource,
) -> DataFrame:
    """Count sessions, views and add-to-cart sessions per date and page, with all page labels.

    An add-to-cart session is attributed to every page it viewed. URL rules are applied after
    aggregation to avoid evaluating them on every page view.
    """
    return traffic_of_views(
        flagged_page_views(events), brand_rules, category_rules, sku_source
    )


def traffic_of_views(
    views: DataFrame,
    brand_rules: DataFrame,
    category_rules: DataFrame,
    sku_source: SkuSource,
) -> DataFrame:
    """Compute the `aggregate_page_traffic` metrics from the output of `flagged_page_views`."""
    view_id = concat(USER_COL, col(TIMESTAMP_COL).cast("string"))
    views = views.withColumns({"item_sku": col(sku_source), "view_id": view_id})
    metrics = {
        "total_sessions_on_page": DistinctCount("session_id"),
        "total_page_views": DistinctCount("view_id"),
        "sessions_that_added_to_cart": DistinctCount(
            "session_id", col("added_to_cart")
        ),
    }
    counts = distinct_counts(views, [*PAGE_DIMENSIONS, *PAGE_KEY], **metrics)
    labelled_df = with_page_labels(counts, brand_rules, category_rules)
    return labelled_df.select(*PAGE_DIMENSIONS, *PAGE_LABELS, *PAGE_KEY, *metrics)


ADD_TO_CART_BY_PAGE = Report(
    "add_to_cart_by_page", cart_sessions_by_page, (Events.ANY_HOST,)
)
PAGE_INPUTS = (
    SharedStep(flagged_page_views, Events.ANY_HOST),
    "brand_rules",
    "category_rules",
)
PAGE_PERFORMANCE = Report(
    "page_performance", partial(traffic_of_views, sku_source="item_id"), PAGE_INPUTS
)
PAGE_PERFORMANCE_PARAM_SKU = Report(
    "page_performance_param_sku",
    partial(traffic_of_views, sku_source="item_sku"),
    PAGE_INPUTS,
)


def add_to_cart_by_page(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish daily add-to-cart and view session counts per page."""
    return ReportRun(spark, data_dir, run_date, output_dir).publish(ADD_TO_CART_BY_PAGE)


def page_performance(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish daily traffic per page, brand, category and product, using `item_id` as the SKU."""
    return ReportRun(spark, data_dir, run_date, output_dir).publish(PAGE_PERFORMANCE)


def page_performance_param_sku(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the page report with the SKU taken from the numeric `item_sku` parameter."""
    return ReportRun(spark, data_dir, run_date, output_dir).publish(
        PAGE_PERFORMANCE_PARAM_SKU
    )
