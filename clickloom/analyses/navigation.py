"""Navigation analyses: landing pages, referrers, engagement and page transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from clickloom.functions.events import (
    has_session,
    has_transaction,
    is_page_view,
    has_event_name,
)
from clickloom.functions.numbers import safe_divide
from clickloom.functions.urls import extract_host, is_web_address, page_path
from clickloom.operators.counting import aggregate_flags, with_share
from clickloom.operators.graphs import page_rank, shortest_paths
from clickloom.operators.page_labels import with_category
from clickloom.operators.timeline import with_next, with_previous
from clickloom.settings import SESSION_KEY, TIMESTAMP_COL
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events, read_input

HOME = "/"
DIRECT = "(direct)"


def get_session_views(events: DataFrame) -> DataFrame:
    """Return distinct (timestamp, path) page views per session. Callers break ties by path."""
    path = page_path(col("page_location")).alias("path")
    return (
        events.filter(is_page_view() & has_session())
        .select(*SESSION_KEY, TIMESTAMP_COL, path)
        .distinct()
    )


def summarize_landing_pages(events: DataFrame) -> DataFrame:
    """Aggregate sessions and their outcomes by landing page path."""
    view = when(
        is_page_view(),
        struct(TIMESTAMP_COL, page_path(col("page_location")).alias("path")),
    )
    flags = {"added": has_event_name("add_to_cart"), "ordered": has_transaction()}
    sessions = aggregate_flags(
        aggregate_flags(
            events.filter(has_session()), [*SESSION_KEY, view.alias("view")], flags
        ),
        SESSION_KEY,
        {name: col(name) for name in flags},
        F.min("view")["path"].alias("landing_path"),
        count("view").alias("views"),
    )
    return (
        sessions.filter(col("views") > 0)
        .groupBy("landing_path")
        .agg(
            count("*").alias("sessions"),
            count_if(col("views") == 1).alias("single_view_sessions"),
            count_if("added").alias("cart_sessions"),
            count_if("ordered").alias("order_sessions"),
            avg("views").alias("views_per_session"),
        )
    )


def summarize_outcomes_by_referrer(events: DataFrame) -> DataFrame:
    """Aggregate sessions and their outcomes by the referrer host of their first event.

    Timestamp ties are broken by host in ascending order, with nulls last.
    """
    host = extract_host(col("page_referrer")).alias("host")
    first_event = F.min(struct(TIMESTAMP_COL, col("host").isNull(), "host"))
    sessions = aggregate_flags(
        events.filter(has_session()).select("*", host),
        SESSION_KEY,
        {"added": has_event_name("add_to_cart"), "ordered": has_transaction()},
        coalesce(first_event["host"], lit(DIRECT)).alias("referrer_host"),
    )
    return (
        sessions.groupBy("referrer_host")
        .agg(
            count("*").alias("sessions"),
            count_if("added").alias("cart_sessions"),
            count_if("ordered").alias("order_sessions"),
        )
        .withColumn("conversion_rate", safe_divide("order_sessions", "sessions"))
    )


def summarize_engagement_by_category(
    events: DataFrame, category_rules: DataFrame
) -> DataFrame:
    """Aggregate session engagement time by page category, counting duplicate events once."""
    engagement_ms = col("engagement_time_msec")
    engagement_events = events.filter((engagement_ms > 0) & has_session()).select(
        *SESSION_KEY, TIMESTAMP_COL, engagement_ms, "page_location"
    )
    return (
        with_category(engagement_events, category_rules)
        .drop("page_location")
        .distinct()
        .groupBy("master_category", "category_lookup")
        .agg(
            count_distinct(*SESSION_KEY).alias("sessions"),
            (F.sum(engagement_ms) / 1000).alias("engaged_seconds"),
        )
        .withColumn("seconds_per_session", safe_divide("engaged_seconds", "sessions"))
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between consecutive page paths. A null `to_path` is a session exit."""
    transitions = (
        with_next(
            get_session_views(events),
            SESSION_KEY,
            col("path"),
            "to_path",
            ties=["path"],
        )
        .groupBy(col("path").alias("from_path"), "to_path")
        .agg(count("*").alias("moves"), count_distinct(*SESSION_KEY).alias("sessions"))
    )
    return with_share(materialize(transitions), "moves", ["from_path"], "share")


def build_site_graph(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return viewed paths as nodes, and transitions between different paths as weighted edges."""
    transitions = materialize(
        with_previous(views, SESSION_KEY, col("path"), "source", ties=["path"])
        .groupBy("source", col("path").alias("target"))
        .agg(count("*").alias("weight"))
    )
    nodes = transitions.select(col("target").alias("node")).distinct()
    return nodes, transitions.filter(col("source") != col("target"))


def rank_pages(events: DataFrame) -> DataFrame:
    """Compute each path's incoming transition count and PageRank in the navigation graph."""
    nodes, edges = build_site_graph(get_session_views(events))
    incoming_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves")
    )
    return (
        page_rank(nodes, edges)
        .join(incoming_counts, "node", "left")
        .select(
            col("node").alias("page_path"),
            coalesce("moves", lit(0)).alias("incoming_moves"),
            "score",
        )
    )


def compute_click_depths(events: DataFrame) -> DataFrame:
    """Compute the minimum observed clicks from the home page to each path; null if unreachable.

    Views without a web URL are excluded, as treating them as the home page would add false edges.
    """
    views = get_session_views(events.filter(is_web_address(col("page_location"))))
    nodes, edges = build_site_graph(views.replace("", HOME, "path"))
    depths = nodes.join(shortest_paths(nodes, edges, HOME), "node", "left")
    return depths.toDF("page_path", "depth", "previous_path")


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, single-page, cart and order sessions by landing page."""
    return summarize_landing_pages(read_events(spark, data_dir))


def referrer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, cart and order sessions by referrer host."""
    return summarize_outcomes_by_referrer(read_events(spark, data_dir))


def category_engagement_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure session engagement time by page category."""
    return summarize_engagement_by_category(
        read_events(spark, data_dir), read_input(spark, data_dir, "category_rules")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, including session exits."""
    return count_page_transitions(read_events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by PageRank in the observed navigation graph."""
    return rank_pages(read_events(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each page's click depth from the home page to find hard-to-reach pages."""
    return compute_click_depths(read_events(spark, data_dir))
