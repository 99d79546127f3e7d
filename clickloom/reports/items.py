"""Daily item metrics by add-to-cart source."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from clickloom.functions.events import is_cart_source, has_event_name, session_key
from clickloom.functions.numbers import sum_money_sql
from clickloom.functions.text import upper_trimmed, upper_trimmed_sql
from clickloom.operators.counting import DistinctCount, distinct_counts
from clickloom.operators.flatten import explode_items
from clickloom.reports.run import Events, Report, ReportRun
from clickloom.settings import DEFAULT_RUN_DATE

ITEM_LABELS = ("market_id", "item_category", "item_name")
ITEM_DAY_KEY = ("date", *ITEM_LABELS)
ITEM_SOURCE_DAY_KEY = (
    "date",
    "market_id",
    "item_name",
    "item_category",
    "add_to_cart_type",
)


def explode_items_with_source(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode events to one row per item, with its name, category and add-to-cart source."""
    return explode_items(
        events, "item_name", "item_category", "add_to_cart_type", *extra_cols
    )


def with_canonical_labels(df: DataFrame) -> DataFrame:
    """Trim and uppercase market, category and name, since formatting varies by source system."""
    return df.withColumns({label: upper_trimmed(label) for label in ITEM_LABELS})


def sessions_by_source(events: DataFrame) -> DataFrame:
    """Count add-to-cart and view sessions per item, date, market and raw source value."""
    session_events = events.filter(
        has_event_name("add_to_cart", "view_item") & col("ga_session_id").isNotNull()
    )
    return distinct_counts(
        explode_items_with_source(
            session_events.withColumn("session", session_key(":"))
        ),
        ITEM_SOURCE_DAY_KEY,
        sessions_add_to_cart=DistinctCount("session", has_event_name("add_to_cart")),
        sessions_view_item=DistinctCount("session", has_event_name("view_item")),
    )


def session_additions(events: DataFrame) -> DataFrame:
    """Deduplicate add-to-cart rows by session, date, item and known source (case-insensitive)."""
    return (
        explode_items_with_source(events.filter(has_event_name("add_to_cart")))
        .filter(is_cart_source(ignore_case=True))
        .select(
            *ITEM_DAY_KEY,
            lower("add_to_cart_type").alias("add_to_cart_type"),
            "session_id",
        )
        .distinct()
    )


def cart_sessions_by_known_source(events: DataFrame) -> DataFrame:
    """Count add-to-cart sessions per item and source; null session IDs count as one session."""
    return (
        session_additions(events)
        .groupBy(*ITEM_DAY_KEY, "add_to_cart_type")
        .agg(count("*").alias("sessions_add_to_cart"))
    )


def figures_beside_sources(item_figures: str, cart_sessions: str) -> str:
    """Return the view SQL that left-joins daily item metrics to add-to-cart sessions by source.

    Views, purchases and revenue are not split by source, so they repeat in full on each row.
    """
    label_exprs = ", ".join(
        f"{upper_trimmed_sql(label)} AS {label}" for label in ITEM_LABELS
    )
    return f"""
        WITH figures AS (
            SELECT
                date, {label_exprs},
                coalesce(sum(view_item_sessions), 0) AS view_item_sessions,
                coalesce(sum(sessions_purchase), 0) AS sessions_purchase,
                {sum_money_sql("item_revenue")} AS item_revenue
            FROM {item_figures} GROUP BY ALL
        ), sources AS (
            SELECT date, {label_exprs}, add_to_cart_type, sum(sessions_add_to_cart) AS sessions
            FROM {cart_sessions} GROUP BY ALL
        )
        SELECT
            date, market_id, add_to_cart_type, item_category, item_name, view_item_sessions,
            coalesce(sessions, 0) AS sessions_add_to_cart, sessions_purchase, item_revenue
        FROM figures LEFT JOIN sources USING ({", ".join(ITEM_DAY_KEY)})
    """


def units_by_source(events: DataFrame) -> DataFrame:
    """Sum units and count item rows per date, market, item and source.

    Items from all event types are included, although the dashboard's column names say add-to-cart.
    """
    return (
        explode_items_with_source(events, "quantity")
        .groupBy(*ITEM_SOURCE_DAY_KEY)
        .agg(
            F.sum("quantity").alias("item_add_to_cart"),
            count("*").alias("add_to_cart_events"),
        )
    )


ITEM_SOURCE_BY_MARKET = Report(
    "item_source_by_market", sessions_by_source, (Events.ANY_HOST,)
)
ITEM_CART_SESSIONS_BY_SOURCE = Report(
    "item_cart_sessions_by_source", cart_sessions_by_known_source, (Events.ANY_HOST,)
)
ITEM_METRICS_WITH_CART_SOURCE = Report(
    "item_metrics_with_cart_source",
    figures_beside_sources,
    ("item_sessions_market", ITEM_CART_SESSIONS_BY_SOURCE),
    is_view=True,
)
ITEM_PERFORMANCE_BY_SOURCE = Report(
    "item_performance_by_source", units_by_source, (Events.ANY_HOST,)
)


def item_source_by_market(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count daily view and add-to-cart sessions per item, market and source."""
    return ReportRun(spark, data_dir, run_date).build(ITEM_SOURCE_BY_MARKET)


def item_cart_sessions_by_source(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish daily add-to-cart session counts per item and known source."""
    return ReportRun(spark, data_dir, run_date, output_dir).publish(
        ITEM_CART_SESSIONS_BY_SOURCE
    )


def item_metrics_with_cart_source(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish add-to-cart sessions per source, then a view joining them to daily item metrics."""
    run = ReportRun(spark, data_dir, run_date, output_dir)
    run.publish(ITEM_CART_SESSIONS_BY_SOURCE)
    return run.publish(ITEM_METRICS_WITH_CART_SOURCE)


def item_performance_by_source(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish daily unit totals and row counts per item, market and source."""
    return ReportRun(spark, data_dir, run_date, output_dir).publish(
        ITEM_PERFORMANCE_BY_SOURCE
    )
