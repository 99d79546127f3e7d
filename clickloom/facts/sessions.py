"""Session fact tables: logged sessions, segment entries and inactivity-based sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from clickloom.functions.events import (
    has_session,
    has_user,
    is_page_view,
    step_flags,
    valid_transaction,
)
from clickloom.functions.urls import page_path, segment_flags
from clickloom.operators.counting import distinct_values, aggregate_flags
from clickloom.operators.visits import assign_visits, time_slot
from clickloom.settings import SESSION_KEY, TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events

FUNNEL_STEPS = (
    "add_to_cart",
    "view_cart",
    "begin_checkout",
    "add_payment_info",
    "purchase",
)


def build_logged_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events by user and session ID across all dates. Duplicate rows have no effect."""
    flags = {
        **step_flags(*FUNNEL_STEPS),
        "has_checkout_error": col("is_checkout_error"),
    }
    session_values = distinct_values(
        events.filter(has_session()).withColumns(
            {
                "view": when(is_page_view(), col(TIMESTAMP_COL)),
                "transaction": valid_transaction(),
            }
        ),
        SESSION_KEY,
        ["date", "market_id", "view", "transaction"],
        F.min(TIMESTAMP_COL).alias("first"),
        F.max(TIMESTAMP_COL).alias("last"),
        *(bool_or(flag).alias(name) for name, flag in flags.items()),
    )
    return session_values.groupBy(*SESSION_KEY).agg(
        F.min("date").alias("first_date"),
        count("date").alias("dates"),
        F.min("first").alias("first_timestamp"),
        F.max("last").alias("last_timestamp"),
        F.max("market_id").alias("market_id"),
        count("view").alias("page_views"),
        *(bool_or(name).alias(name) for name in flags),
        count("transaction").alias("transactions"),
    )


def build_segment_entries(events: DataFrame) -> DataFrame:
    """Return one row per session and visited site segment, with the first entry timestamp."""
    flags = segment_flags(col("path"))
    segment_entries = [
        struct(
            lit(segment).alias("segment"),
            F.min(when(in_segment, col(TIMESTAMP_COL))).alias("entered_timestamp"),
        )
        for segment, in_segment in flags.items()
    ]
    return (
        events.filter(has_session())
        .withColumn("path", page_path(col("page_location")))
        .groupBy(*SESSION_KEY)
        .agg(array(*segment_entries).alias("segments"))
        .select(*SESSION_KEY, inline("segments"))
        .dropna(subset="entered_timestamp")
    )


def sessionize_by_inactivity(events: DataFrame) -> DataFrame:
    """Return one row per session, splitting each user's events at gaps of more than 30 minutes."""
    slotted_events = events.filter(has_user()).select(
        USER_COL,
        time_slot(TIMESTAMP_COL),
        "ga_session_id",
        struct(TIMESTAMP_COL, "event_name").alias("hit"),
    )
    # Hit counts are additive across time slots, so pre-aggregate hits to one interval per slot.
    # Distinct session counts are not additive, so each session ID keeps its own row.
    intervals = aggregate_flags(
        distinct_values(slotted_events, [USER_COL, "slot"], ["hit", "ga_session_id"]),
        [USER_COL, "slot", "ga_session_id"],
        {"has_purchase": col("hit.event_name") == "purchase"},
        F.min(f"hit.{TIMESTAMP_COL}").alias("first_timestamp"),
        F.max(f"hit.{TIMESTAMP_COL}").alias("last_timestamp"),
        count("hit").alias("hits"),
    )
    return aggregate_flags(
        assign_visits(materialize(intervals)),
        [USER_COL, col("visit_number").alias("session_number")],
        {"has_purchase": col("has_purchase")},
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.sum("hits").alias("hits"),
        count_distinct("ga_session_id").alias("logged_sessions"),
    )


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time range, market, page views, funnel steps and transaction count."""
    return build_logged_sessions(read_events(spark, data_dir))


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site segments each session visited, with their entry timestamps."""
    return build_segment_entries(read_events(spark, data_dir))


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize with a 30-minute inactivity timeout, including events without a session ID."""
    return sessionize_by_inactivity(read_events(spark, data_dir))
