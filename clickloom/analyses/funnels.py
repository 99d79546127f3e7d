"""Ordered, cross-session, brand and search funnels that the daily reports can't provide."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    get,
    greatest,
    lit,
    nullif,
    percentile,
    posexplode,
    size,
    struct,
    when,
)

from clickloom.functions.events import (
    has_session,
    has_transaction,
    has_user,
    is_page_view,
    has_event_name,
)
from clickloom.functions.numbers import safe_divide
from clickloom.functions.text import lower_trimmed, single_spaced
from clickloom.functions.times import SECOND, WEEK
from clickloom.functions.urls import is_product_address
from clickloom.operators.cohorts import is_matching_page_view
from clickloom.operators.counting import aggregate_flags
from clickloom.operators.joins import lookup_join
from clickloom.operators.page_labels import with_brand, with_category
from clickloom.operators.sequences import match_all_sequences, match_earliest_sequences
from clickloom.settings import (
    NOT_SET,
    PURCHASE_STAGES,
    SESSION_KEY,
    TIMESTAMP_COL,
    USER_COL,
)
from clickloom.sources.inputs import read_events, read_input

ORDERED_STEPS = ("view_item", "add_to_cart", "view_cart", "begin_checkout", "purchase")
SEARCH_OUTCOMES = {
    "view_sessions": "view_item",
    "cart_sessions": "add_to_cart",
    "purchase_sessions": "purchase",
}


def compute_closed_funnel(
    events: DataFrame, steps: tuple[str, ...] = ORDERED_STEPS
) -> DataFrame:
    """Count sessions by start date that reached each step after all earlier steps, in order."""
    session_events = events.filter(has_session())
    sessions = session_events.groupBy(*SESSION_KEY).agg(F.min("date").alias("date"))
    step_aggs = [
        count_if(size("chain") > i).alias(f"reached_{step}")
        for i, step in enumerate(steps)
    ]
    return (
        sessions.join(
            match_earliest_sequences(session_events, SESSION_KEY, steps),
            list(SESSION_KEY),
            "left",
        )
        .groupBy("date")
        .agg(count("*").alias("sessions"), *step_aggs)
    )


def compute_time_to_step(
    events: DataFrame, steps: tuple[str, ...] = ORDERED_STEPS
) -> DataFrame:
    """Compute the median and p90 whole seconds between consecutive funnel steps in a session.

    The quantiles are exact and are computed from the frequency of each duration.
    """
    sequences = match_earliest_sequences(
        events.filter(has_session()), SESSION_KEY, steps
    )
    seconds = expr(f"(reached - chain[position - 1]) DIV {SECOND}").alias("seconds")
    quantiles = percentile("seconds", [0.5, 0.9], col("count"))
    return (
        sequences.select("chain", posexplode("chain").alias("position", "reached"))
        .filter(col("position") > 0)
        .groupBy(get(lit(list(steps)), "position").alias("step"), seconds)
        .count()
        .groupBy("step")
        .agg(
            F.sum("count").alias("sessions"),
            quantiles[0].alias("median_seconds"),
            quantiles[1].alias("p90_seconds"),
        )
    )


def find_deepest_funnel_runs(
    events: DataFrame,
    steps: tuple[str, ...] = PURCHASE_STAGES,
    conversion_window: int = WEEK,
) -> DataFrame:
    """Return each user's deepest funnel run within `conversion_window`; ties go to the earliest."""
    step_timestamps = col("chain")
    steps_in_window = F.filter(
        step_timestamps, lambda ts: ts - step_timestamps[0] <= conversion_window
    )
    deepest_run = F.min(struct(-size(step_timestamps), step_timestamps))["chain"]
    return (
        match_all_sequences(events.filter(has_user()), [USER_COL], steps)
        .withColumn("chain", steps_in_window)
        .groupBy(USER_COL)
        .agg(
            size(deepest_run).alias("depth"),
            deepest_run[0].alias("start_timestamp"),
            element_at(deepest_run, -1).alias("end_timestamp"),
        )
    )


def summarize_outcomes_by_brand(
    events: DataFrame, brand_rules: DataFrame, category_rules: DataFrame
) -> DataFrame:
    """Count each session's outcomes under every master category and brand of product it viewed."""
    outcomes = {
        "cart_sessions": has_event_name("add_to_cart"),
        "checkout_sessions": has_event_name("begin_checkout"),
        "order_sessions": has_transaction(),
    }
    product_url = when(is_matching_page_view(is_product_address), col("page_location"))
    funnel_events = events.filter(
        (is_page_view() | greatest(*outcomes.values())) & has_session()
    )
    hits = funnel_events.select(
        *SESSION_KEY,
        product_url.alias("page_location"),
        *(flag.alias(name) for name, flag in outcomes.items()),
    )
    label_cols = ["master_category", "pdp_brand"]
    session_flags = aggregate_flags(
        with_category(with_brand(hits, brand_rules), category_rules).fillna(
            "Non-Brand", label_cols
        ),
        [
            *SESSION_KEY,
            *label_cols,
            col("page_location").isNotNull().alias("is_product"),
        ],
        {name: col(name) for name in outcomes},
    )
    # Each session now has one row per (category, brand) pair, plus one for its other events.
    session_window = Window.partitionBy(*SESSION_KEY)
    return (
        session_flags.withColumns(
            {name: bool_or(name).over(session_window) for name in outcomes}
        )
        .filter("is_product")
        .groupBy(*label_cols)
        .agg(
            count("*").alias("sessions"),
            count_distinct(USER_COL).alias("users"),
            *(count_if(name).alias(name) for name in outcomes),
        )
        .withColumn("conversion_rate", safe_divide("order_sessions", "sessions"))
    )


def summarize_outcomes_by_search_term(events: DataFrame) -> DataFrame:
    """Count sessions per normalized search term, and their outcomes strictly after the search."""
    session_events = events.filter(has_session())
    normalized_term = nullif(single_spaced(lower_trimmed("search_term")), lit(""))
    searches = (
        session_events.filter(has_event_name("view_search_results"))
        .groupBy(
            *SESSION_KEY, coalesce(normalized_term, lit(NOT_SET)).alias("search_term")
        )
        .agg(F.min(TIMESTAMP_COL).alias("searched"))
    )
    steps = SEARCH_OUTCOMES.values()
    latest_step_timestamps = (
        session_events.filter(has_event_name(*steps))
        .groupBy(*SESSION_KEY)
        .agg(
            *(
                F.max(when(has_event_name(step), col(TIMESTAMP_COL))).alias(step)
                for step in steps
            )
        )
    )
    outcome_aggs = [
        count_if(col(step) > col("searched")).alias(name)
        for name, step in SEARCH_OUTCOMES.items()
    ]
    return (
        lookup_join(searches, latest_step_timestamps, SESSION_KEY)
        .groupBy("search_term")
        .agg(
            count("*").alias("sessions"),
            count_distinct(USER_COL).alias("users"),
            *outcome_aggs,
        )
        .withColumn("conversion_rate", safe_divide("purchase_sessions", "sessions"))
    )


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each step of the ordered funnel from item view to purchase."""
    return compute_closed_funnel(read_events(spark, data_dir))


def funnel_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long sessions take from each step of the ordered funnel to the next."""
    return compute_time_to_step(read_events(spark, data_dir))


def seven_day_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's maximum funnel depth from list view to purchase in any 7-day window."""
    return find_deepest_funnel_runs(read_events(spark, data_dir))


def brand_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count carts, checkouts and orders by the brand and category of the products viewed."""
    return summarize_outcomes_by_brand(
        read_events(spark, data_dir),
        read_input(spark, data_dir, "brand_rules"),
        read_input(spark, data_dir, "category_rules"),
    )


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per site-search term with a later item view, cart add or purchase."""
    return summarize_outcomes_by_search_term(read_events(spark, data_dir))
