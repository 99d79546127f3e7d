"""Session cohorts defined by page views, and their cart and purchase outcomes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count_distinct, inline, struct, when

from clickloom.functions.events import (
    has_session,
    has_transaction,
    is_page_view,
    has_event_name,
    step_flags,
    valid_transaction,
)
from clickloom.functions.urls import is_variation_link
from clickloom.operators.counting import aggregate_flags
from clickloom.operators.joins import salted_lookup_join
from clickloom.settings import PAGE_VIEW_EVENTS, USER_COL

UrlPredicate = Callable[[Column], Column]

CART_STEPS = ("view_cart", "add_to_cart", "begin_checkout")


def is_matching_page_view(rule: UrlPredicate) -> Column:
    """Check whether the event is a page view matching `rule`, excluding variation switches."""
    url = col("page_location")
    return is_page_view() & rule(url) & ~is_variation_link(url)


def build_page_cohort(events: DataFrame, rule: UrlPredicate) -> DataFrame:
    """Return one row per date, user and session with a matching page view. Null IDs are kept."""
    return (
        events.filter(is_matching_page_view(rule))
        .select("date", USER_COL, "session_id")
        .distinct()
    )


def compute_session_outcomes(events: DataFrame) -> DataFrame:
    """Compute cart step flags and order counts across all dates for sessions with any outcome."""
    return _aggregate_outcomes(events.filter(_is_outcome()), ["session_id"])


def build_cohort_with_outcomes(events: DataFrame, rule: UrlPredicate) -> DataFrame:
    """Compute `build_page_cohort` and `with_outcomes` on the same events in one scan, with no join.

    Each session's cohort rows, at most one per date and user, are collected in the same
    aggregation as its outcomes. Page views without a session are grouped by user.
    """
    in_session = col("session_id").isNotNull()
    relevant_events = events.filter(is_matching_page_view(rule) | _is_outcome()).select(
        "session_id",
        "event_name",
        when(~in_session, col(USER_COL)).alias("loner"),
        when(in_session, col("transaction_id")).alias("transaction_id"),
        when(is_matching_page_view(rule), struct("date", USER_COL)).alias("entry"),
    )
    sessions = _aggregate_outcomes(
        relevant_events, ["session_id", "loner"], collect_set("entry").alias("entries")
    )
    return sessions.select(inline("entries"), "*").drop("entries", "loner")


def with_outcomes(cohort: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join session outcomes to the cohort. Rows without a session get 0 orders and false flags."""
    defaults = {"transactions": 0, **{f"has_{step}": False for step in CART_STEPS}}
    return salted_lookup_join(
        cohort, outcomes, ["session_id"], scatter=USER_COL
    ).fillna(defaults)


def _is_outcome() -> Column:
    is_order_event = has_event_name(*PAGE_VIEW_EVENTS, "purchase") & has_transaction()
    return (has_event_name(*CART_STEPS) | is_order_event) & has_session()


def _aggregate_outcomes(
    events: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    transactions = count_distinct(valid_transaction()).alias("transactions")
    return aggregate_flags(
        events, keys, step_flags(*CART_STEPS), transactions, *aggregates
    )
