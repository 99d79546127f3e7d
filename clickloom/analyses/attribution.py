"""Attribution of purchases and cart adds to add-to-cart sources, pages and site sections."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    struct,
    when,
)

from clickloom.analyses.journeys import get_section_views
from clickloom.functions.events import (
    has_session,
    has_user,
    is_page_view,
    has_event_name,
)
from clickloom.functions.times import DAY, SECOND
from clickloom.functions.urls import page_path
from clickloom.operators.flatten import identified_items
from clickloom.operators.joins import lookup_join
from clickloom.operators.orders import ORDER_KEY, filter_order_events
from clickloom.operators.timeline import (
    join_as_of_backward,
    sliced,
    with_next,
    with_previous,
)
from clickloom.settings import NOT_SET, SESSION_KEY, TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import materialize, scratch_folder
from clickloom.sources.inputs import read_events

NO_CART = "(no cart)"
WON, LOST = "Won", "Lost"
CREDIT_SCHEMA = pa.schema(
    {
        "section": pa.string(),
        "win_probability": pa.float64(),
        "removal_effect": pa.float64(),
        "credit_share": pa.float64(),
    }
)


def attribute_orders_to_last_cart_add(
    events: DataFrame, lookback: int = 30 * DAY
) -> DataFrame:
    """Match each ordered item to the buyer's latest cart add of that item within `lookback`."""
    order_items = (
        identified_items(filter_order_events(events), "quantity", "price")
        .groupBy(*ORDER_KEY, "item_id")
        .agg(
            F.min(TIMESTAMP_COL).alias(TIMESTAMP_COL),
            F.max(col("quantity") * col("price")).alias("revenue"),
        )
    )
    cart_adds = (
        identified_items(
            events.filter(has_event_name("add_to_cart") & has_user()),
            "add_to_cart_type",
        )
        .groupBy(USER_COL, "item_id", TIMESTAMP_COL)
        .agg(coalesce(F.max(lower("add_to_cart_type")), lit(NOT_SET)).alias("source"))
    )
    cart = col("cart")
    in_lookback = col(TIMESTAMP_COL) - cart[TIMESTAMP_COL] <= lookback
    return join_as_of_backward(
        materialize(order_items), cart_adds, [USER_COL, "item_id"], "cart"
    ).select(
        *ORDER_KEY,
        "item_id",
        col(TIMESTAMP_COL).alias("purchase_timestamp"),
        "revenue",
        when(in_lookback, cart[TIMESTAMP_COL]).alias("cart_timestamp"),
        when(in_lookback, cart["source"]).otherwise(NO_CART).alias("add_to_cart_type"),
    )


def count_cart_adds_by_previous_page(events: DataFrame) -> DataFrame:
    """Count cart adds by the last different page viewed strictly earlier in the session.

    Uses the latest page view, unless it has the same path as the cart add. In that case it
    falls back to the view just before the session's most recent page change.
    """
    is_view = col("is_view")
    path = col("path")
    last_view = col("last_view")
    hits = events.filter(
        (is_page_view() | has_event_name("add_to_cart")) & has_session()
    ).select(
        *SESSION_KEY,
        TIMESTAMP_COL,
        is_page_view().alias("is_view"),
        page_path(col("page_location")).alias("path"),
    )
    tiebreakers = ["is_view", "path"]
    other_page_view = when(last_view["path"] != path, last_view)
    view = when(is_view, struct(TIMESTAMP_COL, path))
    timeline = with_previous(
        sliced(hits.distinct(), SESSION_KEY),
        SESSION_KEY,
        view,
        "last_view",
        tiebreakers,
    )
    timeline = with_previous(
        timeline, SESSION_KEY, when(is_view, other_page_view), "last_left", tiebreakers
    )

    attributed_view = col("leading")
    return (
        timeline.filter(~is_view)
        .withColumn("leading", coalesce(other_page_view, "last_left"))
        .groupBy(attributed_view["path"].alias("leading_path"))
        .agg(
            count("*").alias("additions"),
            count_distinct(*SESSION_KEY).alias("sessions"),
            (avg(col(TIMESTAMP_COL) - attributed_view[TIMESTAMP_COL]) / SECOND).alias(
                "mean_seconds"
            ),
        )
    )


def compute_markov_attribution(events: DataFrame) -> DataFrame:
    """Compute each section's share of purchases from a Markov chain of section transitions.

    Spark counts the transitions up to each session's first purchase. Only those counts, at most
    five sections by seven next states, are collected to the driver to solve the chain.
    """
    spark = events.sparkSession
    with scratch_folder(spark) as scratch:
        conversions = scratch.keep(
            events.filter(has_event_name("purchase") & has_session())
            .groupBy(*SESSION_KEY)
            .agg(F.min(TIMESTAMP_COL).alias("won_at"))
        )
        converted_at = col("won_at")
        next_view = col("following")
        views = with_next(
            get_section_views(events),
            SESSION_KEY,
            struct(TIMESTAMP_COL, "section"),
            "following",
            ties=["path"],
        )
        next_state = (
            when(converted_at.isNull(), coalesce(next_view["section"], lit(LOST)))
            .when(next_view[TIMESTAMP_COL] <= converted_at, next_view["section"])
            .otherwise(WON)
        )
        transition_counts = (
            lookup_join(views, conversions, SESSION_KEY)
            .filter(converted_at.isNull() | (col(TIMESTAMP_COL) <= converted_at))
            .groupBy("section", next_state)
            .count()
        )
        attribution = _solve_markov_chain(
            {(a, b): n for a, b, n in transition_counts.collect()}, conversions.count()
        )
    return spark.createDataFrame(attribution)


def _solve_markov_chain(
    transition_counts: dict[tuple[str, str], int], converted_sessions: int
) -> pa.Table:
    sections = sorted({section for section, _ in transition_counts})
    if not sections:
        return CREDIT_SCHEMA.empty_table()
    counts = np.array(
        [
            [transition_counts.get((a, b), 0) for b in (*sections, WON, LOST)]
            for a in sections
        ]
    )
    view_counts = counts.sum(axis=1)
    transition_matrix = counts / view_counts[:, None]

    # Fundamental matrix: entry (a, b) is the expected visits to b from a, counting the start state.
    expected_visits = np.linalg.inv(np.eye(len(sections)) - transition_matrix[:, :-2])
    conversion_probs = np.clip(expected_visits @ transition_matrix[:, -2], 0, 1)
    # Sessions reaching a section = its view count / the expected visits to it once reached.
    section_conversions = view_counts / expected_visits.diagonal() * conversion_probs

    def normalize_by(total: float) -> list[float | None]:
        return [
            conversions / total if total else None
            for conversions in section_conversions
        ]

    columns = [
        sections,
        conversion_probs,
        normalize_by(converted_sessions),
        normalize_by(section_conversions.sum()),
    ]
    return pa.table(columns, schema=CREDIT_SCHEMA)


def purchase_source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchased item to its last add-to-cart source, across sessions."""
    return attribute_orders_to_last_cart_add(read_events(spark, data_dir))


def cart_page_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each cart add to the last different page viewed in its session."""
    return count_cart_adds_by_previous_page(read_events(spark, data_dir))


def markov_section_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to site sections by their Markov chain removal effect."""
    return compute_markov_attribution(read_events(spark, data_dir))
