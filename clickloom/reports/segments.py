"""Long-format dashboard table of funnel users per site segment, market, product and page."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from clickloom.functions.events import has_transaction, has_event_name
from clickloom.functions.urls import (
    OVERALL_SEGMENT,
    SECTION_SEGMENTS,
    page_path,
    segment_flags,
)
from clickloom.operators.counting import distinct_values
from clickloom.operators.product_labels import (
    PAGE_EVENTS,
    max_label_aggregates,
    with_join_key,
    with_product_labels,
)
from clickloom.reports.run import Events, Report, ReportRun
from clickloom.settings import DEFAULT_RUN_DATE, LIVE_HOST, NOT_SET, USER_COL

SEGMENT_EVENTS = (
    *PAGE_EVENTS,
    "view_search_results",
    "view_cart",
    "begin_checkout",
    "purchase",
)

SEGMENTS = (OVERALL_SEGMENT, *SECTION_SEGMENTS.values())

VISIT_KEY = ("session_id", USER_COL, "date")
FILTER_COLUMNS = (
    "market_id",
    "priority_region",
    "line_of_business",
    "product_class",
    "super_class",
    "item_sku",
)
PAGE_KEY = ("page_title", "page_location")
LABEL_COLUMNS = (*FILTER_COLUMNS, *PAGE_KEY)
FUNNEL_STEP_FLAGS = {
    "atc_users": "added",
    "checkout_users": "began_checkout",
    "purchase_users": "ordered",
}
VISIT_LEVEL_COLUMNS = (
    "date",
    "market_id",
    "priority_region",
    *PAGE_KEY,
    "segments",
    *FUNNEL_STEP_FLAGS.values(),
)


def build_labelled_visits(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per visit (a session on one date), with one value per label.

    Product labels come from all items the session logged on the visit's pages, across all dates.
    `segments` is a bitmask in which bit n is set if the visit had an event in `SEGMENTS[n]`.
    """
    segment_matches = segment_flags(col("path"))
    step_conditions = (
        has_event_name("add_to_cart"),
        has_event_name("begin_checkout"),
        has_transaction(),
    )
    bitmask = sum(
        segment_matches[segment].cast("int") * 2**n
        for n, segment in enumerate(SEGMENTS)
    )
    labelled_events = (
        with_product_labels(
            with_join_key(events.filter(has_event_name(*SEGMENT_EVENTS)))
        )
        .withColumn("path", page_path(col("page_location")))
        .withColumns(
            {
                "segments": bitmask,
                **dict(zip(FUNNEL_STEP_FLAGS.values(), step_conditions)),
            }
        )
    )
    agg_exprs = [
        *max_label_aggregates(*LABEL_COLUMNS),
        bit_or("segments").alias("segments"),
        *(bool_or(step).alias(step) for step in FUNNEL_STEP_FLAGS.values()),
    ]

    # Emit each event twice: for its visit, and (product labels only) for its page across dates.
    is_page = col("is_page")
    visits_and_pages = (
        labelled_events.withColumn("is_page", explode(lit([False, True])))
        .withColumns({"join_key": when(is_page, col("join_key")), "day": col("date")})
        .withColumns({name: when(~is_page, col(name)) for name in VISIT_LEVEL_COLUMNS})
        .groupBy(*VISIT_KEY, "join_key")
        .agg(*agg_exprs, collect_set("day").alias("days"))
    )
    return (
        visits_and_pages.filter("date IS NOT NULL OR size(days) > 1")
        .withColumn("date", explode("days"))
        .groupBy(*VISIT_KEY)
        .agg(*agg_exprs)
        .fillna(NOT_SET, LABEL_COLUMNS)
    )


def funnel_by_segment(events: DataFrame) -> DataFrame:
    """Count users, sessions and users per funnel step for each combination of dashboard filters.

    The segment bitmask is exploded into rows only after users and sessions are deduplicated.
    """
    bitmask = col("segments")
    distinct_ids = distinct_values(
        build_labelled_visits(events),
        ["date", *LABEL_COLUMNS],
        [USER_COL, "session_id"],
        bit_or(bitmask).alias("segments"),
        *(
            bit_or(when(col(step), bitmask)).alias(step)
            for step in FUNNEL_STEP_FLAGS.values()
        ),
    )

    def in_segment(bitmask_col: str) -> Column:
        return bit_get(bitmask_col, col("bit")) == 1

    return (
        distinct_ids.select(
            "*", posexplode(lit(list(SEGMENTS))).alias("bit", "segment")
        )
        .filter(in_segment("segments"))
        .groupBy("date", *FILTER_COLUMNS, "segment", *PAGE_KEY)
        .agg(
            count(USER_COL).alias("total_users"),
            count("session_id").alias("sessions"),
            *(
                count(when(in_segment(step), col(USER_COL))).alias(name)
                for name, step in FUNNEL_STEP_FLAGS.items()
            ),
        )
    )


SEGMENTED_FUNNEL = Report("segmented_funnel", funnel_by_segment, (Events.LIVE_SITE,))


def segmented_funnel(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    host: str = LIVE_HOST,
) -> DataFrame:
    """Publish the funnel for six overlapping site segments by market, region, product and page."""
    return ReportRun(spark, data_dir, run_date, output_dir, host).publish(
        SEGMENTED_FUNNEL
    )
