"""Item engagement report and its two row-level upstream tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode_outer,
    pmod,
    when,
    xxhash64,
)

from clickloom.facts.durations import derive_item_durations
from clickloom.functions.events import is_cart_source, has_event_name
from clickloom.operators.flatten import explode_items
from clickloom.operators.joins import lookup_join, repeat_rows
from clickloom.reports.items import explode_items_with_source
from clickloom.reports.run import Events, Report, ReportRun
from clickloom.settings import (
    DEFAULT_RUN_DATE,
    ENGAGED_CLICKS,
    ENGAGED_SECONDS,
    INFO_LINK_CLASSES,
)

SESSION_DAY_KEY = ("session_id", "date")
SESSION_ITEM_KEY = (*SESSION_DAY_KEY, "item_name", "item_category")

# Maximum number of salt buckets per session and item in the dwell time join.
DURATION_PARTS = 1024


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance heavily filtered rows to avoid writing one small file per input file."""
    return df.hint("rebalance")


def viewed_items(events: DataFrame) -> DataFrame:
    """Explode `view_item` events to one row per item; events without items yield a null item."""
    label_cols = ["item_name", "item_category"]
    items = explode_items(
        events.filter(has_event_name("view_item")), *label_cols, keep_empty=True
    )
    return _compact_partitions(
        items.select("date", "market_id", "session_id", *label_cols)
    )


def items_with_source(events: DataFrame) -> DataFrame:
    """Return item rows from any event with a non-null name, category and add-to-cart source."""
    label_cols = ["add_to_cart_type", "item_name", "item_category"]
    items = explode_items_with_source(events).dropna(subset=label_cols)
    return _compact_partitions(items.select("date", "session_id", *label_cols))


def engagement_rows(
    views: DataFrame, sources: DataFrame, durations: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Join each item view to every dwell time and source for the same session, date and item."""
    combinations = count_engagement_rows(views, sources, durations, interactions)
    return repeat_rows(combinations, col("copies")).drop("copies", "copy_number")


def count_engagement_rows(
    views: DataFrame, sources: DataFrame, durations: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return each session's `engagement_rows` with duplicates collapsed into a `copies` count.

    Views, sources and durations are pre-aggregated to distinct rows with counts to limit join
    fan-out. The number of dwell times is unbounded, so they are salted, and each view is
    replicated only to the salt buckets that its item uses.
    """

    def count_by(df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(count("*").alias(count_col))

    info_clicks = interactions.filter(col("link_classes") == INFO_LINK_CLASSES)
    known_sources = sources.filter(is_cart_source(ignore_case=False))

    joined_df = lookup_join(
        count_by(views, "views", *SESSION_ITEM_KEY, "market_id"),
        count_by(
            info_clicks.dropna(subset=SESSION_DAY_KEY),
            "info_link_clicks",
            *SESSION_DAY_KEY
        ),
        SESSION_DAY_KEY,
    )
    source_counts = count_by(
        known_sources, "sources", *SESSION_ITEM_KEY, "add_to_cart_type"
    )
    salted_durations = durations.dropna(subset=SESSION_ITEM_KEY).withColumn(
        "part", pmod(xxhash64("duration_seconds"), DURATION_PARTS)
    )
    salt_buckets = salted_durations.groupBy(*SESSION_ITEM_KEY).agg(
        collect_set("part").alias("parts")
    )
    for lookup_df in (source_counts.dropna(subset=SESSION_ITEM_KEY), salt_buckets):
        joined_df = lookup_join(joined_df, lookup_df, SESSION_ITEM_KEY)
    joined_df = lookup_join(
        joined_df.withColumn("part", explode_outer("parts")),
        count_by(
            salted_durations, "durations", *SESSION_ITEM_KEY, "part", "duration_seconds"
        ),
        [*SESSION_ITEM_KEY, "part"],
    )

    meets_min_duration = col("duration_seconds") >= ENGAGED_SECONDS
    is_engaged = meets_min_duration & (col("info_link_clicks") >= ENGAGED_CLICKS)
    return joined_df.fillna(
        {"info_link_clicks": 0, "sources": 1, "durations": 1}
    ).select(
        "date",
        "market_id",
        "item_name",
        "item_category",
        "add_to_cart_type",
        "duration_seconds",
        "info_link_clicks",
        when(is_engaged, 1).otherwise(0).alias("passed_filters_flag"),
        (col("views") * col("sources") * col("durations")).alias("copies"),
    )


ITEM_VIEW_ROWS = Report("item_view_rows", viewed_items, (Events.ANY_HOST,))
ITEM_CART_SOURCE_ROWS = Report(
    "item_cart_source_rows", items_with_source, (Events.ANY_HOST,)
)
ITEM_ENGAGEMENT = Report(
    "item_engagement",
    engagement_rows,
    (ITEM_VIEW_ROWS, ITEM_CART_SOURCE_ROWS, "item_durations", "item_interactions"),
)


def item_view_rows(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish every viewed item with its session and market, for the engagement report."""
    return ReportRun(spark, data_dir, run_date, output_dir).publish(ITEM_VIEW_ROWS)


def item_cart_source_rows(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish every item with an add-to-cart source, for the engagement report."""
    return ReportRun(spark, data_dir, run_date, output_dir).publish(
        ITEM_CART_SOURCE_ROWS
    )


def item_engagement(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    derive_durations: bool = False,
) -> DataFrame:
    """Publish both upstream tables, then flag views that meet dwell and info-click thresholds."""
    run = ReportRun(spark, data_dir, run_date, output_dir)
    if derive_durations:
        run.substitutes["item_durations"] = derive_item_durations(
            spark, data_dir, run.output.path
        )
    run.publish(ITEM_VIEW_ROWS)
    run.publish(ITEM_CART_SOURCE_ROWS)
    return run.build(ITEM_ENGAGEMENT)
