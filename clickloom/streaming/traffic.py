"""Streaming traffic metrics: daily KPIs and hourly views per category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, timestamp_micros, unix_micros

from clickloom.functions.events import is_page_view, has_event_name, on_host
from clickloom.functions.times import HOUR, floor_to, month_start, utc_week, week_start
from clickloom.operators.page_labels import with_category
from clickloom.reports.kpis import compute_kpis, aggregate_session_days
from clickloom.settings import LIVE_HOST, TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import Folder, resolve_output_folder, scratch_folder
from clickloom.sources.inputs import read_input
from clickloom.sources.tables import PartitionedTable
from clickloom.streaming.live_table import (
    SMALL_STATE_CONF,
    LiveTable,
    read_event_stream,
    create_upsert_table,
)


def live_daily_kpis(events: DataFrame, folder: Folder) -> LiveTable:
    """Recompute KPIs for the dates in each micro-batch from an append-only session log.

    Exact distinct counts require every ID. The log holds one narrow row per batch, date and
    session. Duplicate rows from a replayed batch don't affect distinct counts.
    """

    def build_session_days(events_df: DataFrame) -> DataFrame:
        return aggregate_session_days(events_df).withColumn("week", week_start("date"))

    def build_daily_kpis(session_days_df: DataFrame) -> DataFrame:
        return compute_kpis(session_days_df).withColumn(
            "month", month_start("event_date")
        )

    session_log = PartitionedTable(
        folder / "sightings", build_session_days(events).schema, "week", ["date"]
    )
    kpi_table = PartitionedTable(
        folder / "table", build_daily_kpis(build_session_days(events)).schema, "month"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        session_log.append(batch_df)
        week_by_date = dict(batch_df.select("date", "week").distinct().collect())
        session_days_df = session_log.read(set(week_by_date.values())).filter(
            col("date").isin(list(week_by_date))
        )
        with scratch_folder(folder.spark) as scratch:
            kpi_table.upsert(
                scratch.keep(build_daily_kpis(session_days_df)), ["event_date"]
            )

    return LiveTable(
        folder,
        events.select("date", USER_COL, "session_id", "event_name", "transaction_id"),
        condense=build_session_days,
        update=process_batch,
        read=lambda: kpi_table.read().drop("month"),
    )


def live_category_traffic(
    events: DataFrame, category_rules: DataFrame, folder: Folder
) -> LiveTable:
    """Count page views and cart additions, keeping one state row per hour and category."""
    categorized_df = with_category(
        events.filter(is_page_view() | has_event_name("add_to_cart")), category_rules
    )
    keys = ["hour_start", "master_category", "category_lookup"]
    hourly_counts_df = (
        categorized_df.withColumn(
            "hour_start", timestamp_micros(floor_to(TIMESTAMP_COL, HOUR))
        )
        .groupBy(*keys)
        .agg(
            count_if(is_page_view()).alias("page_views"),
            count_if(has_event_name("add_to_cart")).alias("cart_additions"),
        )
    )
    week = utc_week(unix_micros("hour_start"))
    return create_upsert_table(
        folder, hourly_counts_df, keys, "week", week, SMALL_STATE_CONF
    )


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    host: str = LIVE_HOST,
) -> DataFrame:
    """Incrementally update the live site's daily KPIs from new events, including provisional rows."""
    events = read_event_stream(spark, data_dir, files_per_batch).filter(on_host(host))
    return live_daily_kpis(
        events, resolve_output_folder(spark, output_dir) / "daily_kpis"
    ).catch_up()


def stream_category_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update hourly page views and cart additions per category from new events."""
    return live_category_traffic(
        read_event_stream(spark, data_dir, files_per_batch),
        read_input(spark, data_dir, "category_rules"),
        resolve_output_folder(spark, output_dir) / "category_traffic",
    ).catch_up()
