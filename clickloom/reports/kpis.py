"""Daily traffic and funnel KPIs for all users and for site search users."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.events import has_transaction, has_event_name, step_flags
from clickloom.operators.counting import DistinctCount, distinct_counts, aggregate_flags
from clickloom.operators.joins import semi_join
from clickloom.reports.run import Events, Report, ReportRun
from clickloom.settings import DEFAULT_RUN_DATE, LIVE_HOST, USER_COL

KPI_EVENTS = ("add_to_cart", "view_cart", "begin_checkout")


def _kpi_flags() -> dict[str, Column]:
    return {**step_flags(*KPI_EVENTS), "has_transaction": has_transaction()}


def aggregate_session_days(events: DataFrame) -> DataFrame:
    """Aggregate events into KPI funnel step flags per date, user and session."""
    return aggregate_flags(events, ["date", USER_COL, "session_id"], _kpi_flags())


def compute_kpis(flagged_df: DataFrame) -> DataFrame:
    """Compute daily KPIs from rows with the `aggregate_session_days` columns; rows may repeat."""
    step_metrics = {
        f"users_with_{step}": DistinctCount(USER_COL, col(f"has_{step}"))
        for step in (*KPI_EVENTS, "transaction")
    }
    counts = distinct_counts(
        flagged_df,
        ["date"],
        total_users=DistinctCount(USER_COL),
        sessions=DistinctCount("session_id"),
        **step_metrics,
    )
    return counts.withColumnRenamed("date", "event_date")


def daily_kpis(events: DataFrame) -> DataFrame:
    """Count daily users, sessions and users per funnel step. Steps may occur in any order."""
    return compute_kpis(events.withColumns(_kpi_flags()))


def searcher_session_days(events: DataFrame) -> DataFrame:
    """Return `aggregate_session_days` rows for users who searched at any time on the same date."""
    searches = events.filter(has_event_name("view_search_results"))
    return semi_join(aggregate_session_days(events), searches, [USER_COL, "date"])


def searcher_kpis(events: DataFrame) -> DataFrame:
    """Compute daily KPIs for users who searched on that date."""
    return compute_kpis(searcher_session_days(events))


ALL_USERS_DAILY_KPIS = Report("all_users_daily_kpis", daily_kpis, (Events.LIVE_SITE,))
SEARCH_USERS_DAILY_KPIS = Report(
    "search_users_daily_kpis", searcher_kpis, (Events.LIVE_SITE,)
)


def all_users_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    host: str = LIVE_HOST,
) -> DataFrame:
    """Publish the live site's daily users, sessions and users per funnel step."""
    return ReportRun(spark, data_dir, run_date, output_dir, host).publish(
        ALL_USERS_DAILY_KPIS
    )


def search_users_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    host: str = LIVE_HOST,
) -> DataFrame:
    """Publish daily KPIs for each day's site search users, for comparison with all users."""
    return ReportRun(spark, data_dir, run_date, output_dir, host).publish(
        SEARCH_USERS_DAILY_KPIS
    )
