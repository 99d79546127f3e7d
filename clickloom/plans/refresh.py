"""Daily refresh job that rebuilds and publishes all dashboard reports."""

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clickloom.reports import (
    checkout,
    engagement,
    items,
    kpis,
    page_funnels,
    pages,
    segments,
    users,
)
from clickloom.reports.run import Report, ReportRun
from clickloom.session import run_concurrently
from clickloom.settings import DEFAULT_RUN_DATE, REPORT_START_DATES, LIVE_HOST
from clickloom.sources.folders import COMPRESSION_OPTIONS, scratch_folder
from clickloom.sources.inputs import validate_input_schemas, filter_shards_by_date

log = logging.getLogger(__name__)

REPORTS = (
    kpis.ALL_USERS_DAILY_KPIS,
    kpis.SEARCH_USERS_DAILY_KPIS,
    page_funnels.PRODUCT_PAGE_FUNNEL,
    page_funnels.CATEGORY_PAGE_FUNNEL,
    page_funnels.CATALOG_PAGE_FUNNEL,
    segments.SEGMENTED_FUNNEL,
    users.PURCHASE_FUNNEL_BY_MARKET,
    users.REGISTRATION_FUNNEL,
    users.ARPU_BY_SITE_SEARCH,
    checkout.CHECKOUT_ERROR_SESSIONS,
    checkout.CHECKOUT_ERROR_RECOVERY,
    pages.ADD_TO_CART_BY_PAGE,
    pages.PAGE_PERFORMANCE,
    pages.PAGE_PERFORMANCE_PARAM_SKU,
    items.ITEM_SOURCE_BY_MARKET,
    items.ITEM_CART_SESSIONS_BY_SOURCE,
    items.ITEM_METRICS_WITH_CART_SOURCE,
    items.ITEM_PERFORMANCE_BY_SOURCE,
    engagement.ITEM_VIEW_ROWS,
    engagement.ITEM_CART_SOURCE_ROWS,
    engagement.ITEM_ENGAGEMENT,
)

# Flattened event columns used by at least one report.
REPORT_COLUMNS = (
    "table_suffix",
    "date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "ga_session_id",
    "session_id",
    "hostname",
    "market_id",
    "priority_region",
    "page_location",
    "page_title",
    "registration_step",
    "is_checkout_error",
    "event_value",
    "transaction_id",
    "purchase_revenue",
    "items",
)


def publish_all_reports(run: ReportRun, force: bool, reports_at_once: int = 4) -> None:
    """Publish report tables in dependency order, skipping up-to-date ones unless `force` is set."""
    table_reports = [report for report in REPORTS if not report.is_view]
    pending = [report for report in table_reports if force or not run.is_stored(report)]
    log.info(
        "%d of %d tables to build for %s", len(pending), len(table_reports), run.label
    )

    with scratch_folder(run.spark) as scratch:
        if start_dates := [
            REPORT_START_DATES[r.name] for r in pending if r.name in REPORT_START_DATES
        ]:
            # All string parameters share one nested column, which every report would scan in full.
            # Stage the flattened events once so that each report benefits from column pruning.
            events_df = filter_shards_by_date(
                run.events, min(start_dates), run.run_date
            )
            run.events = scratch.keep(
                events_df.select(*REPORT_COLUMNS), **COMPRESSION_OPTIONS
            )
            run.stage_shared_steps(pending, scratch)
        while pending:
            blocked = [
                r for r in pending if any(source in pending for source in r.reads)
            ]
            ready = [report for report in pending if report not in blocked]
            run_concurrently(run.spark, run.publish, ready, reports_at_once)
            pending = blocked


def refresh_all_reports(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    host: str = LIVE_HOST,
    database: str | None = None,
    force: bool = False,
    reports_at_once: int = 4,
) -> DataFrame:
    """Publish all reports for a run date in dependency order and return their row counts.

    If a rebuild fails, the report's previous table is preserved. Rerunning with the same
    `output_dir` skips reports already stored for this run date, unless `force` is set.
    If `database` is given, each report is registered there by name for dashboards to query.
    """
    input_tables = {
        name for report in REPORTS for name in report.reads if isinstance(name, str)
    }
    validate_input_schemas(spark, data_dir, "web_events", *sorted(input_tables))
    run = ReportRun(spark, data_dir, run_date, output_dir, host)
    publish_all_reports(run, force, reports_at_once)
    if database:
        for report in REPORTS:
            run.register(report, database)

    def count_rows(report: Report) -> DataFrame:
        name_col = lit(report.name).alias("report")
        return run.read(report).select(name_col, count("*").alias("row_count"))

    return reduce(
        DataFrame.union, run_concurrently(spark, count_rows, REPORTS, reports_at_once)
    )


def register_published_reports(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Register each report published in `output_dir` as a temporary view of the same name."""
    run = ReportRun(spark, data_dir, output_dir=output_dir)
    for report in REPORTS:
        run.read(report).createOrReplaceTempView(report.name)
