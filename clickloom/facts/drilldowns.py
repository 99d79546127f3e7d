"""Row-level drill-downs into report metrics, using each report's own date window."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.events import has_user
from clickloom.functions.urls import is_product_address
from clickloom.operators.cohorts import (
    build_page_cohort,
    compute_session_outcomes,
    with_outcomes,
)
from clickloom.reports.checkout import CHECKOUT_ERROR_RECOVERY, first_checkout_errors
from clickloom.reports.items import ITEM_CART_SESSIONS_BY_SOURCE, session_additions
from clickloom.reports.kpis import SEARCH_USERS_DAILY_KPIS, searcher_session_days
from clickloom.reports.page_funnels import PRODUCT_PAGE_FUNNEL
from clickloom.reports.run import ReportRun
from clickloom.settings import DEFAULT_RUN_DATE, LIVE_HOST


def product_page_sessions(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    host: str = LIVE_HOST,
) -> DataFrame:
    """List the sessions in each date's product-page funnel, with their outcomes."""

    def build_cohort_sessions(events: DataFrame) -> DataFrame:
        return with_outcomes(
            build_page_cohort(events, is_product_address),
            compute_session_outcomes(events),
        )

    drilldown = replace(PRODUCT_PAGE_FUNNEL, transform=build_cohort_sessions)
    return ReportRun(spark, data_dir, run_date, host=host).build(drilldown)


def search_user_sessions(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    host: str = LIVE_HOST,
) -> DataFrame:
    """List the sessions in the daily search user KPIs, with their completed funnel steps."""
    drilldown = replace(SEARCH_USERS_DAILY_KPIS, transform=searcher_session_days)
    return ReportRun(spark, data_dir, run_date, host=host).build(drilldown)


def checkout_error_users(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the users in the error recovery report, with their first error and its outcome."""
    drilldown = replace(CHECKOUT_ERROR_RECOVERY, transform=first_checkout_errors)
    return ReportRun(spark, data_dir, run_date).build(drilldown).filter(has_user())


def item_cart_session_rows(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List add-to-cart sessions, once per item and recognised cart source."""
    drilldown = replace(ITEM_CART_SESSIONS_BY_SOURCE, transform=session_additions)
    return ReportRun(spark, data_dir, run_date).build(drilldown)
