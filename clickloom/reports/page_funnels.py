"""Daily funnels for sessions that viewed a product page, a category page, or either."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from clickloom.functions.numbers import sum_or_zero
from clickloom.functions.urls import (
    is_catalog_address,
    is_category_address,
    is_product_address,
)
from clickloom.operators.cohorts import (
    CART_STEPS,
    UrlPredicate,
    build_cohort_with_outcomes,
)
from clickloom.operators.counting import distinct_values
from clickloom.reports.run import Events, Report, ReportRun
from clickloom.settings import DEFAULT_RUN_DATE, LIVE_HOST, USER_COL


def compute_cohort_funnel(cohort: DataFrame) -> DataFrame:
    """Count daily users, sessions and funnel conversions for a cohort with outcome columns.

    If a session is in the cohort on multiple dates, its full outcome is attributed to each.
    """
    distinct_ids = distinct_values(
        cohort,
        ["date"],
        [USER_COL, "session_id"],
        *(bool_or(f"has_{step}").alias(step) for step in CART_STEPS),
        F.sum("transactions").alias("transactions"),
    )
    is_user = col(USER_COL).isNotNull()
    return distinct_ids.groupBy("date").agg(
        count(USER_COL).alias("total_users"),
        count("session_id").alias("total_sessions"),
        *(
            count_if(is_user & col(step)).alias(f"users_with_{step}")
            for step in CART_STEPS
        ),
        count_if(is_user & (col("transactions") > 0)).alias("users_with_transaction"),
        sum_or_zero(when(is_user, col("transactions"))).alias("total_transactions"),
    )


def page_funnel(events: DataFrame, rule: UrlPredicate) -> DataFrame:
    """Compute the daily funnel for sessions that viewed a page whose URL matches `rule`."""
    return compute_cohort_funnel(build_cohort_with_outcomes(events, rule))


def catalog_funnel(events: DataFrame) -> DataFrame:
    """Compute the daily funnel for catalog page sessions, using the dashboard's column names."""
    return page_funnel(events, is_catalog_address).withColumnsRenamed(
        {"total_users": "users_viewed_pdp", "total_sessions": "sessions_viewed_pdp"}
    )


PRODUCT_PAGE_FUNNEL = Report(
    "product_page_funnel",
    partial(page_funnel, rule=is_product_address),
    (Events.LIVE_SITE,),
)
CATEGORY_PAGE_FUNNEL = Report(
    "category_page_funnel",
    partial(page_funnel, rule=is_category_address),
    (Events.LIVE_SITE,),
)
CATALOG_PAGE_FUNNEL = Report("catalog_page_funnel", catalog_funnel, (Events.ANY_HOST,))


def product_page_funnel(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    host: str = LIVE_HOST,
) -> DataFrame:
    """Publish the daily purchase funnel for live-site sessions that viewed a product page."""
    return ReportRun(spark, data_dir, run_date, output_dir, host).publish(
        PRODUCT_PAGE_FUNNEL
    )


def category_page_funnel(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    host: str = LIVE_HOST,
) -> DataFrame:
    """Publish the daily purchase funnel for live-site sessions that viewed a category page."""
    return ReportRun(spark, data_dir, run_date, output_dir, host).publish(
        CATEGORY_PAGE_FUNNEL
    )


def catalog_page_funnel(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the daily funnel for sessions that viewed a category or product page on any host."""
    return ReportRun(spark, data_dir, run_date, output_dir).publish(CATALOG_PAGE_FUNNEL)
