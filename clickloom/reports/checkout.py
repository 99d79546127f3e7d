"""Reports on checkout errors and whether affected users go on to purchase."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from clickloom.functions.events import has_event_name, step_flags
from clickloom.operators.counting import aggregate_flags
from clickloom.reports.run import Events, Report, ReportRun
from clickloom.settings import DEFAULT_RUN_DATE, TIMESTAMP_COL, USER_COL

CHECKOUT_STEPS = ("begin_checkout", "add_payment_info", "purchase")


def checkout_outcomes(events: DataFrame) -> DataFrame:
    """Count checkout sessions, and those with an error, payment or purchase, per date and market.

    Sessions are identified by `ga_session_id` alone, so users sharing an ID count as one session.
    """
    is_error = col("is_checkout_error")
    # Other events only keep their date and market in the output, so group them under a null ID.
    checkout_session_id = when(
        has_event_name(*CHECKOUT_STEPS) | is_error, col("ga_session_id")
    )
    sessions = aggregate_flags(
        events,
        ["market_id", "date", checkout_session_id.alias("number")],
        {**step_flags(*CHECKOUT_STEPS), "has_error": is_error},
    )
    began_checkout = col("number").isNotNull() & col("has_begin_checkout")
    return sessions.groupBy("market_id", "date").agg(
        count_if(began_checkout).alias("total_checkout_sessions"),
        count_if(began_checkout & col("has_error")).alias("sessions_with_error"),
        count_if(began_checkout & col("has_add_payment_info")).alias(
            "sessions_with_payment_info"
        ),
        count_if(began_checkout & col("has_purchase")).alias("sessions_with_purchase"),
    )


def first_checkout_errors(events: DataFrame) -> DataFrame:
    """Return each user's first checkout error and whether they purchased strictly after it.

    Comparing against the user's last purchase takes a single aggregation and avoids a join.
    Timestamp ties are broken by market (nulls last), then by date.
    """
    is_error = col("is_checkout_error")
    is_purchase = has_event_name("purchase")
    error_sort_key = struct(
        TIMESTAMP_COL, col("market_id").isNull(), "market_id", "date"
    )
    users = (
        events.filter(is_error | is_purchase)
        .groupBy(USER_COL)
        .agg(
            F.min(when(is_error, error_sort_key)).alias("first"),
            F.max(when(is_purchase, col(TIMESTAMP_COL))).alias("last_purchase"),
        )
    )
    first_error = col("first")
    return users.filter(first_error.isNotNull()).select(
        USER_COL,
        first_error["date"].alias("first_error_date"),
        first_error[TIMESTAMP_COL].alias("first_error_timestamp"),
        first_error["market_id"].alias("market_id"),
        coalesce(col("last_purchase") > first_error[TIMESTAMP_COL], lit(False)).alias(
            "recovered"
        ),
    )


def recovery_by_first_error(events: DataFrame) -> DataFrame:
    """Count affected and recovered users by the date and market of their first checkout error."""
    return (
        first_checkout_errors(events)
        .groupBy("first_error_date", "market_id")
        .agg(
            count(USER_COL).alias("total_users_with_error"),
            count(when(col("recovered"), col(USER_COL))).alias("recovered_users"),
        )
    )


CHECKOUT_ERROR_SESSIONS = Report(
    "checkout_error_sessions", checkout_outcomes, (Events.ANY_HOST,)
)
CHECKOUT_ERROR_RECOVERY = Report(
    "checkout_error_recovery", recovery_by_first_error, (Events.ANY_HOST,)
)


def checkout_error_sessions(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish daily checkout, error, payment and purchase session counts per market."""
    return ReportRun(spark, data_dir, run_date, output_dir).publish(
        CHECKOUT_ERROR_SESSIONS
    )


def checkout_error_recovery(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish daily counts of users with a first checkout error and those who later purchased."""
    return ReportRun(spark, data_dir, run_date, output_dir).publish(
        CHECKOUT_ERROR_RECOVERY
    )
