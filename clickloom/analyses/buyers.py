"""Buyer value analyses: post-registration revenue and RFM scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    nanvl,
)

from clickloom.functions.events import has_user, is_registration_step
from clickloom.functions.numbers import sum_money, sum_or_zero
from clickloom.operators.orders import deduplicate_orders
from clickloom.operators.ranking import with_quantile_scores
from clickloom.settings import REGISTRATION_COMPLETED, USER_COL
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events

FOLLOW_UP_DAYS = 30
BUYERS_WITHIN_DAYS = {
    "buyers_same_day": 0,
    "buyers_7d": 7,
    "buyers_30d": FOLLOW_UP_DAYS,
}
SCORE_LEVELS = 5
MAX_CENTS = 2**63 - 1


def summarize_post_registration_orders(events: DataFrame) -> DataFrame:
    """Aggregate users and their orders over the next 30 days by first registration date."""
    registrants = (
        events.filter(is_registration_step(REGISTRATION_COMPLETED) & has_user())
        .groupBy(USER_COL)
        .agg(F.min("date").alias("registration_date"))
    )
    daily_orders = (
        deduplicate_orders(events)
        .groupBy(col(USER_COL).alias("buyer"), "order_date")
        .agg(count("*").alias("orders"), sum_money("revenue").alias("revenue"))
    )
    days_to_order = datediff("order_date", "registration_date")
    join_condition = (col("buyer") == col(USER_COL)) & days_to_order.between(
        0, FOLLOW_UP_DAYS
    )
    buyer_aggs = [
        count_if(col("waited") <= days).alias(name)
        for name, days in BUYERS_WITHIN_DAYS.items()
    ]
    return (
        registrants.join(daily_orders, join_condition, "left")
        .groupBy(USER_COL, "registration_date")
        .agg(
            F.min(days_to_order).alias("waited"),
            F.sum("orders").alias("orders"),
            sum_money("revenue").alias("revenue"),
        )
        .groupBy("registration_date")
        .agg(
            count("*").alias("registered_users"),
            *buyer_aggs,
            sum_or_zero("orders").alias("orders_30d"),
            sum_money("revenue").alias("revenue_30d"),
        )
    )


def compute_rfm_scores(events: DataFrame) -> DataFrame:
    """Compute each buyer's recency, order count and spend, with a quintile score for each.

    Recency is relative to the latest event date. Ties get the same score. Spend is clamped to
    the range of `revenue_cents`, and NaN revenue is treated as zero.
    """
    amount = _clamp(nanvl("revenue", lit(0.0)), MAX_CENTS).cast("decimal(28,9)")
    cents = _clamp(F.sum(F.round(amount * 100)), MAX_CENTS).cast("bigint")
    last_date = events.select(F.max("date")).scalar()
    buyers = (
        deduplicate_orders(events)
        .groupBy(USER_COL)
        .agg(
            datediff(last_date, F.max("order_date")).alias("recency_days"),
            count("*").alias("orders"),
            cents.alias("revenue_cents"),
        )
    )
    rfm_metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "monetary_score": col("revenue_cents"),
    }
    return with_quantile_scores(materialize(buyers), rfm_metrics, SCORE_LEVELS)


def registration_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registration cohort's buyers within 0, 7 and 30 days, and 30-day revenue."""
    return summarize_post_registration_orders(read_events(spark, data_dir))


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend."""
    return compute_rfm_scores(read_events(spark, data_dir))


def _clamp(value: Column, limit: int) -> Column:
    return greatest(lit(-limit), least(value, lit(limit)))
