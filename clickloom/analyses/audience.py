"""Multi-day distinct user counts, which can't be derived by summing daily counts."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from clickloom.facts.users import resolve_customer_identities
from clickloom.functions.events import (
    has_transaction,
    has_user,
    has_event_name,
    session_key,
    step_flags,
    valid_transaction,
)
from clickloom.functions.numbers import safe_divide, sum_or_zero
from clickloom.functions.times import month_start, week_start
from clickloom.operators.counting import (
    DistinctCount,
    distinct_counts,
    distinct_values,
    aggregate_flags,
)
from clickloom.settings import ACTIVITY_EVENTS, NOT_SET, PURCHASE_STAGES, USER_COL
from clickloom.sources.inputs import read_events

CUBE_DIMENSIONS = ("month", "market_id", "priority_region")
ACTIVE_WINDOW_DAYS = (1, 7, 28)


def build_distinct_count_cube(events: DataFrame) -> DataFrame:
    """Compute exact distinct counts for every grouping set; rolled-up dimensions are null.

    IDs are deduplicated at the finest grain before being expanded to the coarser grouping sets.
    """
    id_cols = [USER_COL, "session", "transaction"]
    steps = {
        "atc_users": has_event_name("add_to_cart"),
        "checkout_users": has_event_name("begin_checkout"),
        "purchase_users": has_transaction(),
    }
    derived_cols = {
        "month": month_start("date"),
        "session": session_key(":"),
        "transaction": valid_transaction(),
    }
    hits = events.withColumns({**derived_cols, **steps}).fillna(
        NOT_SET, CUBE_DIMENSIONS[1:]
    )

    flag_aggs = [bool_or(step).alias(step) for step in steps]
    grouping_sets = [
        [*dimensions, *id_cols]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dimensions in combinations(CUBE_DIMENSIONS, size)
    ]
    return (
        distinct_values(hits, CUBE_DIMENSIONS, id_cols, *flag_aggs)
        .groupingSets(grouping_sets, *CUBE_DIMENSIONS, *id_cols)
        .agg(*flag_aggs)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            count(USER_COL).alias("total_users"),
            count("session").alias("sessions"),
            *(count(when(col(step), col(USER_COL))).alias(step) for step in steps),
            count("transaction").alias("transactions"),
        )
    )


def count_active_users(events: DataFrame) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active users for every day in the events' date range.

    Each day counts a user once, by their most recent active date. It is therefore enough to
    count users by active date and gap to their next activity. Only those pre-aggregated counts
    are exploded over the following days, not the per-user rows.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    gap_days = datediff(
        lead("date").over(Window.partitionBy(USER_COL).orderBy("date")), "date"
    )
    gap_counts = (
        events.filter(has_event_name(*ACTIVITY_EVENTS) & has_user())
        .select(USER_COL, "date")
        .distinct()
        .select("date", least(gap_days, lit(max_window_days)).alias("days"))
        .groupBy("date", "days")
        .count()
    )
    recency_counts = gap_counts.withColumn(
        "days_ago", explode(sequence(lit(0), col("days") - 1))
    ).select(date_add("date", "days_ago").alias("date"), "days_ago", "count")

    date_spine = events.select(
        explode(sequence(F.min("date"), F.max("date"))).alias("date")
    )
    active_user_aggs = [
        sum_or_zero(when(col("days_ago") < days, col("count"))).alias(f"active_{days}d")
        for days in ACTIVE_WINDOW_DAYS
    ]
    return (
        date_spine.join(recency_counts, "date", "left")
        .groupBy("date")
        .agg(*active_user_aggs)
        .withColumn(
            "stickiness", safe_divide("active_1d", f"active_{max_window_days}d")
        )
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Count returning and buying users per week for each weekly cohort of new users."""
    user_weeks = aggregate_flags(
        events.filter(has_user()),
        [USER_COL, week_start("date").alias("week")],
        {"bought": has_event_name("purchase")},
    )
    week_number = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_counts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(USER_COL))
        )
        .groupBy("cohort_week", week_number.alias("week_number"))
        .agg(
            count("*").alias("returning_users"),
            count_if("bought").alias("buying_users"),
        )
    )
    # Every user is active in their cohort's first week, so the maximum is the cohort size.
    cohort_users = F.max("returning_users").over(Window.partitionBy("cohort_week"))
    return cohort_counts.select(
        "cohort_week",
        "week_number",
        cohort_users.alias("cohort_users"),
        "returning_users",
        "buying_users",
        safe_divide("returning_users", cohort_users).alias("retention"),
    )


def count_customers_by_stage(events: DataFrame) -> DataFrame:
    """Count monthly browsers, resolved customers, and customers at each funnel stage."""
    browser_months = aggregate_flags(
        events.filter(has_user()),
        [USER_COL, month_start("date").alias("month")],
        step_flags(*PURCHASE_STAGES),
    )
    stage_counts = {
        f"{stage}_customers": DistinctCount("customer_key", col(f"has_{stage}"))
        for stage in PURCHASE_STAGES
    }
    return distinct_counts(
        browser_months.join(
            resolve_customer_identities(events).select(USER_COL, "customer_key"),
            USER_COL,
        ),
        ["month"],
        browsers=DistinctCount(USER_COL),
        customers=DistinctCount("customer_key"),
        **stage_counts,
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users, sessions and buyers in a cube over month, market and region."""
    return build_distinct_count_cube(read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, 7-day and 28-day active users and stickiness for every calendar day."""
    return count_active_users(read_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and buyer counts for each weekly cohort of new users."""
    return compute_weekly_retention(read_events(spark, data_dir))


def customer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly purchase funnel, counting each customer once across browsers."""
    return count_customers_by_stage(read_events(spark, data_dir))
