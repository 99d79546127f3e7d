"""User fact tables: daily activity, first errors and cross-browser identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    nullif,
    struct,
)

from clickloom.functions.events import (
    has_user,
    in_daily_shard,
    is_registration_step,
    has_event_name,
)
from clickloom.functions.numbers import sum_money, sum_or_zero
from clickloom.functions.times import SECOND
from clickloom.operators.counting import aggregate_flags
from clickloom.operators.flatten import explode_param
from clickloom.operators.graphs import connected_components
from clickloom.operators.joins import lookup_join
from clickloom.operators.timeline import join_as_of_forward
from clickloom.settings import (
    ACTIVITY_EVENTS,
    REGISTRATION_COMPLETED,
    TIMESTAMP_COL,
    USER_COL,
)
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events


def build_user_days(events: DataFrame) -> DataFrame:
    """Aggregate events by date and user. Duplicate rows count toward `events` and `revenue`."""
    user_days = aggregate_flags(
        events.filter(has_user()),
        [USER_COL, "date"],
        {
            "is_active": has_event_name(*ACTIVITY_EVENTS),
            "did_search": has_event_name("view_search_results"),
            "did_register": is_registration_step(REGISTRATION_COMPLETED),
        },
        coalesce(F.max("market_id"), lit("N/A")).alias("market_id"),
        count("*").alias("events"),
        count_distinct("ga_session_id").alias("sessions"),
        sum_money("if(event_name = 'purchase', purchase_revenue, NULL)").alias(
            "revenue"
        ),
    )
    return user_days.select(col("date").alias("event_date"), "*").drop("date")


def get_first_errors(events: DataFrame) -> DataFrame:
    """Return the first error per user and error ID, joined to the user's next purchase, if any."""
    user_events = events.filter(has_user())
    first_error = F.min(struct(TIMESTAMP_COL, col("market_id").isNull(), "market_id"))
    errors = (
        explode_param(user_events, "error_id")
        .groupBy(USER_COL, "error_id")
        .agg(
            first_error[TIMESTAMP_COL].alias(TIMESTAMP_COL),
            first_error["market_id"].alias("market_id"),
            count_distinct(TIMESTAMP_COL).alias("occurrences"),
        )
    )
    purchases = (
        user_events.filter(has_event_name("purchase"))
        .select(USER_COL, TIMESTAMP_COL)
        .distinct()
    )
    return join_as_of_forward(
        materialize(errors), purchases, [USER_COL], "purchase"
    ).select(
        USER_COL,
        "error_id",
        col(TIMESTAMP_COL).alias("first_error_timestamp"),
        "market_id",
        "occurrences",
        col(f"purchase.{TIMESTAMP_COL}").alias("next_purchase_timestamp"),
        expr(f"(purchase.{TIMESTAMP_COL} - {TIMESTAMP_COL}) DIV {SECOND}").alias(
            "seconds_to_recover"
        ),
    )


def resolve_customer_identities(events: DataFrame) -> DataFrame:
    """Map each browser to its connected component of browsers linked by shared accounts.

    Each account links its browsers to a hub (its lowest browser ID) rather than pairwise, so a
    widely shared account adds only one edge per browser.
    """
    account = nullif("user_id", lit("")).alias("account")
    browser_accounts = materialize(
        events.filter(has_user()).select(USER_COL, account).distinct()
    )
    hubs = (
        browser_accounts.dropna().groupBy("account").agg(F.min(USER_COL).alias("hub"))
    )
    browser_hubs = lookup_join(browser_accounts, hubs, ["account"])

    edges = (
        browser_hubs.filter(col(USER_COL) != col("hub"))
        .select(USER_COL, "hub")
        .toDF("source", "target")
    )
    components = connected_components(edges).toDF(USER_COL, "component")

    # Count each account only on its hub browser to avoid double counting.
    browsers = browser_hubs.groupBy(USER_COL).agg(
        count_if(col(USER_COL) == col("hub")).alias("hub_of")
    )
    browser_components = lookup_join(browsers, components, [USER_COL]).withColumn(
        "component", coalesce("component", USER_COL)
    )
    customers = browser_components.groupBy("component").agg(
        F.min(USER_COL).alias("customer_key"),
        count("*").alias("browsers"),
        sum_or_zero("hub_of").alias("accounts"),
    )
    return lookup_join(browser_components, customers, ["component"]).drop(
        "hub_of", "component"
    )


def user_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily market, sessions, revenue and activity from the final shards."""
    return build_user_days(read_events(spark, data_dir).filter(in_daily_shard()))


def first_error_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first error per user and error ID, with the time to the next purchase."""
    return get_first_errors(read_events(spark, data_dir))


def stitch_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group browser IDs that share accounts, so that funnels can count customers."""
    return resolve_customer_identities(read_events(spark, data_dir))
