"""Transaction ledger, deduplicated so that confirmation page reloads don't inflate it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from clickloom.functions.events import has_transaction, has_event_name
from clickloom.functions.numbers import sum_money
from clickloom.settings import TIMESTAMP_COL, USER_COL
from clickloom.sources.inputs import read_events


def build_transactions(events: DataFrame) -> DataFrame:
    """Return the first purchase event per transaction ID, with totals over all its raw rows.

    Timestamp ties are broken by highest revenue, then lowest user ID (nulls last for both),
    then earliest date.
    """
    revenue = col("purchase_revenue")
    sort_key = struct(
        TIMESTAMP_COL,
        revenue.isNull(),
        -revenue,
        col(USER_COL).isNull(),
        USER_COL,
        "date",
        revenue,
    )
    first_purchase = F.min(sort_key)
    return (
        events.filter(has_event_name("purchase") & has_transaction())
        .groupBy("transaction_id")
        .agg(
            first_purchase["date"].alias("date"),
            first_purchase[TIMESTAMP_COL].alias("purchase_timestamp"),
            first_purchase[USER_COL].alias(USER_COL),
            first_purchase["purchase_revenue"].alias("revenue"),
            count_distinct(TIMESTAMP_COL).alias("sends"),
            count("*").alias("logged_rows"),
            sum_money("purchase_revenue").alias("logged_revenue"),
        )
    )


def transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transaction, with its revenue before and after deduplication."""
    return build_transactions(read_events(spark, data_dir))
