"""Streaming checkout metrics: error rates, blocked users and abandoned carts."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from clickloom.functions.events import has_session, has_user, has_event_name
from clickloom.functions.numbers import safe_divide
from clickloom.functions.times import HOUR, floor_to, utc_date, utc_week
from clickloom.operators.joins import semi_join
from clickloom.operators.timeline import join_as_of_forward
from clickloom.settings import SESSION_KEY, TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import Folder, resolve_output_folder, scratch_folder
from clickloom.sources.tables import KeyedTable, PartitionedTable
from clickloom.streaming.live_table import (
    SMALL_STATE_CONF,
    LiveTable,
    read_event_stream,
    create_upsert_table,
)

CONVERSION_WINDOW = HOUR

CART_OUTCOMES_SCHEMA = f"""
    {USER_COL} string, ga_session_id bigint, cart_timestamp bigint, purchase_timestamp bigint,
    abandoned boolean
"""


def live_error_windows(events_df: DataFrame, folder: Folder) -> LiveTable:
    """Count checkout events in sliding windows, with one state row per market and 15-minute slide."""
    conditions = {
        "checkout_events": has_event_name("begin_checkout"),
        "error_events": col("is_checkout_error"),
        "purchase_events": has_event_name("purchase"),
    }
    windows_df = (
        events_df.filter(greatest(*conditions.values()))
        .groupBy(
            window(timestamp_micros(TIMESTAMP_COL), "1 hour", "15 minutes"), "market_id"
        )
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .select(
            col("window.start").alias("window_start"),
            "market_id",
            *conditions,
            safe_divide("error_events", "checkout_events").alias("errors_per_checkout"),
        )
    )
    week = utc_week(unix_micros("window_start"))
    return create_upsert_table(
        folder,
        windows_df,
        ["window_start", "market_id"],
        "week",
        week,
        SMALL_STATE_CONF,
    )


def live_error_recovery(events_df: DataFrame, folder: Folder) -> LiveTable:
    """Track each user's first error, last error and last purchase timestamps in streaming state.

    State is also kept for buyers with no errors, since an error event may arrive late.
    """
    is_error = col("is_checkout_error")
    is_purchase = has_event_name("purchase")
    users_df = (
        events_df.filter((is_error | is_purchase) & has_user())
        .groupBy(USER_COL)
        .agg(
            F.min(when(is_error, col(TIMESTAMP_COL))).alias("first_error_timestamp"),
            F.max(when(is_error, col(TIMESTAMP_COL))).alias("last_error_timestamp"),
            F.max(when(is_purchase, col(TIMESTAMP_COL))).alias(
                "last_purchase_timestamp"
            ),
        )
    )

    def has_purchase_after(timestamp_col: str) -> Column:
        return coalesce(col("last_purchase_timestamp") > col(timestamp_col), lit(False))

    affected_users_df = users_df.dropna(subset="first_error_timestamp").select(
        "*",
        has_purchase_after("first_error_timestamp").alias("recovered"),
        (~has_purchase_after("last_error_timestamp")).alias("still_blocked"),
    )
    table = KeyedTable(folder / "table", affected_users_df.schema, [USER_COL])
    return LiveTable(
        folder,
        affected_users_df,
        lambda batch_df, _: table.upsert(batch_df),
        table.read,
    )


def match_cart_adds_to_purchases(
    cart_adds_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Match each cart add to the next purchase in its session, if one occurs within an hour."""
    purchase_ts = col(f"purchase.{TIMESTAMP_COL}")
    conversion_ts = when(
        purchase_ts - col(TIMESTAMP_COL) <= CONVERSION_WINDOW, purchase_ts
    )
    return join_as_of_forward(
        cart_adds_df, purchases_df, SESSION_KEY, "purchase"
    ).select(
        *SESSION_KEY,
        col(TIMESTAMP_COL).alias("cart_timestamp"),
        conversion_ts.alias("purchase_timestamp"),
        conversion_ts.isNull().alias("abandoned"),
    )


def live_cart_outcomes(events_df: DataFrame, folder: Folder) -> LiveTable:
    """Log cart adds and purchases, and recompute the outcomes that each micro-batch can affect.

    A stream-stream join could only mark a cart add as abandoned by dropping late purchases.
    Matching against the log lets a purchase correct earlier outcomes however late it arrives.
    """
    is_purchase = col("is_purchase")
    cart_events_df = events_df.filter(
        has_event_name("add_to_cart", "purchase") & has_session()
    ).select(
        *SESSION_KEY,
        TIMESTAMP_COL,
        has_event_name("purchase").alias("is_purchase"),
        utc_date(TIMESTAMP_COL).alias("day"),
    )
    event_log = PartitionedTable(folder / "steps", cart_events_df.schema, "day")
    outcomes_table = KeyedTable(
        folder / "table", CART_OUTCOMES_SCHEMA, [*SESSION_KEY, "cart_timestamp"]
    )
    hour = floor_to(TIMESTAMP_COL, CONVERSION_WINDOW)

    def filter_to_nearby_hours(
        df: DataFrame, batch_df: DataFrame, *hour_offsets: int
    ) -> DataFrame:
        """Keep rows whose hour bucket is at a given offset from a batch event in the same session."""
        hours = explode(
            array(*(hour + offset * CONVERSION_WINDOW for offset in hour_offsets))
        )
        batch_hours_df = batch_df.withColumn("hour", hours)
        return semi_join(
            df.withColumn("hour", hour), batch_hours_df, [*SESSION_KEY, "hour"]
        ).drop("hour")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        days = {
            day + dt.timedelta(days=n)
            for day in event_log.partitions_of(batch_df)
            for n in (-1, 0, 1)
        }
        with scratch_folder(folder.spark) as scratch:
            existing_df = scratch.keep(
                filter_to_nearby_hours(event_log.read(days), batch_df, -1, 0, 1)
            )
            new_df = scratch.keep(batch_df.subtract(existing_df))
            event_log.append(new_df)
            combined_df = existing_df.union(new_df)
            cart_adds_df = filter_to_nearby_hours(
                combined_df.filter(~is_purchase), batch_df, -1, 0
            ).select(*SESSION_KEY, TIMESTAMP_COL)
            purchases_df = combined_df.filter(is_purchase).select(
                *SESSION_KEY, TIMESTAMP_COL
            )
            outcomes_table.upsert(
                match_cart_adds_to_purchases(cart_adds_df, purchases_df)
            )

    return LiveTable(
        folder,
        cart_events_df,
        process_batch,
        outcomes_table.read,
        condense=lambda df: df.distinct(),
    )


def stream_checkout_error_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain checkout, error and purchase counts per market in one-hour sliding windows."""
    events_df = read_event_stream(spark, data_dir, files_per_batch)
    return live_error_windows(
        events_df, resolve_output_folder(spark, output_dir) / "error_windows"
    ).catch_up()


def stream_error_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track users who encountered a checkout error and whether they purchased afterwards."""
    events_df = read_event_stream(spark, data_dir, files_per_batch)
    return live_error_recovery(
        events_df, resolve_output_folder(spark, output_dir) / "recovery"
    ).catch_up()


def stream_cart_to_purchase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match incoming cart adds to purchases within an hour, and flag the rest as abandoned."""
    events_df = read_event_stream(spark, data_dir, files_per_batch)
    return live_cart_outcomes(
        events_df, resolve_output_folder(spark, output_dir) / "cart_outcomes"
    ).catch_up()
