"""Streaming sessionization into visits, which late events can extend or merge.

Spark's session windows must drop late events to emit a visit, and process a user's visit in a
single task. Here the visits table is the state: each micro-batch reads the visits it may affect
and merges them with its events as time intervals. Only those visits are written. Files are
sorted by time, so a batch can skip those far from the dates of its events.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickloom.functions.events import has_user, step_flags, valid_transaction
from clickloom.functions.times import DAY, floor_to
from clickloom.operators.counting import aggregate_flags
from clickloom.operators.joins import lookup_join
from clickloom.operators.visits import INACTIVITY_TIMEOUT, assign_visits, time_slot
from clickloom.settings import TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import Folder, resolve_output_folder, scratch_folder
from clickloom.sources.tables import KeyedTable
from clickloom.streaming.live_table import LiveTable, read_event_stream

FUNNEL_STEPS = ("add_to_cart", "begin_checkout")
VISIT_KEY = (USER_COL, "first_timestamp")

# Distinct transaction counts aren't additive when visits merge, so each visit has a summary row
# plus one row per `transaction_id` with a null event count.
VISITS_SCHEMA = f"""
    {USER_COL} string, first_timestamp bigint, last_timestamp bigint, events bigint,
    has_add_to_cart boolean, has_begin_checkout boolean, transactions bigint, transaction_id string
"""


def _aggregate_partial_visits(
    partial_visits_df: DataFrame, keys: list[Column | str], *aggregates: Column
) -> DataFrame:
    flags = {name: col(name) for name in step_flags(*FUNNEL_STEPS)}
    return aggregate_flags(
        partial_visits_df, keys, flags, F.sum("events").alias("events"), *aggregates
    )


def arrived_parts(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one partial visit per user, time slot and transaction ID."""
    return aggregate_flags(
        events,
        [
            USER_COL,
            time_slot(TIMESTAMP_COL),
            valid_transaction().alias("transaction_id"),
        ],
        step_flags(*FUNNEL_STEPS),
        F.min(TIMESTAMP_COL).alias("first_timestamp"),
        F.max(TIMESTAMP_COL).alias("last_timestamp"),
        count("*").alias("events"),
    ).drop("slot")


def find_affected_visits(table: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    """Return the stored rows of the visits that the incoming partial visits may extend."""
    lower_bound = F.min("first_timestamp") - INACTIVITY_TIMEOUT
    upper_bound = F.max("last_timestamp") + INACTIVITY_TIMEOUT
    format_overlap_filter = "(last_timestamp >= {} AND first_timestamp <= {})".format
    daily_bounds = (
        incoming_df.groupBy(floor_to("first_timestamp", DAY))
        .agg(lower_bound, upper_bound)
        .collect()
    )
    time_filter = (
        " OR ".join(format_overlap_filter(*row[1:]) for row in daily_bounds) or "false"
    )
    user_bounds_df = incoming_df.groupBy(USER_COL).agg(
        lower_bound.alias("since"), upper_bound.alias("until")
    )
    return (
        lookup_join(
            table.read(incoming_df.select(USER_COL)).filter(time_filter),
            user_bounds_df,
            [USER_COL],
            "inner",
        )
        .filter(format_overlap_filter("since", "until"))
        .select(*incoming_df.columns)
    )


def merge_partial_visits(partial_visits_df: DataFrame, scratch: Folder) -> DataFrame:
    """Merge partial visits and return the visit summary rows and transaction rows to store."""
    visit_cols = [USER_COL, "first_timestamp", "last_timestamp"]
    bounds = {"first_timestamp": col("visit_start"), "last_timestamp": col("visit_end")}
    sessionized_df = assign_visits(
        partial_visits_df.select("*", time_slot("first_timestamp"))
    ).withColumns(bounds)
    by_transaction_df = scratch.keep(
        _aggregate_partial_visits(sessionized_df, [*visit_cols, "transaction_id"])
    )
    visits_df = _aggregate_partial_visits(
        by_transaction_df, visit_cols, count("transaction_id").alias("transactions")
    )
    return visits_df.select(
        *visit_cols, "events", *step_flags(*FUNNEL_STEPS), "transactions"
    ).unionByName(
        by_transaction_df.select(*visit_cols, "transaction_id").dropna(),
        allowMissingColumns=True,
    )


def live_visits(events: DataFrame, folder: Folder) -> LiveTable:
    """Merge each micro-batch into the visits table.

    Event counts are additive, so merging a batch twice would double-count them. Each batch is
    therefore committed in a single write, and replaying a committed batch is a no-op.
    """
    table = KeyedTable(
        folder / "table", VISITS_SCHEMA, VISIT_KEY, sorted_by=["last_timestamp"]
    )

    def process_batch(incoming_df: DataFrame, batch_id: int) -> None:
        if table.writes() <= batch_id:
            with scratch_folder(folder.spark) as scratch:
                affected_df = scratch.keep(find_affected_visits(table, incoming_df))
                table.upsert(
                    merge_partial_visits(incoming_df.union(affected_df), scratch),
                    affected_df,
                )

    return LiveTable(
        folder,
        events.filter(has_user()).select(
            USER_COL, TIMESTAMP_COL, "event_name", "transaction_id"
        ),
        condense=arrived_parts,
        update=process_batch,
        read=lambda: table.read()
        .filter("transaction_id IS NULL")
        .drop("transaction_id"),
    )


def stream_session_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize new events with a 30-minute inactivity timeout and update the visit outcomes."""
    events = read_event_stream(spark, data_dir, files_per_batch)
    return live_visits(
        events, resolve_output_folder(spark, output_dir) / "visits"
    ).catch_up()
