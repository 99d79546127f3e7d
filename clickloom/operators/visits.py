"""Sessionization of user events into visits, using a 30-minute inactivity timeout.

Events are bucketed into time slots as wide as the timeout, so a slot never overlaps two visits.
Only one row per user and slot is sorted, regardless of how many events the user has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from clickloom.functions.times import MINUTE, floor_to
from clickloom.operators.joins import lookup_join
from clickloom.operators.timeline import preceding_rows_window
from clickloom.settings import USER_COL

INACTIVITY_TIMEOUT = 30 * MINUTE


def time_slot(timestamp_col: str) -> Column:
    """Return the `slot` that contains the timestamp."""
    return floor_to(timestamp_col, INACTIVITY_TIMEOUT).alias("slot")


def assign_visits(spans: DataFrame) -> DataFrame:
    """Add `visit_number` (1-based per user), `visit_start` and `visit_end` to each span.

    A span is any contiguous part of a visit, from a single event to a whole stored visit. It has
    a user, a `first_timestamp`, a `last_timestamp` and the `slot` in which it starts. Rows with
    null timestamps are assigned to their slot's visit.
    """
    slots = spans.groupBy(USER_COL, "slot").agg(
        F.min("first_timestamp").alias("first"), F.max("last_timestamp").alias("last")
    )
    gap = col("first") - F.max("last").over(preceding_rows_window([USER_COL], "slot"))
    flagged_slots = slots.withColumn(
        "opens_visit", coalesce(gap > INACTIVITY_TIMEOUT, lit(True))
    )
    visit_number = count_if("opens_visit").over(
        Window.partitionBy(USER_COL).orderBy("slot")
    )
    visit_window = Window.partitionBy(USER_COL, "visit_number")
    visits = flagged_slots.withColumn("visit_number", visit_number).select(
        USER_COL,
        "slot",
        "visit_number",
        F.min("first").over(visit_window).alias("visit_start"),
        F.max("last").over(visit_window).alias("visit_end"),
    )
    return lookup_join(spans, visits, [USER_COL, "slot"])
