"""Skew-resistant ordered operations per key: lag, lead, as-of joins and rolling counts.

A window partitioned by user or session sorts all its events in one task, and a purchasing gateway
can account for a third of the export. These operators split each key's timeline into short time
slices and apply the window per slice. Values cross slice boundaries through one summary row per
slice, so the largest window partition is one slice of one key, or one row per slice of the calendar.

Keys must not be null. Deduplicate the input by aggregating it first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from clickloom.functions.times import MINUTE, SECOND, floor_to
from clickloom.operators.joins import lookup_join
from clickloom.settings import TIMESTAMP_COL

SLICE_COL = "_slice"
DEFAULT_SLICE_WIDTH = 10 * MINUTE

# Session config that overrides the slice width for very dense bursts. Does not affect results.
SLICE_SECONDS_CONF_KEY = "spark.clickloom.sliceSeconds"


def sliced(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition rows by key and time slice, so windows and aggregations reuse one shuffle.

    Call this up front to share the shuffle across chained operators as well.
    """
    if SLICE_COL in rows.columns:
        return rows
    return rows.withColumn(
        SLICE_COL, floor_to(TIMESTAMP_COL, _get_slice_width(rows))
    ).repartition(*keys, SLICE_COL)


def preceding_rows_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a per-key window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the previous non-null `value` per key, ordered by timestamp and then `ties`."""
    return _with_nearest(rows, keys, value, name, ties, forward=False)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the next non-null `value` per key, ordered by timestamp and then `ties`."""
    return _with_nearest(rows, keys, value, name, ties, forward=True)


def join_as_of_backward(
    anchors: DataFrame, events: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a struct with the key's latest event at or before each anchor's timestamp."""
    return _join_as_of(anchors, events, keys, name, forward=False)


def join_as_of_forward(
    anchors: DataFrame, events: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a struct with the key's first event strictly after each anchor's timestamp."""
    return _join_as_of(anchors, events, keys, name, forward=True)


def flag_followed_within(
    anchors: DataFrame, events: DataFrame, keys: Sequence[str], max_gap: int, name: str
) -> DataFrame:
    """Flag anchors whose key has an event strictly after the anchor and at most `max_gap` later.

    Avoids a sort by using time buckets of width `max_gap`: only the last event in the anchor's
    bucket and the first event in the next bucket need to be checked.
    """
    bucket = floor_to(TIMESTAMP_COL, max_gap)
    bucketed_events = events.select(
        *keys, TIMESTAMP_COL, posexplode(array(bucket, bucket - max_gap))
    )
    bucket_bounds = bucketed_events.groupBy(*keys, col("col").alias("_span")).agg(
        F.max(when(col("pos") == 0, col(TIMESTAMP_COL))).alias("_last_here"),
        F.min(when(col("pos") == 1, col(TIMESTAMP_COL))).alias("_first_next"),
    )
    is_followed = (col("_last_here") > col(TIMESTAMP_COL)) | (
        col("_first_next") - col(TIMESTAMP_COL) <= max_gap
    )
    return lookup_join(
        anchors.withColumn("_span", bucket), bucket_bounds, [*keys, "_span"]
    ).select(*anchors.columns, coalesce(is_followed, lit(False)).alias(name))


def with_trailing_count(
    rows: DataFrame, keys: Sequence[str], duration: int, name: str
) -> DataFrame:
    """Add a rolling row count per key over the interval (timestamp - `duration`, timestamp].

    Rows near the end of a slice are replicated into the next. The result is the difference of two
    cumulative counts, since a sliding frame would be recomputed in full for every row.
    """
    width = max(_get_slice_width(rows), duration)
    own_slice = floor_to(TIMESTAMP_COL, width)
    last_slice = floor_to(col(TIMESTAMP_COL) + duration, width)
    replicated = rows.withColumn(
        SLICE_COL, explode(sequence(own_slice, last_slice, lit(width)))
    )
    window = Window.partitionBy(*keys, SLICE_COL).orderBy(TIMESTAMP_COL)
    running_count = count("*").over(window.rangeBetween(Window.unboundedPreceding, 0))
    expired_count = count("*").over(
        window.rangeBetween(Window.unboundedPreceding, -duration)
    )
    return (
        replicated.withColumn(name, running_count - expired_count)
        .filter(col(SLICE_COL) == own_slice)
        .drop(SLICE_COL)
    )


def _get_slice_width(rows: DataFrame) -> int:
    seconds = rows.sparkSession.conf.get(SLICE_SECONDS_CONF_KEY, None)
    return int(seconds) * SECOND if seconds else DEFAULT_SLICE_WIDTH


def _with_nearest(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    ties: Sequence[str],
    forward: bool,
) -> DataFrame:
    direction, boundary_agg = (desc, F.min) if forward else (asc, F.max)
    order_by = [TIMESTAMP_COL, *ties]
    sliced_rows = sliced(rows, keys).withColumn("_value", value)

    sortable_value = when(col("_value").isNotNull(), struct(*order_by, "_value"))
    slice_summaries = sliced_rows.groupBy(*keys, SLICE_COL).agg(
        boundary_agg(sortable_value)["_value"].alias("_value")
    )
    last_non_null = last("_value", ignorenulls=True)
    cross_slice_values = slice_summaries.select(
        *keys,
        SLICE_COL,
        last_non_null.over(preceding_rows_window(keys, direction(SLICE_COL))).alias(
            "_carried"
        )
    ).filter(col("_carried").isNotNull())

    in_slice_value = last_non_null.over(
        preceding_rows_window([*keys, SLICE_COL], *map(direction, order_by))
    )
    return (
        sliced_rows.withColumn("_in_slice", in_slice_value)
        .join(cross_slice_values, [*keys, SLICE_COL], "left")
        .select(*rows.columns, coalesce("_in_slice", "_carried").alias(name))
    )


def _join_as_of(
    anchors: DataFrame, events: DataFrame, keys: Sequence[str], name: str, forward: bool
) -> DataFrame:
    # Events sort before anchors on ties, so backward joins are inclusive and forward joins exclusive.
    payload = struct(*(column for column in events.columns if column not in keys))
    timeline = anchors.withColumn("_is_anchor", lit(True)).unionByName(
        events.select(
            *keys,
            TIMESTAMP_COL,
            payload.alias("_event"),
            lit(False).alias("_is_anchor")
        ),
        allowMissingColumns=True,
    )
    matched = _with_nearest(
        timeline, keys, col("_event"), name, ["_is_anchor"], forward
    )
    return matched.filter("_is_anchor").select(*anchors.columns, name)
