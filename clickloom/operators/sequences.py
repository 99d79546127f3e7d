"""Ordered funnels: event sequences that match a list of steps at strictly increasing timestamps.

Matching greedily takes the earliest next step, which yields the longest sequence with the
earliest end. A sequence is stored as an array of event timestamps. As in `timeline`, sequences
are matched within short time slices of each key's events, and a match that reaches the end of its
slice is extended using a summary of the later slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    get,
    last,
    lit,
    size,
    when,
)

from clickloom.functions.events import has_event_name
from clickloom.operators.timeline import SLICE_COL, preceding_rows_window, sliced
from clickloom.settings import TIMESTAMP_COL


def match_earliest_sequences(
    events: DataFrame, keys: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    """Return the sequence (`chain`) starting at each key's earliest first-step event, if any."""
    slices = _summarize_slices(
        _match_within_slices(events, keys, steps), keys, len(steps)
    )
    return (
        slices.filter(col("_from_0").isNotNull())
        .groupBy(*keys)
        .agg(F.min(_extend_across_slices(0, len(steps))).alias("chain"))
    )


def match_all_sequences(
    events: DataFrame, keys: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    """Return one sequence (`chain`) per key and distinct timestamp of the first step."""
    slice_matches = _match_within_slices(events, keys, steps)
    slices = _summarize_slices(slice_matches, keys, len(steps)).drop("_from_0")
    start_events = slice_matches.filter(col("_step") == 0).select(
        *keys, SLICE_COL, "_from_0"
    )
    return start_events.join(slices, [*keys, SLICE_COL], "left").select(
        *keys, _extend_across_slices(0, len(steps)).alias("chain")
    )


def _match_within_slices(
    events: DataFrame, keys: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    """Add `_from_<n>`: the slice's earliest sequence from step n, at or after each step event."""
    step_index = array_position(lit(list(steps)), col("event_name")) - 1
    step_events = (
        events.filter(has_event_name(*steps))
        .select(*keys, TIMESTAMP_COL, step_index.alias("_step"))
        .distinct()
    )
    df = sliced(step_events, keys)

    # Scan in reverse time order. The step tie-breaker excludes later steps with the same timestamp.
    lookahead_window = (
        Window.partitionBy(*keys, SLICE_COL)
        .orderBy(desc(TIMESTAMP_COL), "_step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    suffix = array()
    for n in reversed(range(len(steps))):
        sequence = when(col("_step") == n, concat(array(TIMESTAMP_COL), suffix))
        df = df.withColumn(
            f"_from_{n}", last(sequence, ignorenulls=True).over(lookahead_window)
        )
        suffix = coalesce(f"_from_{n}", array())
    return df


def _summarize_slices(
    slice_matches: DataFrame, keys: Sequence[str], num_steps: int
) -> DataFrame:
    """Aggregate per slice, adding `_later_<n>`: the first sequence from step n across later slices."""
    slices = slice_matches.groupBy(*keys, SLICE_COL).agg(
        *(F.min(f"_from_{n}").alias(f"_from_{n}") for n in range(num_steps))
    )
    later_slices_window = preceding_rows_window(keys, desc(SLICE_COL))
    for n in reversed(range(1, num_steps)):
        next_sequence = last(
            _extend_across_slices(n, num_steps), ignorenulls=True
        ).over(later_slices_window)
        slices = slices.withColumn(f"_later_{n}", next_sequence)
    return slices


def _extend_across_slices(step: int, num_steps: int) -> Column:
    """Extend `_from_<step>` with the later slices' sequence from its first unmatched step."""
    sequence = col(f"_from_{step}")
    if step == num_steps - 1:
        return sequence
    continuations = array(*(f"_later_{n}" for n in range(step + 1, num_steps)))
    return concat(sequence, coalesce(get(continuations, size(sequence) - 1), array()))
