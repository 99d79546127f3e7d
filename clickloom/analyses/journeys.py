"""Path analysis of session journeys through site sections."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
)

from clickloom.analyses.navigation import get_session_views
from clickloom.functions.events import has_event_name
from clickloom.functions.urls import section
from clickloom.operators.joins import flag_members, lookup_join, semi_join
from clickloom.operators.ranking import top_n_per_group
from clickloom.operators.timeline import SLICE_COL, sliced, with_previous
from clickloom.settings import SESSION_KEY, TIMESTAMP_COL
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events

# Journeys with more steps than this are only built in full if they could rank in the top N.
# Spark only applies its pre-shuffle window group limit optimization for limits of up to 1,000.
LONG_JOURNEY_STEPS = 999

STEP_COLUMNS = (TIMESTAMP_COL, "path", "section")


def get_section_views(events: DataFrame) -> DataFrame:
    """Return the `get_session_views` rows that belong to a site section, adding `section`."""
    # A filter on the section would be pushed down to the scan and parse the URL once per rule.
    sections = explode(array(section(col("path"))))
    return (
        get_session_views(events)
        .withColumn("section", sections)
        .dropna(subset="section")
    )


def get_journey_steps(events: DataFrame) -> DataFrame:
    """Return each session's section views, dropping consecutive repeats of the same section."""
    current_section = col("section")
    return (
        with_previous(
            get_section_views(events),
            SESSION_KEY,
            current_section,
            "left_section",
            ties=["path"],
        )
        .filter(~current_section.eqNullSafe(col("left_section")))
        .drop("left_section")
    )


def find_top_journeys(
    events: DataFrame, limit: int = 100, long_journey: int = LONG_JOURNEY_STEPS
) -> DataFrame:
    """Return the most common full journeys with purchase counts, breaking ties lexicographically.

    A bot session can have millions of steps, too many to collect into one row unnecessarily.
    A long journey is therefore only built if `_filter_candidate_sessions` can't prune it, and
    then by concatenating partial strings from its time slices. The result is exact.
    """
    steps = materialize(get_journey_steps(events))
    purchases = events.filter(has_event_name("purchase"))
    sort_order = [desc("sessions"), "journey"]

    def aggregate_top_n(journeys: DataFrame) -> DataFrame:
        return (
            flag_members(journeys, purchases, SESSION_KEY, "purchased")
            .groupBy("journey")
            .agg(
                count("*").alias("sessions"),
                count_if("purchased").alias("purchase_sessions"),
            )
            .orderBy(*sort_order)
            .limit(limit)
        )

    long_sessions = materialize(
        steps.groupBy(*SESSION_KEY)
        .agg(count("*").alias("length"))
        .filter(col("length") > long_journey)
    )
    short_steps = lookup_join(steps, long_sessions, SESSION_KEY, "left_anti")
    top_n = materialize(
        aggregate_top_n(
            short_steps.groupBy(*SESSION_KEY).agg(_concat_ordered(*STEP_COLUMNS))
        )
    )

    if not long_sessions.isEmpty():
        long_steps = lookup_join(steps, long_sessions, SESSION_KEY, "inner")
        candidates = semi_join(
            steps,
            _filter_candidate_sessions(long_steps, top_n, limit, long_journey),
            SESSION_KEY,
        )
        parts = (
            sliced(candidates, SESSION_KEY)
            .groupBy(*SESSION_KEY, SLICE_COL)
            .agg(_concat_ordered(*STEP_COLUMNS))
        )
        top_n = top_n.union(
            aggregate_top_n(
                parts.groupBy(*SESSION_KEY).agg(_concat_ordered(SLICE_COL, "journey"))
            )
        )

    rank = row_number().over(Window.orderBy(*sort_order)).alias("journey_rank")
    return top_n.orderBy(*sort_order).limit(limit).select(rank, "*")


def top_session_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 most common journeys through site sections, with their purchasing sessions."""
    return find_top_journeys(read_events(spark, data_dir))


def _concat_ordered(*columns: str) -> Column:
    """Concatenate the last column's values within a group, sorted by all of `columns`."""
    sorted_rows = sort_array(collect_list(struct(*columns)))
    return array_join(sorted_rows[columns[-1]], ">").alias("journey")


def _filter_candidate_sessions(
    long_steps: DataFrame, top_n: DataFrame, limit: int, long_journey: int
) -> DataFrame:
    """Return the long sessions whose journey could rank in the top N, based on its prefix.

    A prefix is longer than any short journey, so it sorts against them as the full journey would.
    A journey's session count is at least 1 and at most the number of sessions with the same
    prefix and length.
    """
    prefixes = (
        top_n_per_group(long_steps, SESSION_KEY, STEP_COLUMNS, long_journey + 1, "step")
        .groupBy(*SESSION_KEY, "length")
        .agg(_concat_ordered(*STEP_COLUMNS))
    )
    prefix_counts = prefixes.groupBy("journey", "length").count()
    lower_bounds = top_n.select("sessions", "journey").union(
        prefix_counts.select(lit(1), "journey")
    )
    sort_keys = lower_bounds.select(struct(-col("sessions"), "journey").alias("place"))
    cutoff = sort_keys.orderBy("place").limit(limit).select(F.max("place")).scalar()
    candidate_prefixes = prefix_counts.filter(
        struct(-col("count"), "journey") <= cutoff
    )
    return semi_join(prefixes, candidate_prefixes, ["journey", "length"])
