"""Distinct user and session counts from mergeable sketches, in one pass without shuffling IDs.

Sketches have 2**14 entries, which gives a standard error of about 0.8%. Small counts are exact.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from clickloom.functions.events import has_session, has_user, has_event_name
from clickloom.functions.times import month_start, week_start
from clickloom.functions.urls import SECTION_SEGMENTS, page_path, segment_flags
from clickloom.settings import PURCHASE_STAGES, SESSION_KEY, USER_COL
from clickloom.sources.folders import resolve_output_folder
from clickloom.sources.inputs import read_events
from clickloom.sources.tables import VersionedTable

SKETCH_BITS = 14


def _user_hash() -> Column:
    # Hash the ID because sketches ignore the empty string, which is a possible user ID.
    return when(has_user(), xxhash64(USER_COL))


def _user_sketch_if(condition: Column) -> Column:
    """Build a theta sketch of matching users; it supports intersection and ignores row order."""
    return theta_sketch_agg(when(condition, _user_hash()), SKETCH_BITS)


def estimate_weekly_stage_users(events: DataFrame) -> DataFrame:
    """Compute exact event totals and estimated users per purchase stage, by week and market."""
    stage_conditions = {
        "total": lit(True),
        **{stage: has_event_name(stage) for stage in PURCHASE_STAGES},
    }
    estimates = [
        theta_sketch_estimate(_user_sketch_if(condition)).alias(f"{name}_users")
        for name, condition in stage_conditions.items()
    ]
    return events.groupBy(week_start("date").alias("week"), "market_id").agg(
        count("*").alias("events"), *estimates
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of users and sessions, at most about 16 KB each."""
    session_hash = when(has_session(), xxhash64(*SESSION_KEY))
    return events.groupBy("date").agg(
        hll_sketch_agg(_user_hash(), SKETCH_BITS).alias("users"),
        hll_sketch_agg(session_hash, SKETCH_BITS).alias("sessions"),
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions at daily, weekly, monthly and all-time grain."""
    period_starts = {
        "day": col("date"),
        "week": week_start("date"),
        "month": month_start("date"),
        "all": lit(None),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches.select("*", explode(periods).alias("grain", "start"))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min("date")).alias("period_start"),
            count("*").alias("days"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("sessions"),
        )
        .drop("start")
    )


def estimate_monthly_segment_overlap(events: DataFrame) -> DataFrame:
    """Estimate monthly user counts and overlap for each pair of the five site segments."""
    segments = sorted(SECTION_SEGMENTS.values())
    in_segment = segment_flags(col("path"))
    monthly_sketches = (
        events.filter(has_user())
        .withColumn("path", page_path(col("page_location")))
        .select(
            month_start("date").alias("month"),
            USER_COL,
            *(
                in_segment[segment].alias(f"in_{i}")
                for i, segment in enumerate(segments)
            ),
        )
        .groupBy("month")
        .agg(
            *(
                _user_sketch_if(col(f"in_{i}")).alias(f"users_{i}")
                for i in range(len(segments))
            )
        )
    )
    estimate = theta_sketch_estimate
    pairs = [
        struct(
            lit(segments[a]).alias("segment_a"),
            lit(segments[b]).alias("segment_b"),
            estimate(f"users_{a}").alias("users_a"),
            estimate(f"users_{b}").alias("users_b"),
            estimate(theta_intersection(f"users_{a}", f"users_{b}")).alias(
                "shared_users"
            ),
        )
        for a, b in combinations(range(len(segments)), 2)
    ]
    return monthly_sketches.select("month", inline(array(*pairs))).filter(
        "users_a > 0 AND users_b > 0"
    )


def approx_funnel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's weekly users at every purchase stage."""
    return estimate_weekly_stage_users(read_events(spark, data_dir))


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge events into the stored daily sketches, then roll those up to estimate reach."""
    table = VersionedTable(
        resolve_output_folder(spark, output_dir) / "daily_reach_sketches"
    )
    sketches = build_daily_sketches(read_events(spark, data_dir))
    if table.exists():
        merge_exprs = [
            hll_union_agg(name).alias(name) for name in ("users", "sessions")
        ]
        sketches = sketches.unionByName(table.read()).groupBy("date").agg(*merge_exprs)
    return estimate_reach_by_period(table.replace(sketches))


def approx_segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly user overlap between each pair of site segments."""
    return estimate_monthly_segment_overlap(read_events(spark, data_dir))
