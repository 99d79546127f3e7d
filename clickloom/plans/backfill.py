"""Resumable historical backfill of the product-page funnel, in rerunnable monthly batches."""

import logging
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, explode, lit

from clickloom.functions.events import in_daily_shard, on_host
from clickloom.functions.urls import is_product_address
from clickloom.operators.cohorts import (
    is_matching_page_view,
    build_page_cohort,
    compute_session_outcomes,
    with_outcomes,
)
from clickloom.operators.joins import semi_join
from clickloom.reports.page_funnels import compute_cohort_funnel
from clickloom.session import run_concurrently
from clickloom.settings import LIVE_HOST
from clickloom.sources.folders import resolve_output_folder, scratch_folder
from clickloom.sources.inputs import read_events
from clickloom.sources.tables import PartitionedTable, VersionedTable

log = logging.getLogger(__name__)

FUNNEL_HISTORY_SCHEMA = """
    date date, total_users bigint, total_sessions bigint, users_with_view_cart bigint,
    users_with_add_to_cart bigint, users_with_begin_checkout bigint, users_with_transaction bigint,
    total_transactions bigint, month string
"""


def backfill_product_page_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    host: str = LIVE_HOST,
    redo_months: Sequence[str] = (),
    months_at_once: int = 4,
) -> DataFrame:
    """Backfill the product-page funnel for all pending months and return the full table.

    Each month is a single write followed by a completion marker, so a restart resumes with the
    remaining months. A new shard invalidates its own month and every month with a session that it
    adds an outcome to. Months in `redo_months` (`yyyyMM`) are overwritten even if complete. Session
    outcomes are computed once over all dates, so sessions that cross a month boundary are counted
    as they would be in a single run.
    """
    folder = resolve_output_folder(spark, output_dir) / "product_page_funnel_history"
    table = PartitionedTable(folder, FUNNEL_HISTORY_SCHEMA, "month")
    checkpoint = VersionedTable(folder / "_counted_shards")
    table.recover()

    shards = read_events(spark, data_dir).filter(in_daily_shard())
    shard_col = col("table_suffix")
    events = shards.filter(on_host(host))
    input_shards = _collect_distinct(shards.select(shard_col))
    processed_shards = (
        _collect_distinct(checkpoint.read()) if checkpoint.exists() else set()
    )

    # A completion marker is only valid for the exact set of input shards it was written with.
    markers = (
        folder
        / "_finished"
        / sha256(",".join(sorted(input_shards)).encode()).hexdigest()
    )
    affected_months = _find_affected_months(
        events, input_shards - processed_shards, input_shards & processed_shards
    )
    pending_months = sorted((affected_months - set(markers.names())) | set(redo_months))

    if pending_months:
        with scratch_folder(spark) as scratch:
            outcomes = scratch.keep(compute_session_outcomes(events))

            def backfill_month(month: str) -> None:
                month_events = events.filter(
                    shard_col.between(f"{month}01", f"{month}31")
                )
                cohort = with_outcomes(
                    build_page_cohort(month_events, is_product_address), outcomes
                )
                funnel = compute_cohort_funnel(cohort).withColumn("month", lit(month))
                if month not in redo_months and (
                    removed_shards := list(processed_shards - input_shards)
                ):
                    # Shards removed from the input can't be recomputed, so retain their stored rows.
                    is_retained = date_format("date", "yyyyMMdd").isin(removed_shards)
                    funnel = funnel.unionByName(table.read([month]).filter(is_retained))
                table.rewrite_partitions(funnel, [month])
                markers.mark(month)
                log.info("Finished month %s", month)

            run_concurrently(spark, backfill_month, pending_months, months_at_once)

    if input_shards - processed_shards:
        checkpoint.replace(
            spark.range(1).select(explode(lit(sorted(input_shards | processed_shards))))
        )
    return table.read().drop("month")


def _find_affected_months(
    events: DataFrame, new_shards: set[str], old_shards: set[str]
) -> set[str]:
    months = {name[:6] for name in new_shards}
    shard_col = col("table_suffix")
    if new_shards and old_shards:
        new_outcomes = compute_session_outcomes(
            events.filter(shard_col.isin(list(new_shards)))
        )
        page_views = events.filter(
            shard_col.isin(list(old_shards)) & is_matching_page_view(is_product_address)
        )
        months |= _collect_distinct(
            semi_join(page_views, new_outcomes, ["session_id"]).select(
                shard_col.substr(1, 6)
            )
        )
    return months


def _collect_distinct(df: DataFrame) -> set[str]:
    return {value for (value,) in df.distinct().collect()}
