"""End-to-end nightly pipeline: load all sources into one event store and build all reports from it.

The store tracks row lineage and soft-deletes replaced rows. A date partition can therefore be
re-merged from its own contents, so loads are idempotent and may arrive in any batches or order.
"""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, desc, lit, when

from clickloom.functions.events import in_daily_shard
from clickloom.functions.times import shard_date
from clickloom.operators.flatten import flatten_events
from clickloom.operators.joins import lookup_join, split_by_bloom_filter
from clickloom.operators.ranking import top_n_per_group
from clickloom.plans.late_events import EVENT_KEY
from clickloom.plans.loading import LINE_KEY, parse_and_quarantine_lines
from clickloom.plans.refresh import publish_all_reports
from clickloom.reports.kpis import ALL_USERS_DAILY_KPIS
from clickloom.reports.run import ReportRun
from clickloom.settings import DEFAULT_RUN_DATE, LIVE_HOST
from clickloom.sources.folders import Folder, materialize, scratch_folder
from clickloom.sources.inputs import read_input
from clickloom.sources.schemas import (
    BIGINT,
    BOOLEAN,
    EVENT_FIELDS,
    STRING,
    TIMESTAMP,
    nullable_struct,
)
from clickloom.sources.tables import PartitionedTable, VersionedTable

STORED_EVENTS_SCHEMA = nullable_struct(
    **EVENT_FIELDS,
    origin=STRING,
    file_name=STRING,
    line_id=BIGINT,
    delivery_id=BIGINT,
    delivered_at=TIMESTAMP,
    replaced=BOOLEAN,
)


class ReconciliationError(RuntimeError):
    """Raised when the event store's row counts don't match the audit ledger."""


def merge_incoming_events(
    existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge incoming and existing rows. Each has an `origin`: daily, intraday, line or delivery.

    One shard is kept per date, preferring daily over intraday and then incoming over existing.
    Lines are deduplicated, and the latest delivery of an event replaces all its other rows.

    Returns the merged rows and, separately, unaffected shard rows that bypass the shuffle.
    """
    rows = existing.drop("replaced").withColumn("is_new", lit(False))
    rows = rows.unionByName(incoming.withColumn("is_new", lit(True)))
    origin = col("origin")

    shards = _filter_preferred_shards(rows.filter(origin.isin("daily", "intraday")))
    lines = top_n_per_group(
        rows.filter(origin == "line"), LINE_KEY, ["is_new"], 1, "rank"
    )
    deliveries = rows.filter(origin == "delivery")
    latest_first = [desc("delivered_at"), desc("delivery_id")]
    latest_deliveries = top_n_per_group(deliveries, EVENT_KEY, latest_first, 1, "rank")

    candidate_shard_rows, unchanged_shard_rows = split_by_bloom_filter(
        shards, deliveries, EVENT_KEY
    )
    candidate_lines, unchanged_lines = split_by_bloom_filter(
        lines, deliveries, EVENT_KEY
    )
    candidates = candidate_shard_rows.union(candidate_lines.select(*rows.columns))
    delivered_keys = deliveries.select(*EVENT_KEY, lit(True).alias("replaced"))
    flagged = lookup_join(candidates, delivered_keys.distinct(), EVENT_KEY)
    merged = flagged.unionByName(
        unchanged_lines.unionByName(latest_deliveries), allowMissingColumns=True
    )
    return (
        merged.fillna({"replaced": False}).select(*STORED_EVENTS_SCHEMA.names),
        unchanged_shard_rows.withColumn("replaced", lit(False)).select(
            *STORED_EVENTS_SCHEMA.names
        ),
    )


def load_sources_to_reports(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    host: str = LIVE_HOST,
) -> DataFrame:
    """Load shards, lines and late events into one store, reconcile it and publish all reports.

    Only the affected date partitions are rewritten. Their row counts are first recorded in an
    audit ledger, and nothing is published unless every date in the store matches the ledger.
    """
    run = ReportRun(spark, data_dir, run_date, output_dir, host)
    store = PartitionedTable(
        run.output / "event_store", STORED_EVENTS_SCHEMA, "event_date"
    )
    ledger = VersionedTable(run.output / "event_store_ledger")
    store.recover()

    with scratch_folder(spark) as scratch:
        incoming = _read_incoming_events(run, scratch)
        dates = store.partitions_of(incoming)
        merged, unchanged = merge_incoming_events(store.read(dates), incoming)
        audit_counts = _compute_audit_counts(merged.union(unchanged))
        if ledger.exists():
            audit_counts = audit_counts.union(
                ledger.read().filter(~col("event_date").isin(list(dates)))
            )
        ledger.replace(audit_counts)
        store.rewrite_partitions(merged, dates, carried=unchanged)

    events = store.read().filter("NOT replaced")
    actual_counts = events.groupBy("event_date").agg(count("*").alias("stored_events"))
    reconciliation = materialize(
        ledger.read().join(actual_counts, "event_date", "full").fillna(0)
    )
    expected = "shard_events + line_events - replaced_events + delivered_events"
    if mismatched_dates := sorted(
        store.partitions_of(reconciliation.filter(f"stored_events != {expected}"))
    ):
        raise ReconciliationError(
            f"Rows are missing or surplus on {', '.join(mismatched_dates)}"
        )

    run.events = flatten_events(events.withColumn("table_suffix", col("event_date")))
    publish_all_reports(run, force=True)
    kpi_cols = ["event_date", "total_users", "sessions", "users_with_transaction"]
    kpis = run.read(ALL_USERS_DAILY_KPIS).select(*kpi_cols)
    daily_counts = reconciliation.withColumn("event_date", shard_date("event_date"))
    return daily_counts.join(kpis, "event_date", "left")


def _read_incoming_events(run: ReportRun, scratch: Folder) -> DataFrame:
    shards, lines, deliveries = (
        read_input(run.spark, run.data_dir, table)
        for table in ("web_events", "export_lines", "late_events")
    )
    shard_type = when(in_daily_shard(), "daily").otherwise("intraday")
    sources = [
        shards.withColumn("origin", shard_type).drop("table_suffix"),
        parse_and_quarantine_lines(lines, run.output, scratch).withColumn(
            "origin", lit("line")
        ),
        deliveries.withColumn("origin", lit("delivery")),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)


def _filter_preferred_shards(shards: DataFrame) -> DataFrame:
    """Keep the highest-priority shard per date, using a filter to avoid shuffling its rows."""
    priority = 2 * (col("origin") == "daily").cast("int") + col("is_new").cast("int")
    max_priorities = shards.groupBy("event_date").agg(F.max(priority).alias("edition"))
    is_preferred = lit(False)
    for max_priority, dates in (
        max_priorities.groupBy("edition").agg(collect_list("event_date")).collect()
    ):
        is_preferred |= (priority == max_priority) & col("event_date").isin(dates)
    return shards.filter(is_preferred)


def _compute_audit_counts(merged: DataFrame) -> DataFrame:
    origin = col("origin")
    return merged.groupBy("event_date").agg(
        count_if(origin.isin("daily", "intraday")).alias("shard_events"),
        count_if(origin == "line").alias("line_events"),
        count_if("replaced").alias("replaced_events"),
        count_if(origin == "delivery").alias("delivered_events"),
    )
