"""Upserts of late-arriving events and restatement of the affected metrics.

A delivery can be a missing event, a duplicate or a correction. The latest delivery of an event
takes precedence and replaces every copy of that event in the shard.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_format, lit, max_by, struct

from clickloom.functions.events import in_daily_shard, on_host
from clickloom.functions.numbers import sum_money
from clickloom.operators.counting import any_row, aggregate_flags
from clickloom.operators.flatten import flatten_events
from clickloom.operators.joins import lookup_join, split_by_bloom_filter
from clickloom.reports.kpis import daily_kpis
from clickloom.settings import LIVE_HOST, TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import resolve_output_folder
from clickloom.sources.inputs import read_input
from clickloom.sources.schemas import (
    BIGINT,
    BOOLEAN,
    EVENT_FIELDS,
    TIMESTAMP,
    nullable_struct,
)
from clickloom.sources.tables import PartitionedTable, VersionedTable

# Natural key of an event: the columns a correction never changes. Null users compare as equal.
EVENT_KEY = (TIMESTAMP_COL, "event_date", "event_name", USER_COL)

# Lineage of a stored row. All three columns are null for original shard rows.
LINEAGE_FIELDS = {
    "delivery_id": BIGINT,
    "delivered_at": TIMESTAMP,
    "was_in_shard": BOOLEAN,
}
MERGED_EVENTS_SCHEMA = nullable_struct(**EVENT_FIELDS, **LINEAGE_FIELDS)


def with_lineage_columns(df: DataFrame) -> DataFrame:
    """Conform shard rows or deliveries to the merged schema, adding missing lineage as nulls."""
    missing_fields = {
        name: dtype for name, dtype in LINEAGE_FIELDS.items() if name not in df.columns
    }
    null_cols = {name: lit(None).cast(dtype) for name, dtype in missing_fields.items()}
    return df.withColumns(null_cols).select(*MERGED_EVENTS_SCHEMA.names)


def apply_deliveries(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the existing rows with the deliveries upserted.

    Previously merged deliveries are ranked again by their original delivery time, so the merge is
    idempotent and independent of batching and order.
    """
    existing = with_lineage_columns(existing)
    is_delivery = col("delivery_id").isNotNull()
    shard_rows = existing.filter(~is_delivery)
    candidates = existing.filter(is_delivery).unionByName(
        with_lineage_columns(deliveries)
    )

    delivered_keys = candidates.select(*EVENT_KEY).distinct()
    unchanged = lookup_join(shard_rows, delivered_keys, EVENT_KEY, "left_anti")
    replaced_keys = lookup_join(
        shard_rows.select(*EVENT_KEY), delivered_keys, EVENT_KEY, "left_semi"
    )

    payload_cols = [
        name
        for name in MERGED_EVENTS_SCHEMA.names
        if name not in (*EVENT_KEY, "was_in_shard")
    ]
    latest_payload = max_by(
        struct(*payload_cols), struct("delivered_at", "delivery_id")
    )
    latest_deliveries = (
        candidates.unionByName(
            replaced_keys.withColumn("was_in_shard", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy(*EVENT_KEY)
        .agg(
            latest_payload.alias("latest"),
            any_row("was_in_shard").alias("was_in_shard"),
        )
        .select(*EVENT_KEY, "latest.*", "was_in_shard")
    )
    return unchanged.unionByName(latest_deliveries)


def add_new_shards(table: PartitionedTable, shards: DataFrame) -> None:
    """Load daily shards missing from the table. Previously merged deliveries take precedence."""
    if not table.exists():
        rows = with_lineage_columns(shards)
        table.rewrite_partitions(rows.limit(0), partitions=[], carried=rows)
        return
    table.recover()
    incoming_dates = table.partitions_of(shards)
    loaded_dates = table.partitions_of(
        table.read(incoming_dates).filter(col("delivery_id").isNull())
    )
    if new_dates := incoming_dates - loaded_dates:
        new_rows = shards.filter(col("event_date").isin(list(new_dates)))
        _merge_and_overwrite(
            table, new_dates, with_lineage_columns(new_rows), table.read(new_dates)
        )


def merge_deliveries(table: PartitionedTable, deliveries: DataFrame) -> None:
    """Upsert deliveries into the table, reading and writing only the affected date partitions."""
    table.recover()
    if dates := table.partitions_of(deliveries):
        _merge_and_overwrite(table, dates, table.read(dates), deliveries)


def merge_late_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late and corrected events into the stored daily shards and return a summary."""
    folder = resolve_output_folder(spark, output_dir) / "merged_events"
    table = PartitionedTable(folder, MERGED_EVENTS_SCHEMA, "event_date")
    add_new_shards(
        table, read_input(spark, data_dir, "web_events").filter(in_daily_shard())
    )
    merge_deliveries(table, read_input(spark, data_dir, "late_events"))
    return (
        flatten_events(table.read())
        .groupBy(col("date").alias("event_date"), "market_id")
        .agg(
            count("*").alias("events"),
            count_if(~col("was_in_shard")).alias("inserted_events"),
            count_if("was_in_shard").alias("replacing_events"),
            sum_money("if(event_name = 'purchase', purchase_revenue, NULL)").alias(
                "revenue"
            ),
        )
    )


def restate_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    host: str = LIVE_HOST,
) -> DataFrame:
    """Restate the stored daily KPIs, recomputing only the dates affected by deliveries.

    New shards are aggregated and stored first. The merged event data needed for the KPIs is
    persisted, so shards and deliveries can arrive in any batches and order. A date is removed if
    corrections leave it with no events on the host.
    """
    output = resolve_output_folder(spark, output_dir)
    kpi_table = VersionedTable(output / "restated_daily_kpis")
    events_table = PartitionedTable(
        output / "kpi_events", MERGED_EVENTS_SCHEMA, "event_date"
    )
    shards = _project_for_kpis(
        read_input(spark, data_dir, "web_events").filter(in_daily_shard())
    )
    deliveries = _project_for_kpis(read_input(spark, data_dir, "late_events"))
    partition_key = date_format("event_date", "yyyyMMdd").alias("event_date")

    def recompute_kpis(dates: set[str]) -> None:
        kpis = _compute_merged_kpis(events_table.read(dates), host)
        if not kpi_table.exists():
            kpi_table.replace(kpis)
        elif dates:
            kpi_table.replace(
                kpi_table.read()
                .filter(~partition_key.isin(list(dates)))
                .unionByName(kpis)
            )

    new_dates = events_table.partitions_of(shards)
    if kpi_table.exists():
        new_dates -= events_table.partitions_of(
            kpi_table.read().filter("has_shard").select(partition_key)
        )
    add_new_shards(
        events_table, shards.filter(col("table_suffix").isin(list(new_dates)))
    )
    recompute_kpis(new_dates)

    merge_deliveries(events_table, deliveries)
    recompute_kpis(events_table.partitions_of(deliveries))
    return kpi_table.read().drop("has_shard")


def _merge_and_overwrite(
    table: PartitionedTable, dates: set[str], rows: DataFrame, deliveries: DataFrame
) -> None:
    """Rewrite the date partitions. Only rows that may match a delivery go through the merge joins."""
    candidates, unchanged = split_by_bloom_filter(rows, deliveries, EVENT_KEY)
    table.rewrite_partitions(
        apply_deliveries(candidates, deliveries), dates, carried=unchanged
    )


def _project_for_kpis(events: DataFrame) -> DataFrame:
    """Set `items` to null and drop all event parameters except `ga_session_id`."""
    session_params = F.filter(
        "event_params", lambda param: param.key == "ga_session_id"
    )
    null_items = lit(None).cast(EVENT_FIELDS["items"])
    return events.withColumns({"event_params": session_params, "items": null_items})


def _compute_merged_kpis(merged: DataFrame, host: str) -> DataFrame:
    events = flatten_events(merged)
    is_delivery = col("delivery_id").isNotNull()
    lineage_flags = aggregate_flags(
        events,
        [col("date").alias("event_date")],
        {"restated": is_delivery, "has_shard": ~is_delivery | col("was_in_shard")},
    )
    return lookup_join(
        daily_kpis(events.filter(on_host(host))), lineage_flags, ["event_date"]
    )
