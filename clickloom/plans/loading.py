"""Ingestion of JSON lines, daily shards and intraday shards into date-partitioned tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from clickloom.functions.events import in_daily_shard
from clickloom.functions.numbers import sum_array_sizes
from clickloom.functions.times import shard_date
from clickloom.operators.flatten import flatten_events
from clickloom.settings import DEFAULT_RUN_DATE, TIMESTAMP_COL, USER_COL
from clickloom.sources.export_json import parse_export_lines
from clickloom.sources.folders import Folder, resolve_output_folder, scratch_folder
from clickloom.sources.inputs import read_input, filter_shards_by_date
from clickloom.sources.schemas import (
    BIGINT,
    EVENT_FIELDS,
    INPUT_SCHEMAS,
    STRING,
    nullable_struct,
)
from clickloom.sources.tables import PartitionedTable, VersionedTable

LINE_KEY = ("file_name", "line_id")
LOADED_EVENTS_SCHEMA = nullable_struct(line_id=BIGINT, file_name=STRING, **EVENT_FIELDS)
QUARANTINE_SCHEMA = nullable_struct(
    line_id=BIGINT, file_name=STRING, line_text=STRING, status=STRING
)


def parse_and_quarantine_lines(
    lines: DataFrame, output: Folder, scratch: Folder
) -> DataFrame:
    """Parse export lines, quarantine the invalid ones and return the valid events."""
    parsed = scratch.keep(parse_export_lines(lines))
    is_valid = col("status") == "ok"
    _quarantine_table(output).append_new(
        parsed.filter(~is_valid).select(*QUARANTINE_SCHEMA.names), LINE_KEY
    )
    return parsed.filter(is_valid).select(*LOADED_EVENTS_SCHEMA.names)


def ingest_export_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load JSON export lines as typed events, quarantine invalid ones and return each line's status.

    Rows are keyed by source file and line, so reruns are idempotent and new files load incrementally.
    """
    output = resolve_output_folder(spark, output_dir)
    events_table = PartitionedTable(
        output / "loaded_events", LOADED_EVENTS_SCHEMA, "event_date"
    )
    with scratch_folder(spark) as scratch:
        lines = read_input(spark, data_dir, "export_lines")
        events_table.append_new(
            parse_and_quarantine_lines(lines, output, scratch), LINE_KEY
        )

    loaded = flatten_events(events_table.read()).select(
        "line_id",
        lit("ok").alias("status"),
        col("date").alias("event_date"),
        TIMESTAMP_COL,
        "event_name",
        USER_COL,
        "ga_session_id",
        coalesce(array_size("items.quantity"), lit(0))
        .cast("bigint")
        .alias("item_count"),
        "purchase_revenue",
    )
    rejected = _quarantine_table(output).read().select("line_id", "status")
    return loaded.unionByName(rejected, allowMissingColumns=True)


def store_event_shards(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    since: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    """Write the export partitioned by shard, and summarize the shards from `since` to yesterday.

    Reloading a shard overwrites only its partition. The table has the same name as the input, so
    other jobs can use `output_dir` as their `data_dir`. Their date filters then prune partitions,
    and because files are sorted by event name, event name filters skip most of a large shard.
    """
    folder = resolve_output_folder(spark, output_dir) / "web_events.parquet"
    table = PartitionedTable(
        folder, INPUT_SCHEMAS["web_events"], "table_suffix", ["event_name"]
    )
    table.replace_partitions(read_input(spark, data_dir, "web_events"))
    return (
        filter_shards_by_date(table.read(), since, run_date)
        .groupBy("table_suffix")
        .agg(
            count("*").alias("events"),
            count_distinct(USER_COL).alias("users"),
            sum_array_sizes("event_params.key").alias("param_entries"),
            sum_array_sizes("items.quantity").alias("item_entries"),
            count_if(col("items").isNull()).alias("null_item_lists"),
            F.min(TIMESTAMP_COL).alias("first_timestamp"),
            F.max(TIMESTAMP_COL).alias("last_timestamp"),
        )
    )


def overlay_intraday_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table with each date's daily shard, falling back to its intraday shard.

    An intraday shard never overwrites a daily one, even one stored by an earlier run. Its row
    count is recorded, so it is reported as superseded regardless of arrival order.
    """
    output = resolve_output_folder(spark, output_dir)
    events_table = PartitionedTable(
        output / "current_events", INPUT_SCHEMAS["web_events"], "event_date"
    )
    counts_table = VersionedTable(output / "provisional_shard_sizes")
    incoming = read_input(spark, data_dir, "web_events")

    intraday_dates = events_table.partitions_of(incoming.filter(~in_daily_shard()))
    daily_events = incoming.filter(
        col("table_suffix").isin(list(intraday_dates))
    ).unionByName(events_table.read(intraday_dates).filter(in_daily_shard()))
    finalized_dates = events_table.partitions_of(daily_events)
    is_superseded = ~in_daily_shard() & col("event_date").isin(list(finalized_dates))
    events_table.replace_partitions(incoming.filter(~is_superseded))

    intraday_counts = incoming.filter(~in_daily_shard()).groupBy("event_date").count()
    if counts_table.exists():
        is_reloaded = col("event_date").isin(list(intraday_dates))
        intraday_counts = intraday_counts.union(
            counts_table.read().filter(~is_reloaded)
        )

    source = when(in_daily_shard(), "daily").otherwise("intraday").alias("source")
    current_counts = (
        events_table.read()
        .groupBy("event_date", source)
        .agg(count("*").alias("kept_events"), count_distinct(USER_COL).alias("users"))
    )
    superseded_count = coalesce(when(col("source") == "daily", col("count")), lit(0))
    return current_counts.join(
        counts_table.replace(intraday_counts), "event_date", "left"
    ).select(
        shard_date("event_date").alias("event_date"),
        "source",
        "kept_events",
        superseded_count.alias("superseded_events"),
        "users",
    )


def _quarantine_table(output: Folder) -> PartitionedTable:
    return PartitionedTable(output / "quarantined_lines", QUARANTINE_SCHEMA, "status")
