"""Data retention job that purges inactive users from stored copies of the input tables."""

import datetime as dt
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, datediff, lit

from clickloom.functions.events import has_user
from clickloom.functions.times import shard_date
from clickloom.operators.flatten import flatten_events
from clickloom.operators.joins import flag_members, semi_join
from clickloom.session import run_concurrently
from clickloom.settings import DEFAULT_RUN_DATE, USER_COL
from clickloom.sources.folders import resolve_output_folder, scratch_folder
from clickloom.sources.inputs import read_input
from clickloom.sources.tables import PartitionedTable, VersionedTable

EVENT_TABLES = ("web_events", "late_events")
SESSION_TABLES = ("item_interactions", "item_durations")
UNDATED = "undated"


def purge_inactive_users(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    retention_days: int = 180,
) -> DataFrame:
    """Purge expired users and return removed and retained row counts per table and date.

    The first run copies the source tables, and only the copies are modified. A session ID is
    deleted only if all users sharing it have expired. Session rows are deleted before the events
    that map them to users, so an interrupted purge is safe to rerun. Partitions with no expired
    rows are not rewritten.
    """
    output = resolve_output_folder(spark, output_dir) / "retained"
    inputs = {
        name: _read_with_day(spark, data_dir, name)
        for name in (*EVENT_TABLES, *SESSION_TABLES)
    }
    copies = {
        name: PartitionedTable(output / name, inputs[name].schema, "day")
        for name in inputs
    }
    initial_counts = VersionedTable(output / "copied_rows")
    if not initial_counts.exists():
        run_concurrently(
            spark, lambda name: copies[name].replace_partitions(inputs[name]), inputs, 4
        )
        initial_counts.replace(_count_rows_by_day(copies))
    for copy in copies.values():
        copy.recover()

    event_dfs = (
        flatten_events(copies[name].read()).filter(has_user()) for name in EVENT_TABLES
    )
    with scratch_folder(spark) as scratch:
        user_sessions = scratch.keep(
            reduce(
                DataFrame.union,
                (df.select(USER_COL, "session_id", "date") for df in event_dfs),
            )
            .groupBy(USER_COL, "session_id")
            .agg(F.max("date").alias("date"))
        )
        is_expired = datediff(lit(run_date), F.max("date")) > retention_days
        expired_users = scratch.keep(
            user_sessions.groupBy(USER_COL).agg(is_expired.alias("idle")).filter("idle")
        )
        expired_sessions = scratch.keep(
            flag_members(user_sessions, expired_users, [USER_COL], "idle")
            .groupBy("session_id")
            .agg(bool_and("idle").alias("idle"))
            .filter("idle")
        )
        for table_names, delete_fn in (
            (
                SESSION_TABLES,
                partial(_delete_expired_rows, expired_sessions, "session_id"),
            ),
            (EVENT_TABLES, partial(_delete_expired_rows, expired_users, USER_COL)),
        ):
            run_concurrently(
                spark, delete_fn, map(copies.get, table_names), len(table_names)
            )

    retained_count = coalesce("kept", lit(0))
    remaining_counts = _count_rows_by_day(copies).withColumnRenamed("count", "kept")
    audit_df = initial_counts.read().join(
        remaining_counts, ["table_name", "day"], "left"
    )
    return audit_df.select(
        "table_name",
        col("day").try_cast("date").alias("date"),
        (col("count") - retained_count).alias("removed_rows"),
        retained_count.alias("kept_rows"),
    )


def _read_with_day(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    date_col = shard_date("event_date") if table_name in EVENT_TABLES else col("date")
    partition_col = coalesce(date_col.cast("string"), lit(UNDATED))
    return read_input(spark, data_dir, table_name).withColumn("day", partition_col)


def _count_rows_by_day(tables: Mapping[str, PartitionedTable]) -> DataFrame:
    table_dfs = (
        table.read().select(lit(name), "day") for name, table in tables.items()
    )
    combined_df = reduce(DataFrame.union, table_dfs).toDF("table_name", "day")
    return combined_df.groupBy("table_name", "day").count()


def _delete_expired_rows(expired: DataFrame, key: str, copy: PartitionedTable) -> None:
    if partitions := copy.partitions_of(
        semi_join(copy.read().dropna(subset=key), expired, [key])
    ):
        flagged_df = flag_members(
            copy.read(partitions), expired, [key], "expired", scatter="day"
        )
        copy.rewrite_partitions(
            flagged_df.filter("NOT expired").drop("expired"), partitions
        )
