"""A date-partitioned event store with exactly-once ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, xxhash64
from pyspark.sql.types import BinaryType

from clickloom.functions.events import event_digest
from clickloom.functions.numbers import sum_array_sizes
from clickloom.functions.times import shard_date
from clickloom.operators.joins import split_by_bloom_filter
from clickloom.settings import TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import Folder, resolve_output_folder, scratch_folder
from clickloom.sources.schemas import EVENT_FIELDS, nullable_struct
from clickloom.sources.tables import PartitionedTable
from clickloom.streaming.live_table import LiveTable, read_event_stream

STORED_EVENTS_SCHEMA = nullable_struct(**EVENT_FIELDS, digest=BinaryType())


def live_event_store(events_df: DataFrame, folder: Folder) -> LiveTable:
    """Append events whose digest is not already in their date partition.

    Duplicates share an event date, so each batch is checked against only a few columns of the
    affected partitions. Duplicates can arrive any time apart, and no streaming state is needed.
    """
    store = PartitionedTable(folder / "events", STORED_EVENTS_SCHEMA, "event_date")
    return LiveTable(
        folder,
        events_df.select(*EVENT_FIELDS),
        update=lambda batch_df, _: _deduplicate_and_append(store, batch_df),
        read=lambda: store.read().select(*EVENT_FIELDS),
    )


def stream_event_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest events exactly once despite duplicates and restarts, then summarize by date and name."""
    events_df = read_event_stream(spark, data_dir, files_per_batch)
    stored_df = live_event_store(
        events_df, resolve_output_folder(spark, output_dir) / "event_store"
    ).catch_up()
    return stored_df.groupBy(
        shard_date("event_date").alias("event_date"), "event_name"
    ).agg(
        count("*").alias("events"),
        count_distinct(USER_COL).alias("users"),
        sum_array_sizes("items.quantity").alias("item_entries"),
    )


def _deduplicate_and_append(store: PartitionedTable, batch_df: DataFrame) -> None:
    """Deduplicate the batch and append the events that are not already stored.

    An event with a unique combination of timestamp, date, name and user has no duplicates.
    Shuffling just a hash of that key finds the candidate duplicates, and only those rows are
    shuffled in full to be compared by digest.
    """
    key_hash = xxhash64(TIMESTAMP_COL, "event_date", "event_name", USER_COL).alias(
        "identity"
    )
    columns = [*EVENT_FIELDS, event_digest().alias("digest")]
    stored_df = store.read(store.partitions_of(batch_df))
    hash_counts_df = (
        batch_df.select(key_hash)
        .union(stored_df.select(key_hash))
        .groupBy("identity")
        .count()
    )
    with scratch_folder(store.folder.spark) as scratch:
        duplicate_hashes_df = scratch.keep(
            hash_counts_df.filter("count > 1").select("identity")
        )
        candidates_df, unique_df = split_by_bloom_filter(
            batch_df.select("*", key_hash), duplicate_hashes_df, ["identity"]
        )
        deduplicated_df = candidates_df.select(*columns).dropDuplicates(["digest"])
        store.append_new(
            deduplicated_df, ["digest"], carried=unique_df.select(*columns)
        )
