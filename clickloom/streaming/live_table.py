"""The streaming event source, and tables that are incrementally updated from it.

No stream uses a watermark: events can arrive days late, and none may be dropped. Exactly-once
results rely on Spark replaying uncommitted micro-batches and on every update being idempotent.
"""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.flatten import flatten_events
from clickloom.session import session_options
from clickloom.sources.folders import Folder, scratch_folder
from clickloom.sources.inputs import input_path
from clickloom.sources.schemas import INPUT_SCHEMAS
from clickloom.sources.tables import PartitionedTable

# Cap the micro-batch size so that a restart loses little work when processing a backlog.
BYTES_PER_BATCH = 256 * 2**30

# A row group can't be split across tasks, so small read splits require small row groups.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 2**20)}

# By default, Spark ignores a new file whose modification time is a week behind the latest file's.
MAX_FILE_AGE = "36500d"

# Keep state that grows with the number of users on disk instead of in executor memory.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each partition has a state store that commits every micro-batch. State that grows only with
# time needs no more partitions than this, regardless of the session's shuffle partition count.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}

# Queries started concurrently must not mistake each other's overrides for the session config.
_QUERY_START_LOCK = threading.Lock()


def read_event_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the exported files as a stream of flattened events, using the declared schema."""
    path = input_path(data_dir, "web_events")
    if Folder(spark, path).is_file():
        # The streaming file source rejects a single file path, so use a glob matching only that file.
        parent_dir, file_name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(INPUT_SCHEMAS["web_events"]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch:
        return flatten_events(
            reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
        )
    return flatten_events(
        reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)
    )


@dataclass(frozen=True)
class LiveTable:
    """A streaming DataFrame and the callbacks that apply its micro-batches to tables in `folder`.

    Spark computes every column of `stream`, so prune unused ones. `condense` reduces a
    micro-batch before it is materialized for `update`, which may then read it repeatedly. `update`
    also receives the batch ID and must be idempotent. `options` are session config overrides that
    apply only to this query.
    """

    folder: Folder
    stream: DataFrame
    update: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    condense: Callable[[DataFrame], DataFrame] | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the query with an optional trigger, e.g. `processingTime="5 minutes"`."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self._on_batch)
        )
        spark = self.folder.spark
        state_conf = {
            key: spark.conf.get(key, default)
            for key, default in ROCKSDB_STATE_CONF.items()
        }
        with _QUERY_START_LOCK, session_options(spark, {**state_conf, **self.options}):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.folder.spark) as scratch:
            updates_df = self.condense(batch_df) if self.condense else batch_df
            self.update(scratch.keep(updates_df, **SMALL_ROW_GROUP_OPTIONS), batch_id)


def create_upsert_table(
    folder: Folder,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    partition_column: str,
    partition_expr: Column,
    options: Mapping[str, str] | None = None,
) -> LiveTable:
    """Create an upsert table for a streaming aggregate. `partition_expr` must depend only on `keys`.

    Each micro-batch holds the latest totals for the keys it changed, so the upsert is idempotent.
    """
    stream_df = aggregated_df.withColumn(partition_column, partition_expr)
    table = PartitionedTable(folder / "table", stream_df.schema, partition_column)
    return LiveTable(
        folder,
        stream_df,
        update=lambda updates_df, _: table.upsert(updates_df, keys),
        read=lambda: table.read().drop(partition_column),
        options=options or {},
    )
