"""Table storage strategies: full refresh, partition overwrite and upsert by key.

All assume a single writer per table, or per partition, at a time.
"""

import re
import secrets
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, spark_partition_id
from pyspark.sql.types import StructType

from clickloom.operators.joins import lookup_join, semi_join
from clickloom.session import session_options
from clickloom.sources.folders import COMPRESSION_OPTIONS, Folder, staging_folder

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
RECOVERED_MARKER = "_RECOVERED"
VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-(.*)")
LAYER_NAME_PATTERN = re.compile(r"writes-(\d+)-(\d+)-\w+")

# Each task sorts its output, and nested rows take about 30x their Parquet size in memory. Tasks
# that write without a shuffle therefore need small input splits to keep the sort from spilling.
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
}

# A partition is rebalanced if its files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 1_000


@dataclass(frozen=True)
class VersionedTable:
    """A full-refresh table that writes each version to a new numbered folder.

    The latest complete folder is the current version. A failed rebuild leaves the previous
    version active, and readers never see a partial write.
    """

    folder: Folder

    def replace(self, df: DataFrame, label: str = "full") -> DataFrame:
        """Write `df` as a new version and read it back. `label` identifies the run."""
        return _write_with_success_marker(df, self.next_version(label))

    def next_version(self, label: str) -> Folder:
        """Return the next version's folder, which becomes current once it has a success marker."""
        versions = self._versions()
        version_number = int(versions[0][1]) + 1 if versions else 1
        return self.folder / f"v{version_number:08d}-{label}"

    def superseded(self, keep: int = 1) -> list[str]:
        """Return the paths older than the latest `keep` complete versions, which can be expired."""
        folders = [self.folder / version[0] for version in self._versions()]
        retained_indices = [
            i for i, folder in enumerate(folders) if _is_complete(folder)
        ][: max(keep, 1)]
        return (
            [folder.path for folder in folders[retained_indices[-1] + 1 :]]
            if retained_indices
            else []
        )

    def label(self) -> str | None:
        """Return the current version's label, or None if there is no complete version."""
        current = self._current()
        return current[2] if current else None

    def exists(self) -> bool:
        """Return whether the table has a complete version."""
        return self._current() is not None

    def location(self) -> str:
        """Return the path of the current version."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(
                f"No table has been published in {self.folder.path}"
            )
        return (self.folder / current[0]).path

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.folder.spark.read.parquet(self.location())

    def _versions(self) -> list[re.Match]:
        matches = map(VERSION_NAME_PATTERN.fullmatch, reversed(self.folder.names()))
        return [match for match in matches if match]

    def _current(self) -> re.Match | None:
        return next(
            (v for v in self._versions() if _is_complete(self.folder / v[0])), None
        )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with Hive-style `column=value` partitions that are updated independently.

    The partition column must be low-cardinality and non-null: dates, bucket numbers or simple
    strings. Files are sorted by `sorted_by` to enable data skipping on those columns.

    Rows are shuffled by partition, which inflates wide rows to several times their stored size.
    Additional rows read directly from files can be passed as `carried` to bypass the shuffle,
    except in partitions where that would produce small files.
    """

    folder: Folder
    schema: StructType | str
    partition_column: str
    sorted_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether anything has been written to the table."""
        return self.folder.exists()

    def stored_partitions(self) -> set[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self.partition_column}="
        return {
            name[len(prefix) :]
            for name in self.folder.names()
            if name.startswith(prefix)
        }

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing the files in any others."""
        if partitions is None:
            paths = [self.folder.path] if self.exists() else []
        else:
            paths = [
                self._path(value) for value in sorted(self._stored_among(partitions))
            ]
        spark = self.folder.spark
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct partition values in `df`."""
        return {
            value for (value,) in df.select(self.partition_column).distinct().collect()
        }

    def append(self, df: DataFrame, carried: DataFrame | None = None) -> None:
        """Append rows to their partitions."""
        # With the default attempt ID, the commit would also pick up files left by a killed run.
        attempt_id = secrets.randbits(31)
        with self._gathered(df, carried) as rebalanced_df:
            writer = self._writer(rebalanced_df).option(
                "mapreduce.job.application.attempt.id", attempt_id
            )
            writer.mode("append").parquet(self.folder.path)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], carried: DataFrame | None = None
    ) -> None:
        """Append only rows whose key is not already stored, making the load idempotent.

        `carried` rows are not checked, so the caller must ensure they are new.
        """
        if self.exists():
            existing_keys_df = self.read(self.partitions_of(df)).select(*keys)
            df = df.join(existing_keys_df, list(keys), "left_anti")
        self.append(df, carried)

    def replace_partitions(self, df: DataFrame, gather: bool = True) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged.

        If `gather` is False, skip rebalancing: each task writes a file per partition in its data.
        """
        writer = self._writer(self._rebalanced(df) if gather else df).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder.path)

    def rewrite_partitions(
        self, df: DataFrame, partitions: Collection, carried: DataFrame | None = None
    ) -> None:
        """Overwrite `partitions` with `df` and `carried`, which may be derived from them.

        An interrupted overwrite can lose a partition, and with it the data needed to recompute
        it. The rows are therefore staged first so that `recover` can complete the overwrite.
        """
        existing_partitions = self._stored_among(partitions)
        with self._gathered(df, carried) as rebalanced_df:
            if not existing_partitions:
                self.replace_partitions(rebalanced_df, gather=False)
                return
            with staging_folder(self._staged) as staging:
                # Once staged, `carried` rows are indistinguishable from rows that need rebalancing.
                staged_df = _write_with_success_marker(
                    df if carried is None else rebalanced_df, staging
                )
                self.replace_partitions(staged_df, gather=carried is None)
                empty_writer = (
                    staged_df.drop(self.partition_column)
                    .limit(0)
                    .write.mode("overwrite")
                )
                for partition in existing_partitions - set(
                    map(str, self.partitions_of(staged_df))
                ):
                    empty_writer.parquet(self._path(partition))

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before reading rows to rewrite them."""
        for name in self._staged.names():
            staging = self._staged / name
            if _is_complete(staging) and not (staging / RECOVERED_MARKER).exists():
                self.replace_partitions(self.folder.spark.read.parquet(staging.path))
                staging.mark(RECOVERED_MARKER)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], outdated: DataFrame | None = None
    ) -> None:
        """Upsert `df` by partition and key, and delete existing rows whose keys are in `outdated`.

        Only the affected partitions are read and rewritten. The operation is idempotent.
        """
        if not self.exists():
            self.replace_partitions(df)
            return
        self.recover()
        keys = [self.partition_column, *keys]
        changed_keys_df = df.select(*keys)
        if outdated is not None:
            changed_keys_df = changed_keys_df.union(outdated.select(*keys))
        affected_partitions = self.partitions_of(changed_keys_df)
        unchanged_df = lookup_join(
            self.read(affected_partitions),
            changed_keys_df.distinct(),
            keys,
            "left_anti",
        )
        self.rewrite_partitions(unchanged_df.unionByName(df), affected_partitions)

    @property
    def _staged(self) -> Folder:
        return self.folder / "_staged"

    def _path(self, partition: str) -> str:
        return (self.folder / f"{self.partition_column}={partition}").path

    def _stored_among(self, partitions: Collection) -> set[str]:
        return self.stored_partitions() & set(map(str, partitions))

    @contextmanager
    def _gathered(
        self, df: DataFrame, carried: DataFrame | None
    ) -> Iterator[DataFrame]:
        """Yield all rows, rebalanced as needed to avoid small files. Write them inside the block."""
        if carried is None:
            yield self._rebalanced(df)
            return
        with session_options(carried.sparkSession, SMALL_SPLITS_CONF):
            rows_per_file_df = carried.groupBy(
                self.partition_column, spark_partition_id()
            ).count()
            avg_rows_df = rows_per_file_df.groupBy(self.partition_column).agg(
                avg("count").alias("_rows")
            )
            small_file_partitions = self.partitions_of(
                avg_rows_df.filter(col("_rows") < MIN_ROWS_PER_FILE)
            )
            needs_shuffle = col(self.partition_column).isin(list(small_file_partitions))
            rebalanced_df = self._rebalanced(
                carried.filter(needs_shuffle).unionByName(df)
            )
            yield carried.filter(~needs_shuffle).union(rebalanced_df)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        # Rebalancing produces one file per small partition and splits large ones across tasks.
        return df.hint("rebalance", self.partition_column)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(self.partition_column, *self.sorted_by)
        return sorted_df.write.options(**COMPRESSION_OPTIONS).partitionBy(
            self.partition_column
        )


class _Layer(NamedTuple):
    first: int
    last: int
    folder: Folder


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upserts write only incoming rows, regardless of key distribution.

    Each upsert is an atomic, sequentially numbered write, and each key resolves to the rows from
    its latest write. Layers are compacted once they approach the size of the next older layer,
    which keeps the layer count low and write amplification logarithmic.
    """

    folder: Folder
    schema: StructType | str
    keys: Sequence[str]
    sorted_by: Sequence[str] = ()

    def writes(self) -> int:
        """Return the number of committed upserts."""
        return next((layer.last for layer in self._layers()), 0)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those matching `keys_df`, which has a subset of the key columns."""
        if not (layers := self._layers()):
            return self.folder.spark.createDataFrame([], self.schema).limit(0)
        return (
            self._latest(layers, keys_df)
            .filter("NOT _removed")
            .drop("_write", "_removed")
        )

    def upsert(self, df: DataFrame, outdated: DataFrame | None = None) -> None:
        """Upsert `df`, replacing all rows with its keys, and write tombstones for `outdated` keys."""
        self._compact()
        write_id = self.writes() + 1
        df = df.withColumn("_removed", lit(False))
        if outdated is not None:
            tombstones_df = outdated.select(*self.keys, lit(True).alias("_removed"))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(
            df.withColumn("_write", lit(write_id).cast("bigint")), write_id, write_id
        )

    def _compact(self) -> None:
        layers = self._layers()
        layers_to_merge = []
        total_bytes = 0
        for layer in layers:
            if layers_to_merge and layer.folder.size() > 2 * total_bytes:
                break
            layers_to_merge.append(layer)
            total_bytes += layer.folder.size()
        if len(layers_to_merge) > 1:
            merged_df = self._latest(layers_to_merge)
            merged_df = (
                merged_df.filter("NOT _removed")
                if layers_to_merge == layers
                else merged_df
            )
            self._write(merged_df, layers_to_merge[-1].first, layers_to_merge[0].last)

    def _layers(self) -> list[_Layer]:
        """Return the complete layers not superseded by compaction, newest first."""
        matches = filter(None, map(LAYER_NAME_PATTERN.fullmatch, self.folder.names()))
        candidates = (
            _Layer(int(match[1]), int(match[2]), self.folder / match[0])
            for match in matches
        )
        layers = []
        for layer in sorted(candidates, key=lambda layer: (-layer.last, layer.first)):
            if (not layers or layer.last < layers[-1].first) and _is_complete(
                layer.folder
            ):
                layers.append(layer)
        return layers

    def _latest(
        self, layers: Sequence[_Layer], keys_df: DataFrame | None = None
    ) -> DataFrame:
        def read_layers(selected_layers: Sequence[_Layer]) -> DataFrame:
            df = self.folder.spark.read.parquet(
                *(layer.folder.path for layer in selected_layers)
            )
            return df if keys_df is None else semi_join(df, keys_df, keys_df.columns)

        if len(layers) == 1:
            return read_layers(layers)
        latest_writes_df = (
            read_layers(layers[:-1])
            .groupBy(*self.keys)
            .agg(F.max("_write").alias("_newest"))
        )
        df = lookup_join(read_layers(layers), latest_writes_df, self.keys)
        return df.filter("_newest IS NULL OR _newest = _write").drop("_newest")

    def _write(self, df: DataFrame, first_write_id: int, last_write_id: int) -> None:
        output_df = (
            df.orderBy(*self.sorted_by) if self.sorted_by else df.hint("rebalance")
        )
        _write_with_success_marker(
            output_df,
            self.folder.unique_child(f"writes-{first_write_id}-{last_write_id}"),
        )


def _is_complete(folder: Folder) -> bool:
    return (folder / SUCCESS_MARKER).exists()


def _write_with_success_marker(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)
