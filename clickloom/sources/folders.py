"""Shared storage folders for job outputs and for scratch tables that truncate lineage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Write options for tables that grow with event volume.
COMPRESSION_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class Folder:
    """A path on any file system that the Spark session can write to."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def unique_child(self, prefix: str) -> "Folder":
        """Return a child path that is unique across runs."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = _hadoop_path(self)
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        fs, path = _hadoop_path(self)
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        fs, path = _hadoop_path(self)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = _hadoop_path(self)
        return fs.getContentSummary(path).getLength()

    def mark(self, name: str) -> None:
        """Create an empty marker file to record that a step has completed."""
        fs, path = _hadoop_path(self / name)
        fs.createNewFile(path)

    def keep(self, df: DataFrame, **options: str) -> DataFrame:
        """Write `df` to a new Parquet table in this folder and read it back to truncate lineage."""
        path = self.unique_child("rows").path
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the job's output folder: `output_dir` if given, or a new folder on shared storage."""
    if output_dir is None:
        return get_shared_folder(spark).unique_child("clickloom-output")
    return Folder(spark, str(output_dir))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse in a scratch table that survives executor loss.

    The table is written to its own new folder, which is deleted when the application exits.
    """
    scratch = get_shared_folder(df.sparkSession).unique_child("clickloom-scratch")
    materialized_df = scratch.keep(df)
    fs, path = _hadoop_path(scratch)
    fs.deleteOnExit(path)
    return materialized_df


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new folder on shared storage for temporary tables, and delete it on exit."""
    scratch = get_shared_folder(spark).unique_child("clickloom-scratch")
    try:
        yield scratch
    finally:
        _delete_folder(scratch)


@contextmanager
def staging_folder(parent: Folder) -> Iterator[Folder]:
    """Yield a staging folder for one Parquet table, deleted on success and retained on failure."""
    staging = parent.unique_child("rows")
    yield staging
    # Delete the marker first so that a partially deleted table never looks complete.
    _delete_folder(staging / "_SUCCESS")
    _delete_folder(staging)


class JobFolderRegistry:
    """Tracks the folders created by the running job, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._made: dict[str, Folder] = {}

    @contextmanager
    def making(self, folder: Folder) -> Iterator[None]:
        """Register the folder if it didn't already exist and the block that writes it succeeds."""
        is_new = not folder.exists()
        yield
        if is_new:
            self._made[folder.path] = folder

    def discard(self, path: str) -> bool:
        """Delete the folder at `path` if this job created it. Otherwise return False."""
        if path not in self._made:
            return False
        _delete_folder(self._made.pop(path))
        return True


def _delete_folder(folder: Folder) -> None:
    fs, path = _hadoop_path(folder)
    fs.delete(path, True)


def _hadoop_path(folder: Folder):
    path = getattr(folder.spark._jvm, "org.apache.hadoop.fs.Path")(folder.path)
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path
