"""Corpus table access and Spark helpers shared by the operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, to_json

from clickloom.operators.ranking import top_n_per_group
from clickloom.sources.folders import Folder, scratch_folder
from clickloom.sources.inputs import input_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark` or `conversations` table."""
    return spark.read.parquet(input_path(data_dir, table))


def doc_id() -> Column:
    """Return `doc_id` cast to bigint. Ids are nullable and not necessarily unique."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def fold_id(num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the document id's decimal string. Null ids get fold -1."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds, lit(-1)
    )


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct(df["*"]).alias("row")


def deduplicate_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate the documents in `row` by `keys`, keeping the lowest id (nulls last).

    Spark deduplicates within each task before the shuffle, so heavily skewed keys are safe.
    """
    order_by = [
        col("row.doc_id").asc_nulls_last(),
        to_json(col("row").dropFields("text")),
    ]
    return top_n_per_group(df, keys, order_by, 1, "rank").drop("rank")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Folder]:
    """Yield a scratch folder for a multi-step job, with eager shuffle file cleanup enabled.

    Each step writes its result to shared storage, so its shuffle files are never read again.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_folder(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
