"""Readers for the input tables.

Each input is stored as `NAME.parquet` in the data folder, either as a file or a folder of files.
If `web_events.parquet` is partitioned by `table_suffix`, date filters prune entire shards.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.times import shard_name
from clickloom.operators.flatten import flatten_events
from clickloom.sources.folders import Folder
from clickloom.sources.schemas import INPUT_SCHEMAS, validate_schema


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event export with parameters flattened into columns. Unused columns are pruned."""
    return flatten_events(read_input(spark, data_dir, "web_events"))


def validate_input_schemas(
    spark: SparkSession, data_dir: str, *table_names: str
) -> None:
    """Validate stored table schemas, since a missing column would otherwise be read as null."""
    for table_name in table_names:
        path = input_path(data_dir, table_name)
        df = spark.read.parquet(path)
        if any(
            name.startswith("table_suffix=") for name in Folder(spark, path).names()
        ):
            # Partition type inference would otherwise treat the shard names as numbers.
            df = df.withColumn("table_suffix", col("table_suffix").cast("string"))
        validate_schema(table_name, df.schema)


def filter_shards_by_date(
    events_df: DataFrame, start_date: dt.date, run_date: dt.date
) -> DataFrame:
    """Filter to the daily shards from `start_date` (inclusive) to `run_date` (exclusive).

    Shard names are compared as strings, which excludes the provisional `intraday_` shards.
    """
    end_date = run_date - dt.timedelta(days=1)
    return events_df.filter(
        col("table_suffix").between(shard_name(start_date), shard_name(end_date))
    )
