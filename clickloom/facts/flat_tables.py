"""Flattened export tables for tools that don't support arrays and structs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.operators.flatten import ITEM_PARAMS, explode_items
from clickloom.settings import TIMESTAMP_COL, USER_COL
from clickloom.sources.inputs import read_events

EVENT_COLUMNS = ("date", TIMESTAMP_COL, "event_name", USER_COL)
ITEM_FIELDS = (
    "item_id",
    "item_name",
    "item_category",
    "item_variant",
    "quantity",
    "price",
)


def flatten_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event with its session key and parameters as typed columns."""
    return read_events(spark, data_dir).select(
        *EVENT_COLUMNS,
        "ga_session_id",
        "session_id",
        "market_id",
        "priority_region",
        "page_location",
        "page_title",
        "error_id",
        "registration_step",
        "event_value",
        "hostname",
        "transaction_id",
        "purchase_revenue",
    )


def flatten_event_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode items with typed parameters and a decimal price; events with none keep one row."""
    columns = (*ITEM_FIELDS, *ITEM_PARAMS)
    return (
        explode_items(read_events(spark, data_dir), *columns, keep_empty=True)
        .select(*EVENT_COLUMNS, "item_position", *columns)
        .withColumn("price", col("price").try_cast("decimal(38,9)"))
    )
