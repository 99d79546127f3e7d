"""Profiling and data quality checks for the event export."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    least,
    lit,
    posexplode,
    sort_array,
    unix_date,
    unix_micros,
    when,
)

from clickloom.functions.events import event_digest, has_transaction, has_event_name
from clickloom.functions.numbers import safe_divide
from clickloom.functions.params import has_duplicates
from clickloom.functions.times import DAY, HOUR, shard_date, utc_date
from clickloom.settings import DAY_START_HOUR, TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import resolve_output_folder
from clickloom.sources.inputs import validate_input_schemas, read_events, read_input
from clickloom.sources.tables import VersionedTable

VALUE_FIELDS = {
    "string_entries": "string_value",
    "int_entries": "int_value",
    "double_entries": "double_value",
}


def _defect_conditions() -> dict[str, Column]:
    keys = col("event_params.key")
    day_start = unix_date("date").cast("bigint") * DAY + DAY_START_HOUR * HOUR
    return {
        "missing_user": col(USER_COL).isNull(),
        "missing_session": col("ga_session_id").isNull(),
        "missing_market": col("market_id").isNull(),
        "missing_location": col("page_location").isNull(),
        "doubled_key_events": has_duplicates(array_compact(keys)),
        "invalid_purchases": has_event_name("purchase") & ~has_transaction(),
        "misdated_events": ~col(TIMESTAMP_COL).between(
            day_start, day_start + (DAY - 1)
        ),
    }


def audit_shards(events: DataFrame) -> DataFrame:
    """Count total rows, duplicate rows and rows with each defect per shard.

    Duplicates are detected by digest, so 32 bytes per row are shuffled instead of the full row.
    """
    defects = _defect_conditions()
    flagged_events = events.withColumns({"digest": event_digest(), **defects})
    digest_counts = flagged_events.groupBy("table_suffix", "digest", *defects).count()
    row_count = col("count")
    return digest_counts.groupBy("table_suffix").agg(
        F.sum(row_count).alias("events"),
        F.sum(row_count - 1).alias("repeated_rows"),
        *(
            F.sum(when(col(name), row_count).otherwise(0)).alias(name)
            for name in defects
        ),
    )


def profile_parameters(events: DataFrame) -> DataFrame:
    """Profile the value types and date range of each event and item parameter by event name."""

    def select_params(scope: str, params: Column) -> DataFrame:
        return events.select(
            lit(scope).alias("scope"), "event_name", "date", params.alias("params")
        )

    param_arrays = select_params("event", col("event_params")).union(
        select_params("item", explode("items.item_params"))
    )
    # Sort only the few arrays with duplicate keys, making the duplicates adjacent. Counting a
    # key's second occurrence then counts each affected array once.
    params = col("params")
    grouped_params = when(has_duplicates(params["key"]), sort_array(params)).otherwise(
        params
    )
    entries = (
        param_arrays.withColumn("params", grouped_params)
        .withColumn("keys", params["key"])
        .select("*", posexplode(params).alias("position", "entry"))
    )

    def matches_previous_key(offset: int) -> Column:
        previous_position = col("position") - offset
        return (previous_position >= 0) & get("keys", previous_position).eqNullSafe(
            col("entry.key")
        )

    values = {name: col(f"entry.value.{field}") for name, field in VALUE_FIELDS.items()}
    return entries.groupBy(
        "scope", "event_name", col("entry.key").alias("param_key")
    ).agg(
        count("*").alias("entries"),
        *(count(value).alias(name) for name, value in values.items()),
        count_if(least(*(value.isNull() for value in values.values()))).alias(
            "empty_entries"
        ),
        count_if(matches_previous_key(1) & ~matches_previous_key(2)).alias(
            "doubled_lists"
        ),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def summarize_delivery_lag(deliveries: DataFrame) -> DataFrame:
    """Count deliveries by lag in reporting days, with the cumulative share delivered."""
    adjusted_micros = unix_micros("delivered_at") - DAY_START_HOUR * HOUR
    days_late = datediff(utc_date(adjusted_micros), shard_date("event_date")).alias(
        "days_late"
    )
    counts = deliveries.groupBy(days_late).agg(count("*").alias("deliveries"))
    # With one row per lag value, the data is small enough for an unpartitioned window.
    running_total = F.sum("deliveries").over(Window.orderBy("days_late"))
    total = counts.select(F.sum("deliveries")).scalar()
    return counts.withColumn("share_delivered", safe_divide(running_total, total))


def export_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the export schema, then write duplicate and invalid row counts per shard."""
    validate_input_schemas(spark, data_dir, "web_events")
    table = VersionedTable(
        resolve_output_folder(spark, output_dir) / "export_quality_audit"
    )
    return table.replace(audit_shards(read_events(spark, data_dir)))


def parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameters of each event type to detect tracking changes."""
    return profile_parameters(read_events(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery lag to show how long late-arriving data can change a date's metrics."""
    return summarize_delivery_lag(read_input(spark, data_dir, "late_events"))
