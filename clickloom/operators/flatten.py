"""Flatten the nested export into event rows and item rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    arrays_zip,
    col,
    expr,
    posexplode,
    posexplode_outer,
)

from clickloom.functions.events import session_key
from clickloom.functions.params import ValueField, has_param, param, param_sql
from clickloom.functions.times import shard_date

# Maps each output column to its parameter key and the value field that the site logs it in.
EVENT_PARAMS: dict[str, tuple[str, ValueField]] = {
    "ga_session_id": ("ga_session_id", "int_value"),
    "engagement_time_msec": ("engagement_time_msec", "int_value"),
    "market_id": ("market_id", "string_value"),
    "priority_region": ("priority_region", "string_value"),
    "page_location": ("page_location", "string_value"),
    "page_title": ("page_title", "string_value"),
    "page_referrer": ("page_referrer", "string_value"),
    "search_term": ("search_term", "string_value"),
    "error_id": ("error_id", "string_value"),
    "registration_step": ("registration_step", "string_value"),
    "event_value": ("value", "double_value"),
}
ITEM_PARAMS: dict[str, tuple[str, ValueField]] = {
    "add_to_cart_type": ("add_to_cart_type", "string_value"),
    "line_of_business": ("line_of_business", "string_value"),
    "item_sku": ("item_sku", "int_value"),
}


def flatten_events(events: DataFrame) -> DataFrame:
    """Add `date`, `session_id` and a typed column for each known parameter and nested field.

    This is only a projection, so column pruning and predicate pushdown to the scan still apply.
    """
    columns = {
        "date": shard_date("event_date"),
        "hostname": col("device.web_info.hostname"),
        "transaction_id": col("ecommerce.transaction_id"),
        "purchase_revenue": col("ecommerce.purchase_revenue"),
        "is_checkout_error": has_param("error_id", "checkout"),
        **{name: param(key, field) for name, (key, field) in EVENT_PARAMS.items()},
    }
    return events.withColumns(columns).withColumn("session_id", session_key())


def explode_param(events: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null string value of event parameter `key`, in a column of that name."""
    entries = arrays_zip("event_params.key", "event_params.value.string_value")
    return (
        events.filter(array_contains("event_params.key", key))
        .withColumn("_entry", F.explode(entries))
        .withColumn(key, col("_entry.string_value"))
        .filter((col("_entry.key") == key) & col(key).isNotNull())
        .drop("_entry")
    )


def explode_items(
    events: DataFrame, *columns: str, keep_empty: bool = False
) -> DataFrame:
    """Explode events into one row per item, with `item_position` and the requested item columns.

    Each column is an item field or one of `ITEM_PARAMS`. With `keep_empty`, an event without
    items produces one row with null item columns.

    Exploding `items` directly would read every field of every item. Zipping the requested fields
    first lets the scan prune the others.
    """
    params = [name for name in columns if name in ITEM_PARAMS]
    fields = [name for name in columns if name not in ITEM_PARAMS]
    source_fields = fields + ["item_params"] if params else fields
    items = arrays_zip(*(col(f"items.{name}").alias(name) for name in source_fields))
    explode = posexplode_outer if keep_empty else posexplode
    values = {name: col(f"item.{name}") for name in fields}
    values |= {name: param(*ITEM_PARAMS[name], "item.item_params") for name in params}
    return events.select(
        "*", explode(items).alias("item_position", "item")
    ).withColumns(values)


def greatest_of_items(column: str) -> Column:
    """Return the maximum string value of an item column across an event's items."""
    if column not in ITEM_PARAMS:
        return array_max(f"items.{column}")
    value_sql = param_sql(*ITEM_PARAMS[column], "params")
    return expr(
        f"array_max(transform(items.item_params, params -> string({value_sql})))"
    )


def identified_items(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per item with a non-null `item_id`, with that ID and the requested columns."""
    return explode_items(events, "item_id", *columns).filter(col("item_id").isNotNull())
