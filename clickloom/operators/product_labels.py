"""Product labels for pages.

Page views have no items. A page's product is inferred from the item events logged in the same
session on the same URL, ignoring the query string and fragment.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.functions.events import is_page_view, has_event_name
from clickloom.functions.urls import clean_address
from clickloom.operators.flatten import greatest_of_items
from clickloom.operators.joins import lookup_join
from clickloom.settings import PAGE_VIEW_EVENTS, SESSION_KEY

SkuSource = Literal["item_id", "item_sku"]

PRODUCT_LABELS = ("item_sku", "product_class", "super_class", "line_of_business")

# The events whose items describe the page on which they were logged.
PAGE_EVENTS = (*PAGE_VIEW_EVENTS, "view_item", "add_to_cart")


def with_join_key(events: DataFrame) -> DataFrame:
    """Add `join_key`, the normalized URL used to join page views to item events."""
    return events.withColumn("join_key", clean_address(col("page_location")))


def with_product_labels(
    events: DataFrame, sku_source: SkuSource = "item_id"
) -> DataFrame:
    """Add `PRODUCT_LABELS` as the maximum over each event's items, keeping one row per event.

    `sku_source` selects either the item ID or the numeric SKU parameter.
    """
    source_cols = (sku_source, "item_category", "item_variant", "line_of_business")
    return events.withColumns(
        dict(zip(PRODUCT_LABELS, map(greatest_of_items, source_cols)))
    )


def max_label_aggregates(*labels: str) -> list[Column]:
    """Build a `max` aggregate for each label, so that the chosen value is deterministic."""
    return [F.max(label).alias(label) for label in labels]


def label_page_views(
    events: DataFrame, sku_source: SkuSource = "item_id", **extra_skus: SkuSource
) -> DataFrame:
    """Return every page view with its page's `PRODUCT_LABELS`, null if no item was logged there.

    The join is null-safe on user, session ID and URL. Items are aggregated to one row per session
    and page before the join. `extra_skus` maps additional SKU columns to their sources.
    """
    join_keys = [*SESSION_KEY, "join_key"]
    page_events = with_join_key(events.filter(has_event_name(*PAGE_EVENTS)))
    labels = (
        with_product_labels(
            page_events.filter("size(items.item_category) > 0"), sku_source
        )
        .withColumns(
            {name: greatest_of_items(source) for name, source in extra_skus.items()}
        )
        .groupBy(*join_keys)
        .agg(*max_label_aggregates(*PRODUCT_LABELS, *extra_skus))
    )
    return lookup_join(page_events.filter(is_page_view()), labels, join_keys)
