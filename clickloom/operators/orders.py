"""Order deduplication and item co-occurrence counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from clickloom.functions.events import has_transaction, has_user, has_event_name
from clickloom.operators.joins import lookup_join, repartition_for_explode
from clickloom.settings import USER_COL

ORDER_KEY = (USER_COL, "transaction_id")

ITEMS_PER_BLOCK = 256


def filter_order_events(events: DataFrame) -> DataFrame:
    """Return the purchase events that have both a user and a valid transaction ID."""
    return events.filter(has_event_name("purchase") & has_user() & has_transaction())


def deduplicate_orders(events: DataFrame) -> DataFrame:
    """Deduplicate purchases to one row per order, with its earliest date and maximum revenue."""
    revenue = coalesce(F.max("purchase_revenue"), lit(0.0))
    return (
        filter_order_events(events)
        .groupBy(*ORDER_KEY)
        .agg(F.min("date").alias("order_date"), revenue.alias("revenue"))
    )


def count_item_cooccurrences(
    order_lines: DataFrame, block_size: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Count the orders containing each item pair, given one row per order and `item_id`.

    This is a tiled multiplication of the sparse item-by-order matrix by its transpose. Large
    orders are hashed into blocks of about `block_size` items, and each pair of blocks forms a tile
    that any task can process. Identical tiles, such as those of a recurring order, are multiplied
    once, and the products are aggregated map-side. No task holds an entire large order, and only
    the partial sums are shuffled.
    """
    large_orders = (
        order_lines.groupBy(*ORDER_KEY)
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter(col("blocks") > 1)
    )
    block = pmod(xxhash64("item_id"), "blocks").alias("block")
    items = sort_array(collect_list("item_id")).alias("left")

    def group_into_blocks(df: DataFrame) -> DataFrame:
        return df.groupBy(*ORDER_KEY, "blocks", block).agg(items)

    diagonal = group_into_blocks(
        lookup_join(order_lines, large_orders, ORDER_KEY).fillna({"blocks": 1})
    )
    large_order_blocks = group_into_blocks(
        lookup_join(order_lines, large_orders, ORDER_KEY, "inner")
    )
    off_diagonal = (
        large_order_blocks.filter(col("block") > 0)
        .withColumn("block", explode(sequence(lit(0), col("block") - 1)))
        .join(
            large_order_blocks.select(*ORDER_KEY, "block", col("left").alias("right")),
            [*ORDER_KEY, "block"],
        )
    )
    tiles = (
        diagonal.filter(size("left") > 1)
        .select("left", col("left").alias("right"), lit(True).alias("is_diagonal"))
        .union(off_diagonal.select("left", "right", lit(False)))
        .groupBy("left", "right", "is_diagonal")
        .count()
    )
    left_item = col("one")
    right_item = col("other")
    return (
        repartition_for_explode(tiles, "left", "right")
        .withColumn("one", explode("left"))
        .withColumn("other", explode("right"))
        .filter(~col("is_diagonal") | (left_item < right_item))
        .groupBy(
            least(left_item, right_item).alias("item_a"),
            greatest(left_item, right_item).alias("item_b"),
        )
        .agg(F.sum("count").alias("pair_orders"))
    )
