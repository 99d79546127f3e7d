"""Item analyses: list click-through, cart abandonment, top items, market baskets and reorders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    lower,
    median,
    row_number,
    when,
)

from clickloom.functions.events import (
    has_session,
    has_user,
    has_event_name,
    session_key,
)
from clickloom.functions.numbers import safe_divide
from clickloom.functions.text import upper_trimmed
from clickloom.functions.times import MINUTE, WEEK, month_start
from clickloom.operators.counting import DistinctCount, distinct_counts
from clickloom.operators.flatten import identified_items
from clickloom.operators.joins import lookup_join
from clickloom.operators.orders import (
    ORDER_KEY,
    filter_order_events,
    count_item_cooccurrences,
)
from clickloom.operators.ranking import top_n_per_group
from clickloom.operators.timeline import flag_followed_within
from clickloom.settings import NOT_SET, SESSION_KEY, TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events


def compute_ctr_by_list_position(
    events: DataFrame, click_window: int = 30 * MINUTE
) -> DataFrame:
    """Compute CTR by 1-based list position from same-session item views within `click_window`."""
    item_events = materialize(
        identified_items(
            events.filter(has_event_name("view_item_list", "view_item") & has_session())
        )
        .select(*SESSION_KEY, "item_id", "event_name", TIMESTAMP_COL, "item_position")
        .distinct()
    )
    impressions = item_events.filter(has_event_name("view_item_list"))
    views = item_events.filter(has_event_name("view_item"))
    return (
        flag_followed_within(
            impressions, views, [*SESSION_KEY, "item_id"], click_window, "opened"
        )
        .groupBy((col("item_position") + 1).alias("list_position"))
        .agg(count("*").alias("impressions"), count_if("opened").alias("opened"))
        .withColumn("click_through_rate", safe_divide("opened", "impressions"))
    )


def summarize_cart_outcomes(
    events: DataFrame, conversion_window: int = WEEK
) -> DataFrame:
    """Count carts per month and item as bought in session, bought later or abandoned.

    Only purchases within `conversion_window` of the session's first add of the item count.
    """
    item_events = materialize(
        identified_items(
            events.filter(has_event_name("add_to_cart", "purchase") & has_user())
        )
        .select(*SESSION_KEY, "item_id", "event_name", TIMESTAMP_COL, "date")
        .distinct()
    )
    purchases = item_events.filter(has_event_name("purchase"))
    carts = (
        item_events.filter(has_event_name("add_to_cart") & has_session())
        .groupBy(*SESSION_KEY, "item_id")
        .agg(
            F.min(TIMESTAMP_COL).alias(TIMESTAMP_COL),
            month_start(F.min("date")).alias("month"),
        )
    )
    carts = flag_followed_within(
        carts, purchases, [*SESSION_KEY, "item_id"], conversion_window, "in_session"
    )
    carts = flag_followed_within(
        carts, purchases, [USER_COL, "item_id"], conversion_window, "bought"
    )
    return (
        carts.groupBy("month", "item_id")
        .agg(
            count("*").alias("carts"),
            count_if("in_session").alias("bought_in_session"),
            count_if(col("bought") & ~col("in_session")).alias("bought_later"),
            count_if(~col("bought")).alias("abandoned"),
        )
        .withColumn("abandonment_rate", safe_divide("abandoned", "carts"))
    )


def count_cart_removals_by_source(events: DataFrame) -> DataFrame:
    """Count items added, and later removed in the same session, per lowercased cart source."""
    is_cart_add = has_event_name("add_to_cart")
    cart_events = events.filter(
        has_event_name("add_to_cart", "remove_from_cart") & has_session()
    )
    source = when(is_cart_add, coalesce(lower("add_to_cart_type"), lit(NOT_SET)))
    cart_changes = (
        identified_items(cart_events, "add_to_cart_type")
        .groupBy(*SESSION_KEY, "item_id", source.alias("add_to_cart_type"))
        .agg(
            F.min(TIMESTAMP_COL).alias("added"),
            F.max(when(~is_cart_add, col(TIMESTAMP_COL))).alias("removed"),
        )
    )
    # Each (session, item) pair now has one row per source, plus one for all its removals.
    last_removal = F.max("removed").over(Window.partitionBy(*SESSION_KEY, "item_id"))
    return (
        cart_changes.withColumn("was_removed", last_removal > col("added"))
        .dropna(subset="add_to_cart_type")
        .groupBy("add_to_cart_type")
        .agg(count("*").alias("carts"), count_if("was_removed").alias("removed"))
        .withColumn("removal_rate", safe_divide("removed", "carts"))
    )


def find_most_added_items(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top items by add-to-cart sessions, per month and normalized market ID."""
    hits = events.filter(
        has_event_name("add_to_cart", "view_item") & has_session()
    ).withColumns(
        {
            "month": month_start("date"),
            "market_id": upper_trimmed("market_id"),
            "session": session_key(":"),
        }
    )
    group_cols = ["month", "market_id"]
    item_counts = distinct_counts(
        identified_items(hits),
        [*group_cols, "item_id"],
        cart_sessions=DistinctCount("session", has_event_name("add_to_cart")),
        view_sessions=DistinctCount("session", has_event_name("view_item")),
    ).filter(col("cart_sessions") > 0)
    sort_order = [desc("cart_sessions"), "item_id"]
    return top_n_per_group(
        item_counts, group_cols, sort_order, limit, "item_rank"
    ).select(*group_cols, "item_rank", "item_id", "cart_sessions", "view_sessions")


def compute_item_associations(events: DataFrame) -> DataFrame:
    """Compute confidence and lift for every pair of items that co-occur in an order."""
    order_items = materialize(
        identified_items(filter_order_events(events))
        .select(*ORDER_KEY, "item_id")
        .distinct()
    )
    total_orders = order_items.select(count_distinct(*ORDER_KEY)).scalar()
    orders_per_item = order_items.groupBy("item_id").count()

    pairs = count_item_cooccurrences(order_items)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            orders_per_item.toDF(f"item_{side}", f"orders_{side}"),
            [f"item_{side}"],
        )
    confidence_a_to_b = safe_divide("pair_orders", "orders_a")
    return pairs.select(
        "*",
        confidence_a_to_b.alias("confidence_a_to_b"),
        safe_divide("pair_orders", "orders_b").alias("confidence_b_to_a"),
        safe_divide(confidence_a_to_b * total_orders, "orders_b").alias("lift"),
    )


def compute_reorder_intervals(events: DataFrame) -> DataFrame:
    """Compute each item's buyer counts and the days between a buyer's consecutive purchases.

    A buyer has at most one row per item and day, and the exact median only tracks the frequency
    of each gap, so both window partitions and aggregation state are bounded by the date range.
    """
    user_item_window = Window.partitionBy(USER_COL, "item_id").orderBy("date")
    return (
        identified_items(events.filter(has_event_name("purchase") & has_user()))
        .select(USER_COL, "item_id", "date")
        .distinct()
        .select(
            "item_id",
            row_number().over(user_item_window).alias("nth"),
            datediff("date", lag("date").over(user_item_window)).alias("gap"),
        )
        .groupBy("item_id")
        .agg(
            count_if(col("nth") == 1).alias("buyers"),
            count_if(col("nth") == 2).alias("repeat_buyers"),
            count("gap").alias("reorders"),
            avg("gap").alias("mean_gap_days"),
            median("gap").alias("median_gap_days"),
        )
    )


def list_position_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure click-through rate by an item's position in a product list."""
    return compute_ctr_by_list_position(read_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's monthly carts as bought in session, bought within a week or abandoned."""
    return summarize_cart_outcomes(read_events(spark, data_dir))


def cart_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the same-session cart removal rate for each add-to-cart source."""
    return count_cart_removals_by_source(read_events(spark, data_dir))


def top_items_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten items most often added to the cart in each market and month."""
    return find_most_added_items(read_events(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """List co-purchased item pairs with confidence and lift, for product recommendations."""
    return compute_item_associations(read_events(spark, data_dir))


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's repeat buyers and the mean and median days between their purchases."""
    return compute_reorder_intervals(read_events(spark, data_dir))
