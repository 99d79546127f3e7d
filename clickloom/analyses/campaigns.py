"""First-touch, last-touch and linear attribution of order revenue to campaigns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from clickloom.functions.events import has_user, is_page_view
from clickloom.functions.numbers import sum_money
from clickloom.functions.text import trimmed
from clickloom.functions.times import DAY, floor_to
from clickloom.operators.joins import lookup_join
from clickloom.operators.orders import ORDER_KEY, filter_order_events
from clickloom.operators.ranking import with_cumulative_weight
from clickloom.operators.timeline import (
    DEFAULT_SLICE_WIDTH,
    join_as_of_forward,
    join_as_of_backward,
)
from clickloom.settings import TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events

LOOKBACK = 30 * DAY
CAMPAIGN_PATTERN = "[?&]utm_campaign=([^&#]*)"
NO_CAMPAIGN = "(none)"
USER_CAMPAIGN_KEYS = (USER_COL, "campaign")


def number_campaign_touches(events: DataFrame) -> DataFrame:
    """Return distinct UTM-tagged page views with a sequence `number` per user and campaign."""
    campaign = trimmed(regexp_extract(lower("page_location"), CAMPAIGN_PATTERN, 1))
    touches = (
        events.filter(is_page_view() & has_user())
        .select(USER_COL, TIMESTAMP_COL, campaign.alias("campaign"))
        .filter("campaign != ''")
        .distinct()
    )
    numbered = with_cumulative_weight(
        touches,
        USER_CAMPAIGN_KEYS,
        floor_to(TIMESTAMP_COL, DEFAULT_SLICE_WIDTH),
        [TIMESTAMP_COL],
        lit(1),
    )
    return numbered.select(
        *USER_CAMPAIGN_KEYS, TIMESTAMP_COL, col("weight_before").alias("number")
    )


def attribute_revenue_to_campaigns(
    events: DataFrame, lookback: int = LOOKBACK
) -> DataFrame:
    """Compute each campaign's order count and first-touch, last-touch and linear revenue.

    To avoid joining orders to every touch, as-of joins find each campaign's first and last
    touch in the order's lookback window, and their sequence numbers give the touch count.
    """
    touches = materialize(number_campaign_touches(events))
    finite_revenue = when(
        F.abs("purchase_revenue") < float("inf"), col("purchase_revenue")
    )
    orders = (
        filter_order_events(events)
        .groupBy(*ORDER_KEY)
        .agg(
            F.min(TIMESTAMP_COL).alias(TIMESTAMP_COL),
            coalesce(F.max(finite_revenue), lit(0.0)).alias("revenue"),
        )
    )

    bucket = floor_to(TIMESTAMP_COL, lookback)
    touch_buckets = touches.select(
        *USER_CAMPAIGN_KEYS, explode(array(bucket, bucket + lookback)).alias("span")
    )
    order_campaigns = lookup_join(
        orders.withColumn("span", bucket), touch_buckets.distinct(), [USER_COL, "span"]
    )
    order_campaigns = join_as_of_backward(
        order_campaigns.fillna({"campaign": ""}), touches, USER_CAMPAIGN_KEYS, "last"
    )
    shifted_orders = order_campaigns.withColumn(
        TIMESTAMP_COL, col(TIMESTAMP_COL) - lookback - 1
    )
    order_campaigns = join_as_of_forward(
        materialize(shifted_orders), touches, USER_CAMPAIGN_KEYS, "first"
    )

    order_window = Window.partitionBy(*ORDER_KEY)
    touch_count = col("count")

    def is_boundary_touch(touch_col: str, agg_name: str) -> Column:
        touch = when(
            touch_count > 0, struct(f"{touch_col}.{TIMESTAMP_COL}", "campaign")
        )
        return coalesce(
            touch == call_function(agg_name, touch).over(order_window), lit(True)
        )

    attributed_orders = (
        order_campaigns.withColumn(
            "count", expr("greatest(last.number - first.number + 1, 0)")
        )
        .withColumn("total", F.sum(touch_count).over(order_window))
        .select(
            *ORDER_KEY,
            "revenue",
            when(touch_count > 0, col("campaign"))
            .otherwise(NO_CAMPAIGN)
            .alias("credited"),
            is_boundary_touch("first", "min").alias("is_first"),
            is_boundary_touch("last", "max").alias("is_last"),
            coalesce(try_divide(touch_count, "total"), lit(1.0)).alias("share"),
        )
        .filter("share > 0")
        .distinct()
    )
    return attributed_orders.groupBy(col("credited").alias("campaign")).agg(
        count("*").alias("orders"),
        sum_money("if(is_first, revenue, NULL)").alias("first_touch_revenue"),
        sum_money("if(is_last, revenue, NULL)").alias("last_touch_revenue"),
        sum_money("share * revenue").alias("linear_revenue"),
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute order revenue to campaigns using a 30-day lookback window."""
    return attribute_revenue_to_campaigns(read_events(spark, data_dir))
