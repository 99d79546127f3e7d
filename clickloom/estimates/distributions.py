"""Approximate quantiles and frequent items from fixed-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, percentile_approx

from clickloom.functions.events import is_page_view
from clickloom.functions.numbers import safe_divide
from clickloom.settings import ENGAGED_SECONDS
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events, read_input

PERCENTILES = (50, 90, 99)

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def estimate_dwell_quantiles(durations: DataFrame) -> DataFrame:
    """Compute approximate dwell time quantiles and the exact engaged share per category."""
    seconds = col("duration_seconds")
    quantiles = percentile_approx(
        seconds, [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        durations.filter(seconds >= 0)
        .groupBy("item_category")
        .agg(
            count("*").alias("measurements"),
            safe_divide(count_if(seconds >= ENGAGED_SECONDS), count("*")).alias(
                "engaged_share"
            ),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(PERCENTILES)),
        )
    )


def find_frequent_urls(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every URL with at least `share` of all page views, and none with under half that.

    Each date's top URLs come from a frequent-items sketch, so the long tail is never shuffled.
    The error from omitted or miscounted URLs is under `share / 4` of each date's views, so the
    total error is at most `share / 4` of all views.
    """
    top_k = math.ceil(8 / share)
    daily_top_urls = materialize(
        events.filter(is_page_view() & col("page_location").isNotNull())
        .groupBy("date")
        .agg(
            count("*").alias("views"),
            expr(f"approx_top_k(page_location, {top_k}, {4 * top_k})").alias(
                "frequent"
            ),
        )
    )
    return (
        daily_top_urls.select(inline("frequent"))
        .groupBy(col("item").alias("page_location"))
        .agg(F.sum("count").alias("page_views"))
        .withColumn("total_page_views", daily_top_urls.select(F.sum("views")).scalar())
        .filter(col("page_views") >= 0.75 * share * col("total_page_views"))
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail dwell time per category, to assess the engagement threshold."""
    return estimate_dwell_quantiles(read_input(spark, data_dir, "item_durations"))


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that account for a significant share of all page views."""
    return find_frequent_urls(read_events(spark, data_dir))
