"""Per-user item recommendations.

The model assumes that a user first picks a category and then an item in it. Item probabilities
within a category follow global popularity. Category probabilities follow the user's history,
smoothed towards the global distribution by a weight estimated from how consistently users return
to the same categories. Interactions on the same day usually share one shopping intent, so each
day has equal weight regardless of its item count.

Within one category, and across all categories that a user hasn't interacted with, items therefore
rank by popularity. Each user's exact top items come from the top of a few popularity rankings, so
users need not be scored against the whole catalog.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from clickloom.functions.events import has_user, has_event_name
from clickloom.functions.numbers import safe_divide
from clickloom.functions.text import upper_trimmed
from clickloom.functions.times import shard_name
from clickloom.models.purchase import SPLIT_DATE
from clickloom.operators.counting import with_share
from clickloom.operators.flatten import identified_items
from clickloom.operators.joins import lookup_join, repeat_rows
from clickloom.operators.ranking import top_n_per_group, with_cumulative_weight
from clickloom.settings import USER_COL
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events

# Sentinel category for the catalog-wide ranking. Real categories are upper-cased, so none collides.
ALL_CATEGORIES = "all"

# Bounds for the estimated smoothing weight, in days.
LEAST_SMOOTHING, MOST_SMOOTHING = 1.0, 100.0


def get_user_item_interactions(events: DataFrame) -> DataFrame:
    """Return one row per user and item viewed, added to the cart or purchased.

    Each row has the first interaction date and the item's most frequent category.
    """
    item_events = events.filter(
        has_event_name("view_item", "add_to_cart", "purchase") & has_user()
    )
    category = coalesce(upper_trimmed("item_category"), lit("")).alias("category")
    first_date = F.min("date").alias("date")
    interactions = materialize(
        identified_items(item_events, "item_category")
        .groupBy(USER_COL, "item_id", category)
        .agg(first_date)
    )
    item_categories = (
        interactions.groupBy("item_id", "category")
        .count()
        .groupBy("item_id")
        .agg(F.max(struct("count", "category"))["category"].alias("category"))
    )
    return lookup_join(
        interactions.groupBy(USER_COL, "item_id").agg(first_date),
        item_categories,
        ["item_id"],
    )


def compute_category_affinity(interactions: DataFrame) -> DataFrame:
    """Sum interactions, daily shares and squared daily shares per user and category."""
    daily_share = col("count") / F.sum("count").over(
        Window.partitionBy(USER_COL, "date")
    )
    return (
        interactions.groupBy(USER_COL, "date", "category")
        .count()
        .withColumn("share", daily_share)
        .groupBy(USER_COL, "category")
        .agg(
            F.sum("count").alias("touches"),
            F.sum("share").alias("days"),
            F.sum(col("share") ** 2).alias("squares"),
        )
    )


def estimate_dirichlet_concentration(affinities: DataFrame) -> float:
    """Estimate the Dirichlet concentration of users' category choices by the method of moments.

    Compares how often two different days of the same user agree on a category with how often any
    two interactions do. Users are weighted equally so that heavy users don't dominate.
    """
    days = F.round(F.sum("days"))
    interaction_count = col("touches")
    agreement = safe_divide(F.sum(col("days") ** 2 - col("squares")), days * (days - 1))
    user_agreement = (
        affinities.groupBy(USER_COL)
        .agg(agreement.alias("agreement"))
        .select(avg("agreement"))
    )
    chance_agreement = (
        affinities.groupBy("category")
        .agg(F.sum(interaction_count).alias("touches"))
        .select(safe_divide(F.sum(interaction_count**2), F.sum(interaction_count) ** 2))
    )
    within, between = user_agreement.select("*", chance_agreement.scalar()).first()
    if within is None or within <= between:
        return MOST_SMOOTHING
    return round(
        min(max((1 - within) / (within - between), LEAST_SMOOTHING), MOST_SMOOTHING), 3
    )


def rank_items_by_popularity(interactions: DataFrame) -> DataFrame:
    """Return each item's popularity rank (`place`) within its category and the whole catalog."""
    items = with_share(
        interactions.groupBy("category", "item_id").agg(count("*").alias("users")),
        "users",
        ["category"],
        "in_category",
    ).withColumn("overall", col("users") / interactions.select(count("*")).scalar())
    exploded = items.withColumn(
        "category", explode(array("category", lit(ALL_CATEGORIES)))
    )
    # Many items tie on a low user count, so salt ties across several buckets to avoid skew.
    bucket = -col("users") * 64 + pmod(xxhash64("item_id"), lit(64))
    return with_cumulative_weight(
        exploded, ["category"], bucket, ["item_id"], lit(1)
    ).select(
        "category",
        (col("weight_before") + 1).alias("place"),
        "item_id",
        "in_category",
        "overall",
    )


def recommendations(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` unseen items that each user is most likely to interact with next."""
    interactions = materialize(get_user_item_interactions(history))
    affinities = materialize(compute_category_affinity(interactions))
    user_totals = affinities.groupBy(USER_COL).agg(
        *(F.sum(name).alias(name) for name in ("touches", "days"))
    )
    smoothing = estimate_dirichlet_concentration(affinities)

    # Take enough candidates from each ranking to leave `top_n` after excluding seen items.
    user_categories = affinities.select(USER_COL, "category", "days", "touches").union(
        user_totals.select(USER_COL, lit(ALL_CATEGORIES), lit(0), "touches")
    )
    ranks = repeat_rows(user_categories, col("touches") + top_n).withColumnRenamed(
        "copy_number", "place"
    )
    weight = col("days") * col("in_category") + smoothing * col("overall")
    candidates = lookup_join(
        ranks, rank_items_by_popularity(interactions), ["category", "place"], "inner"
    )
    unseen_items = (
        candidates.select(
            USER_COL, "item_id", weight.alias("weight"), lit(False).alias("touched")
        )
        .union(interactions.select(USER_COL, "item_id", lit(None), lit(True)))
        .groupBy(USER_COL, "item_id")
        .agg(F.max("weight").alias("weight"), bool_or("touched").alias("touched"))
        .filter("NOT touched")
    )
    top_items = top_n_per_group(
        unseen_items, [USER_COL], [desc("weight"), "item_id"], top_n, "item_rank"
    )
    score = col("weight") / (col("days") + smoothing)
    return top_items.join(user_totals, USER_COL).select(
        USER_COL, "item_rank", "item_id", score.alias("score")
    )


def recommend_items(
    spark: SparkSession, data_dir: str, split_date: dt.date = SPLIT_DATE
) -> DataFrame:
    """Recommend ten unseen items per user from views, carts and purchases before `split_date`."""
    history = read_events(spark, data_dir).filter(
        col("event_date") < shard_name(split_date)
    )
    return recommendations(history)
