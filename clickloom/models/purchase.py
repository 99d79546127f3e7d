"""Purchase propensity and cart conversion models.

Both jobs train on events before a split date and return the later outcome alongside each score,
so every run doubles as a holdout evaluation.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from clickloom.functions.events import (
    has_session,
    has_user,
    is_page_view,
    has_event_name,
    step_flags,
)
from clickloom.functions.times import DAY, SECOND, utc_midnight
from clickloom.operators.counting import aggregate_flags
from clickloom.operators.joins import lookup_join
from clickloom.settings import SESSION_KEY, TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import materialize, scratch_folder
from clickloom.sources.inputs import read_events

SPLIT_DATE = dt.date(2026, 1, 1)
HORIZON = dt.timedelta(days=28)


def _is_signed_in() -> Column:
    return col("user_id") != ""


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return a scoring expression over the same features.

    Falls back to the Laplace-smoothed positive rate if either class is missing. Coefficients are
    rounded to four decimals so that task completion order does not affect the scores.
    """
    features = [feature.cast("double") for feature in features]
    with scratch_folder(examples.sparkSession) as scratch:
        training_df = scratch.keep(
            examples.select(
                array(*features).alias("features"), label.cast("int").alias("label")
            )
        )
        num_examples, num_positives = training_df.select(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positives in (0, num_examples):
            return lit((num_positives + 1) / (num_examples + 2))
        vectorized_df = training_df.withColumn(
            "features", array_to_vector(col("features"))
        )
        model = LogisticRegression(regParam=0.001 + 10 / num_examples, tol=1e-5).fit(
            vectorized_df
        )

    terms = (
        round(float(w), 4) * feature for w, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 4)))))


def _build_user_features(user_days: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Build user features from before `cutoff_date`, with a `bought` label for the next 28 days."""
    age_days = datediff(lit(cutoff_date), "date")
    is_past = age_days > 0
    is_recent = age_days.between(1, HORIZON.days)
    return aggregate_flags(
        user_days.filter(col("date") < cutoff_date + HORIZON),
        [USER_COL],
        {
            "signed_in": is_past & col("signed_in"),
            "bought": ~is_past & col("has_purchase"),
        },
        F.max(when(is_past, col("date"))).alias("last_date"),
        F.min(when(is_past, age_days)).alias("days_away"),
        F.max(age_days).alias("days_known"),
        count_if(is_past).alias("active_days"),
        count_if(is_recent).alias("recent_days"),
        count_if(is_past & col("has_add_to_cart")).alias("cart_days"),
        count_if(is_past & col("has_purchase")).alias("purchase_days"),
    ).dropna(subset="last_date")


def score_purchase_propensity(
    events: DataFrame, split_date: dt.date = SPLIT_DATE
) -> DataFrame:
    """Score each previously seen user's purchase probability for the 28 days from `split_date`.

    The model is trained with a cutoff 28 days earlier, so its labels are fully observed.
    """
    flags = {"signed_in": _is_signed_in(), **step_flags("add_to_cart", "purchase")}
    user_days = materialize(
        aggregate_flags(events.filter(has_user()), [USER_COL, "date"], flags)
    )
    count_cols = (
        "days_away",
        "days_known",
        "active_days",
        "recent_days",
        "cart_days",
        "purchase_days",
    )
    features = [col("signed_in"), *map(log1p, count_cols)]

    training_df = _build_user_features(user_days, split_date - HORIZON)
    score = fit_logistic_regression(training_df, features, col("bought"))
    scoring_df = _build_user_features(user_days, split_date)
    return scoring_df.select(USER_COL, "last_date", "bought", score.alias("score"))


def _build_cart_features(events: DataFrame, split_ts: int) -> DataFrame:
    """Build features for each session with a cart, as of its first add-to-cart event."""
    event_ts = col(TIMESTAMP_COL)
    is_purchase = has_event_name("purchase")
    session_events = events.filter(has_session())
    carts = (
        session_events.filter(has_event_name("add_to_cart", "purchase"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(when(~is_purchase, event_ts)).alias("cart_timestamp"),
            F.max(when(is_purchase, event_ts)).alias("last_purchase"),
            F.max(when(is_purchase & (event_ts < split_ts), event_ts)).alias(
                "last_known_purchase"
            ),
        )
        .dropna(subset="cart_timestamp")
    )
    sessions = aggregate_flags(
        lookup_join(session_events, carts, SESSION_KEY, "inner").filter(
            event_ts <= col("cart_timestamp")
        ),
        carts.columns,
        {
            "signed_in": _is_signed_in(),
            "searched": has_event_name("view_search_results"),
            "registering": has_event_name("registration_step"),
        },
        count_if(is_page_view()).alias("page_views"),
        F.min(event_ts).alias("session_start"),
    )
    users = events.groupBy(USER_COL).agg(
        F.min(event_ts).alias("first_seen"),
        F.min(when(is_purchase, event_ts)).alias("first_purchase"),
    )
    return lookup_join(sessions, users, [USER_COL])


def score_carts(events: DataFrame, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """Score conversion probability for sessions first adding to cart on or after `split_date`."""
    split_ts = utc_midnight(split_date)
    cart_ts = col("cart_timestamp")

    def is_true(condition: Column) -> Column:
        return coalesce(condition, lit(False))

    features = [
        col("signed_in"),
        col("searched"),
        col("registering"),
        is_true(col("first_purchase") < cart_ts),
        log1p("page_views"),
        log1p((cart_ts - col("session_start")) / SECOND),
        log1p((cart_ts - col("first_seen")) / DAY),
    ]
    carts = materialize(_build_cart_features(events, split_ts))
    training_label = is_true(col("last_known_purchase") > cart_ts)
    score = fit_logistic_regression(
        carts.filter(cart_ts < split_ts), features, training_label
    )
    return carts.filter(cart_ts >= split_ts).select(
        *SESSION_KEY,
        cart_ts,
        is_true(col("last_purchase") > cart_ts).alias("converted"),
        score.alias("score"),
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, split_date: dt.date = SPLIT_DATE
) -> DataFrame:
    """Score how likely each known user is to purchase in the 28 days from the split date."""
    return score_purchase_propensity(read_events(spark, data_dir), split_date)


def cart_conversion_model(
    spark: SparkSession, data_dir: str, split_date: dt.date = SPLIT_DATE
) -> DataFrame:
    """Predict whether a session will convert, as of its first add-to-cart event."""
    return score_carts(read_events(spark, data_dir), split_date)
