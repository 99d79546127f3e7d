"""Test that models beat simple baselines on holdout data and have no temporal leakage."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_sub, lit, when

from clickloom.functions.times import utc_midnight
from clickloom.models.forecast import (
    DEFAULT_FORECAST_ORIGIN,
    forecast_daily_sessions,
    forecast_by_half_life,
    forecast_sessions,
)
from clickloom.models.purchase import (
    SPLIT_DATE,
    cart_conversion_model,
    score_carts,
    score_purchase_propensity,
    purchase_propensity,
)
from clickloom.models.recommendations import (
    compute_category_affinity,
    recommend_items,
    estimate_dirichlet_concentration,
    get_user_item_interactions,
)
from clickloom.models.segments import (
    ACTIVITY_EVENT_NAMES,
    cluster_users,
    clustered_users,
)
from clickloom.settings import SESSION_KEY, TIMESTAMP_COL, USER_COL
from clickloom.sources.inputs import read_events
from tests.compare import to_multiset, collect_rows, run_reference_sql
from tests.rows import event, make_flat_events


def compute_auc(scores, labels):
    labels = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_propensity_covers_known_users_without_leakage(spark, data_dir):
    scored = purchase_propensity(spark, data_dir)
    expected = run_reference_sql(data_dir, "known_user_outcomes")
    assert collect_rows(
        scored.where("score BETWEEN 0 AND 1").drop("score")
    ) == to_multiset(expected)
    history = (
        read_events(spark, data_dir).where(col("date") < SPLIT_DATE).repartition(3)
    )
    assert collect_rows(
        score_purchase_propensity(history).drop("bought")
    ) == collect_rows(scored.drop("bought"))


def test_propensity_auc_is_at_least_recency_baseline(spark, large_dir):
    users = purchase_propensity(spark, large_dir).toPandas()
    recency_auc = compute_auc(pd.to_datetime(users.last_date), users.bought)
    assert compute_auc(users.score, users.bought) >= recency_auc


def test_cart_scores_cover_holdout_sessions_without_post_cart_leakage(spark, data_dir):
    split_ts = utc_midnight(SPLIT_DATE)
    scored = cart_conversion_model(spark, data_dir)
    expected = run_reference_sql(data_dir, "later_cart_outcomes")
    assert collect_rows(
        scored.where("score BETWEEN 0 AND 1").drop("score")
    ) == to_multiset(expected)

    cutoff_ts = sorted(cart_ts for _, _, cart_ts, _ in expected)[len(expected) // 2]
    scored_at_cutoff = score_carts(
        read_events(spark, data_dir).where(col(TIMESTAMP_COL) <= cutoff_ts)
    )
    expected_scores = scored.where(col("cart_timestamp") <= cutoff_ts)
    assert collect_rows(scored_at_cutoff.select(*SESSION_KEY, "score")) == collect_rows(
        expected_scores.select(*SESSION_KEY, "score")
    )


def test_cart_scores_meet_minimum_auc(spark, large_dir):
    carts = cart_conversion_model(spark, large_dir).toPandas()
    assert compute_auc(carts.score, carts.converted) >= 0.56


def test_scores_default_to_one_half_without_training_data(spark):
    events = make_flat_events(spark, [event("add_to_cart", date="20251231")])
    assert (
        score_purchase_propensity(events).first().score
        == score_carts(events).first().score
        == 0.5
    )


def get_train_test_items_by_user(data_dir):
    """Return each user's items before the split date (train) and on or after it (test)."""
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for user, item, is_train in run_reference_sql(data_dir, "item_touches"):
        (train_items if is_train else test_items)[user].add(item)
    return train_items, test_items


def get_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for row in sorted(recommend_items(spark, data_dir).collect()):
        recommendations[row[USER_COL]].append(row)
    return recommendations


def test_recommends_up_to_10_unseen_items_per_user(spark, data_dir):
    train_items, _ = get_train_test_items_by_user(data_dir)
    catalog = set().union(*train_items.values())
    recommendations = get_recommendations(spark, data_dir)
    assert recommendations.keys() <= train_items.keys()
    for user, seen_items in train_items.items():
        rows, unseen_items = recommendations[user], catalog - seen_items
        assert [row.item_rank for row in rows] == list(
            range(1, min(10, len(unseen_items)) + 1)
        )
        assert len({row.item_id for row in rows} & unseen_items) == len(rows)
        scores = [row.score for row in rows]
        assert scores == sorted(scores, reverse=True)
        assert all(0 < score <= 1 for score in scores)


def test_recommendation_scores_match_brute_force(spark, data_dir):
    interactions = get_user_item_interactions(
        read_events(spark, data_dir).where(col("date") < SPLIT_DATE)
    )
    smoothing = estimate_dirichlet_concentration(
        compute_category_affinity(interactions)
    )
    interactions = interactions.toPandas()
    interactions["days"] = 1 / interactions.groupby(
        [USER_COL, "date"]
    ).item_id.transform("size")
    items = interactions.groupby("item_id").agg(
        category=("category", "first"), users=(USER_COL, "size")
    )
    share_in_category = items.users / items.groupby("category").users.transform("sum")

    recommendations = get_recommendations(spark, data_dir)
    for user, user_interactions in interactions.groupby(USER_COL):
        category_days = items.category.map(
            user_interactions.groupby("category").days.sum()
        ).fillna(0)
        weights = category_days * share_in_category + smoothing * items.users / len(
            interactions
        )
        top_scores = weights.drop(user_interactions.item_id).nlargest(10) / (
            user_interactions.days.sum() + smoothing
        )
        assert [row.score for row in recommendations[user]] == pytest.approx(
            list(top_scores)
        )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_dir):
    train_items, test_items = get_train_test_items_by_user(large_dir)
    user_counts = Counter(
        item for seen_items in train_items.values() for item in seen_items
    )
    popular_items = sorted(user_counts, key=lambda item: (-user_counts[item], item))
    recommendations = get_recommendations(spark, large_dir)

    returning_users = train_items.keys() & test_items.keys()
    hits = sum(
        any(row.item_id in test_items[user] for row in recommendations[user])
        for user in returning_users
    )
    baseline_hits = sum(
        not test_items[user].isdisjoint(
            [item for item in popular_items if item not in train_items[user]][:10]
        )
        for user in returning_users
    )
    assert hits > baseline_hits


def test_clusters_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    expected = run_reference_sql(data_dir, "activity_counts")
    clustered = cluster_users(spark, data_dir)
    assert collect_rows(clustered.drop("cluster")) == to_multiset(expected)

    users = clustered.toPandas()
    features = np.log1p(users[list(ACTIVITY_EVENT_NAMES)].to_numpy())
    labels = users.cluster.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_clusters_do_not_depend_on_row_order(spark, sample_dir):
    events = read_events(spark, sample_dir)
    assert collect_rows(clustered_users(events.repartition(5))) == collect_rows(
        clustered_users(events)
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    rows = [event(user="a"), event(user="b"), event("site_error", user="c")]
    users = clustered_users(make_flat_events(spark, rows))
    assert dict(users.select(USER_COL, "cluster").collect()) == {"a": 1, "b": 1, "c": 0}


def count_daily_sessions_by_market(data_dir):
    rows = run_reference_sql(data_dir, "daily_market_sessions")
    return Counter({(market, date): sessions for market, date, sessions in rows})


def test_forecasts_cover_known_markets_without_leakage(spark, data_dir):
    sessions = count_daily_sessions_by_market(data_dir)
    markets = {market for market, date in sessions if date < DEFAULT_FORECAST_ORIGIN}
    forecast_dates = [DEFAULT_FORECAST_ORIGIN + dt.timedelta(days=n) for n in range(14)]
    forecasts = forecast_daily_sessions(spark, data_dir)
    assert collect_rows(
        forecasts.where("forecast_sessions >= 0").drop("forecast_sessions")
    ) == to_multiset(
        (market, day, sessions[market, day])
        for market in markets
        for day in forecast_dates
    )
    history = read_events(spark, data_dir).where(col("date") < DEFAULT_FORECAST_ORIGIN)
    assert collect_rows(
        forecast_sessions(history).drop("actual_sessions")
    ) == collect_rows(forecasts.drop("actual_sessions"))


def test_forecasts_beat_trailing_mean_baseline(spark, large_dir):
    sessions = count_daily_sessions_by_market(large_dir)
    lookback_dates = [
        DEFAULT_FORECAST_ORIGIN - dt.timedelta(days=n) for n in range(1, 29)
    ]
    model_error = baseline_error = 0
    for market, _, actual, forecast in forecast_daily_sessions(
        spark, large_dir
    ).collect():
        model_error += abs(forecast - actual)
        baseline_error += abs(
            sum(sessions[market, day] for day in lookback_dates) / 28 - actual
        )
    assert model_error <= 0.7 * baseline_error


def test_old_observations_still_affect_forecast(spark):
    def run_forecast(old_sessions):
        daily_sessions = spark.range(1, 121).select(
            lit("US").alias("market_id"),
            date_sub(lit(DEFAULT_FORECAST_ORIGIN), col("id").cast("int")).alias("date"),
            when(col("id") == 100, old_sessions).otherwise(50).alias("actual_sessions"),
        )
        return collect_rows(
            forecast_by_half_life(daily_sessions, DEFAULT_FORECAST_ORIGIN, [7])
        )

    assert run_forecast(50) != run_forecast(500)
