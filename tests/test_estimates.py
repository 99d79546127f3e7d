"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, expr

from clickloom.estimates.distributions import (
    PERCENTILES,
    approx_dwell_quantiles,
    approx_heavy_pages,
    find_frequent_urls,
)
from clickloom.estimates.reach import (
    approx_funnel_users,
    approx_reach_rollup,
    approx_segment_overlap,
    build_daily_sketches,
    estimate_reach_by_period,
    estimate_weekly_stage_users,
)
from clickloom.estimates.sampling import sample_events_by_user, sample_users
from clickloom.settings import USER_COL
from clickloom.sources.folders import Folder
from clickloom.sources.inputs import read_input
from clickloom.sources.tables import VersionedTable
from tests.compare import collect_rows, run_reference_sql


def about(exact):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def make_distinct_user_views(spark, num_users):
    """Build one flattened page view per distinct user, for filling a sketch to capacity."""
    return spark.range(num_users).selectExpr(
        "date_add(DATE '2026-01-05', int(id % 3)) AS date",
        "'us' AS market_id",
        "'page_view' AS event_name",
        f"string(id) AS {USER_COL}",
        "id AS ga_session_id",
    )


def test_weekly_stage_users(spark, data_dir):
    exact = run_reference_sql(data_dir, "exact_funnel_users")
    actual = {
        row[:3]: list(row[3:]) for row in approx_funnel_users(spark, data_dir).collect()
    }
    assert actual == {row[:3]: list(map(about, row[3:])) for row in exact}


def test_high_cardinality_sketches_are_accurate_and_ignore_duplicates_and_order(spark):
    views_df = make_distinct_user_views(spark, 300_000)
    baseline = estimate_weekly_stage_users(views_df).first().total_users
    assert baseline == about(300_000)
    assert (
        estimate_weekly_stage_users(views_df.union(views_df).repartition(3))
        .first()
        .total_users
        == baseline
    )
    assert estimate_reach_by_period(build_daily_sketches(views_df)).filter(
        "grain = 'all'"
    ).first()[2:] == (
        3,
        about(300_000),
        about(300_000),
    )


def test_reach_rollup_reads_stored_sketches_and_is_idempotent(
    spark, data_dir, tmp_path
):
    exact = run_reference_sql(data_dir, "exact_reach")
    for _ in range(2):
        reach_df = approx_reach_rollup(spark, data_dir, str(tmp_path))
        actual = {row[:3]: list(row[3:]) for row in reach_df.collect()}
        assert actual == {row[:3]: list(map(about, row[3:])) for row in exact}
    assert all(str(tmp_path) in file for file in reach_df.inputFiles())


def test_segment_overlap(spark, data_dir):
    members = defaultdict(lambda: defaultdict(set))
    for month, segment, user in run_reference_sql(data_dir, "monthly_segment_members"):
        members[month][segment].add(user)
    expected = {
        (month, a, b): [
            about(len(users[a])),
            about(len(users[b])),
            pytest.approx(
                len(users[a] & users[b]), abs=max(2, 0.05 * len(users[a] | users[b]))
            ),
        ]
        for month, users in members.items()
        for a, b in combinations(sorted(users), 2)
    }
    actual = {
        row[:3]: list(row[3:])
        for row in approx_segment_overlap(spark, data_dir).collect()
    }
    assert actual == expected


def test_dwell_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = dict(run_reference_sql(data_dir, "sorted_dwell_times"))
    actual = approx_dwell_quantiles(spark, data_dir).collect()
    assert {row.item_category for row in actual} == exact.keys()
    for category, count, engaged_share, *quantiles in actual:
        seconds = exact[category]
        assert count == len(seconds)
        assert engaged_share == pytest.approx(sum(s >= 10 for s in seconds) / count)
        for percentile, value in zip(PERCENTILES, quantiles):
            ranks = range(
                bisect_left(seconds, value) + 1, bisect_right(seconds, value) + 1
            )
            assert (
                min(abs(rank - percentile / 100 * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def assert_heavy_hitters(actual, exact):
    total = sum(exact.values())
    assert {page for page, views in exact.items() if views >= 0.002 * total} <= {
        row.page_location for row in actual
    }
    for page, views, total_views in actual:
        assert exact[page] >= 0.001 * total
        assert abs(views - exact[page]) <= 0.001 * total
        assert total_views == total


def test_heavy_hitter_pages(spark, data_dir):
    exact = dict(run_reference_sql(data_dir, "views_per_address"))
    assert_heavy_hitters(approx_heavy_pages(spark, data_dir).collect(), exact)


def test_finds_heavy_hitters_when_url_cardinality_exceeds_sketch_capacity(spark):
    url_col = expr(f"""CASE WHEN ga_session_id % 499 = 0 THEN 'heavy'
        WHEN ga_session_id % 1009 = 0 THEN 'light' ELSE {USER_COL} END""")
    views_df = make_distinct_user_views(spark, 400_000).withColumn(
        "page_location", url_col
    )
    exact = dict(views_df.groupBy("page_location").count().collect())
    assert_heavy_hitters(find_frequent_urls(views_df).collect(), exact)


def test_samples_ten_percent_of_users_with_all_their_events(spark, data_dir, tmp_path):
    all_users = run_reference_sql(data_dir, "events_per_user")
    sampled_users = sample_users(spark, data_dir, str(tmp_path)).collect()
    assert set(sampled_users) <= set(all_users)
    assert abs(len(sampled_users) - 0.1 * len(all_users)) <= 1.5 * math.sqrt(
        len(all_users)
    )

    events_df = read_input(spark, data_dir, "web_events")
    stored_df = VersionedTable(Folder(spark, str(tmp_path / "sampled_events"))).read()
    assert stored_df.schema == events_df.schema
    assert collect_rows(stored_df) == collect_rows(
        events_df.filter(col(USER_COL).isin([row[0] for row in sampled_users]))
    )


def test_sampling_depends_only_on_user_id_and_seed(spark):
    def get_sampled_ids(df, seed):
        return {row[USER_COL] for row in sample_events_by_user(df, 0.1, seed).collect()}

    baseline_ids = get_sampled_ids(
        make_distinct_user_views(spark, 2_000).repartition(5), 42
    )
    assert get_sampled_ids(make_distinct_user_views(spark, 500), 42) == {
        user for user in baseline_ids if int(user) < 500
    }
    assert get_sampled_ids(make_distinct_user_views(spark, 2_000), 43) != baseline_ids
