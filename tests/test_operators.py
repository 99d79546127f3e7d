"""Test the shared operators against Python reference implementations on seeded random data."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from clickloom.operators.counting import DistinctCount, distinct_counts, with_share
from clickloom.operators.joins import (
    flag_members,
    lookup_join,
    semi_join,
    repeat_rows,
    split_by_bloom_filter,
)
from clickloom.operators.orders import ORDER_KEY, count_item_cooccurrences
from clickloom.operators.page_labels import with_brand
from clickloom.operators.ranking import with_quantile_scores
from clickloom.operators.sequences import match_all_sequences, match_earliest_sequences
from clickloom.operators.timeline import (
    DEFAULT_SLICE_WIDTH,
    flag_followed_within,
    join_as_of_forward,
    join_as_of_backward,
    with_next,
    with_previous,
    with_trailing_count,
)
from clickloom.operators.visits import INACTIVITY_TIMEOUT, assign_visits, time_slot
from clickloom.settings import TIMESTAMP_COL, USER_COL
from clickloom.sources.inputs import read_events, read_input
from tests.compare import to_multiset, collect_rows

FUNNEL_STEPS = ("a", "b", "c", "d")


@pytest.fixture(scope="module")
def hits():
    """Return distinct (key, timestamp, event name) rows concentrated at time slice boundaries."""
    rng = random.Random(3)
    return sorted(
        {
            (
                rng.choice(["hot", f"k{rng.randrange(40)}"]),
                rng.randrange(-6, 12) * DEFAULT_SLICE_WIDTH // 2
                + rng.choice([-1, 0, 0, 1]),
                rng.choice(FUNNEL_STEPS),
            )
            for _ in range(900)
        }
    )


@pytest.fixture(scope="module")
def frame(spark, hits):
    return spark.createDataFrame(
        hits, f"key string, {TIMESTAMP_COL} bigint, event_name string"
    )


def get_event_times(hits, key, event_name):
    return [
        time
        for hit_key, time, hit_name in hits
        if (hit_key, hit_name) == (key, event_name)
    ]


def filter_by_event_name(df, event_name):
    return df.filter(col("event_name") == event_name).drop("event_name")


@pytest.mark.parametrize(
    ("operator", "backwards"), [(with_previous, False), (with_next, True)]
)
def test_previous_and_next_cross_slice_boundaries_and_skip_nulls(
    frame, hits, operator, backwards
):
    expected, last_seen = [], {}
    for key, time, name in sorted(hits, reverse=backwards):
        expected.append((key, time, name, last_seen.get(key)))
        if name == "b":
            last_seen[key] = time
    value = when(col("event_name") == "b", col(TIMESTAMP_COL))
    assert collect_rows(
        operator(frame, ["key"], value, "near", ["event_name"])
    ) == to_multiset(expected)


def test_as_of_join_is_inclusive_backward_and_exclusive_forward(frame, hits):
    joined = join_as_of_backward(
        filter_by_event_name(frame, "a"),
        filter_by_event_name(frame, "b"),
        ["key"],
        "until",
    )
    joined = join_as_of_forward(
        joined, filter_by_event_name(frame, "b"), ["key"], "after"
    )
    expected = [
        (
            key,
            time,
            max(
                (t for t in get_event_times(hits, key, "b") if t <= time), default=None
            ),
            min((t for t in get_event_times(hits, key, "b") if t > time), default=None),
        )
        for key, time, name in hits
        if name == "a"
    ]
    assert collect_rows(
        joined.select(
            "key", TIMESTAMP_COL, f"until.{TIMESTAMP_COL}", f"after.{TIMESTAMP_COL}"
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "within", [1, DEFAULT_SLICE_WIDTH, 3 * DEFAULT_SLICE_WIDTH // 2]
)
def test_followed_within_includes_upper_bound_and_excludes_equal_timestamps(
    frame, hits, within
):
    expected = [
        (
            key,
            time,
            any(0 < t - time <= within for t in get_event_times(hits, key, "b")),
        )
        for key, time, name in hits
        if name == "a"
    ]
    flagged = flag_followed_within(
        filter_by_event_name(frame, "a"),
        filter_by_event_name(frame, "b"),
        ["key"],
        within,
        "followed",
    )
    assert collect_rows(flagged) == to_multiset(expected)


@pytest.mark.parametrize("span", [2, DEFAULT_SLICE_WIDTH // 2, 3 * DEFAULT_SLICE_WIDTH])
def test_trailing_count(frame, hits, span):
    expected = [
        (key, time, name, sum(k == key and time - span < t <= time for k, t, _ in hits))
        for key, time, name in hits
    ]
    assert collect_rows(with_trailing_count(frame, ["key"], span, "n")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("steps", [FUNNEL_STEPS, FUNNEL_STEPS[:1]])
def test_sequences_match_earliest_strictly_later_step(frame, hits, steps):
    expected = []
    for key, start, name in hits:
        if name == steps[0]:
            step_times = [start]
            for step in steps[1:]:
                candidate_times = [
                    t for t in get_event_times(hits, key, step) if t > step_times[-1]
                ]
                if not candidate_times:
                    break
                step_times.append(min(candidate_times))
            expected.append((key, step_times))
    assert collect_rows(match_all_sequences(frame, ["key"], steps)) == to_multiset(
        expected
    )
    assert collect_rows(match_earliest_sequences(frame, ["key"], steps)) == to_multiset(
        dict(expected[::-1]).items()
    )


def test_visits_merge_overlapping_intervals_and_gaps_up_to_timeout(spark):
    timeout = INACTIVITY_TIMEOUT
    intervals = [
        (0, 9 * timeout),
        (2 * timeout, 2 * timeout),
        (10 * timeout,) * 2,
        (11 * timeout + 1,) * 2,
    ]
    df = spark.createDataFrame(
        intervals, "first_timestamp bigint, last_timestamp bigint"
    )
    visits = assign_visits(
        df.select("*", lit("u").alias(USER_COL), time_slot("first_timestamp"))
    )
    assert collect_rows(
        visits.select("visit_number", "visit_start", "visit_end")
    ) == to_multiset([(1, 0, 10 * timeout)] * 3 + [(2, *intervals[-1])])


def test_distinct_counts_ignore_null_values_but_keep_null_groups(spark):
    rows = [("x", "u", 1, True), ("x", "u", 2, False), ("x", "v", 2, None)]
    rows.append((None, None, None, True))
    counts = distinct_counts(
        spark.createDataFrame(
            rows, "label string, user string, session int, flag boolean"
        ),
        ["label"],
        users=DistinctCount("user"),
        sessions=DistinctCount("session"),
        flagged=DistinctCount("user", col("flag")),
    )
    assert collect_rows(counts) == to_multiset([("x", 2, 2, 1), (None, 0, 0, 0)])


def test_null_keys_match_in_lookups_and_shares_but_not_in_membership_checks(spark):
    df = spark.createDataFrame([("a", 1), (None, 1), (None, 3)], "key string, n int")
    lookup_df = spark.createDataFrame(
        [("a", "x"), (None, "y")], "key string, label string"
    )
    assert collect_rows(
        lookup_join(df, lookup_df, ["key"]).select("label")
    ) == to_multiset(["x", "y", "y"])
    assert collect_rows(with_share(df, "n", ["key"], "s").select("s")) == to_multiset(
        [[1], [0.25], [0.75]]
    )
    assert collect_rows(semi_join(df, lookup_df, ["key"])) == to_multiset([("a", 1)])
    assert collect_rows(flag_members(df, df, ["key"], "known")) == to_multiset(
        [("a", 1, True), (None, 1, False), (None, 3, False)]
    )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = spark.createDataFrame([(0,), (1,), (7,), (1_000,), (None,)], "n int")
    copies = repeat_rows(df, col("n"), chunk=7)
    assert collect_rows(copies) == to_multiset(
        (n, k + 1) for n in (1, 7, 1_000) for k in range(n)
    )
    partition_sizes = (
        copies.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert partition_sizes.select(F.max("count")).first()[0] < 300


def test_tied_values_get_equal_quantile_scores(spark):
    rng = random.Random(5)
    values = [
        rng.choice([0, 1, 1, rng.randrange(-500, 10**12)]) for _ in range(203)
    ] + [-7]
    df = spark.createDataFrame([(value,) for value in values], "v bigint")
    expected = [
        (v, 1 + 5 * sum(other < v for other in values) // len(values)) for v in values
    ]
    assert collect_rows(
        with_quantile_scores(df, {"score": col("v")}, 5)
    ) == to_multiset(expected)


@pytest.mark.parametrize("block_size", [1, 4, 256])
def test_item_cooccurrence_counts_do_not_depend_on_block_size(spark, block_size):
    rng = random.Random(2)
    catalog = [f"i{n}" for n in range(40)]
    baskets = [sorted(rng.sample(catalog, size)) for size in (1, 2, 2, 3, 5, 9, 33)] * 2
    order_lines = [
        ("u", str(i), item) for i, basket in enumerate(baskets) for item in basket
    ]
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    actual = count_item_cooccurrences(
        spark.createDataFrame(order_lines, [*ORDER_KEY, "item_id"]), block_size
    )
    assert collect_rows(actual) == to_multiset(
        (*pair, count) for pair, count in expected.items()
    )


def test_joined_and_inlined_brand_rules_give_same_result(spark, data_dir):
    pages = read_events(spark, data_dir).select("page_location")
    rules = read_input(spark, data_dir, "brand_rules")
    assert collect_rows(with_brand(pages, rules, max_inlined=1)) == collect_rows(
        with_brand(pages, rules)
    )


@pytest.mark.parametrize(
    ("max_words", "most_candidates"), [(2**21, 1500), (16, 20_000)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, max_words, most_candidates
):
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, string(id % 7)) AS name"
    )
    candidates, unmatched = split_by_bloom_filter(
        df, df.filter("id % 20 = 0"), ["id", "name"], max_words
    )
    assert collect_rows(candidates) + collect_rows(unmatched) == collect_rows(df)
    assert unmatched.filter("id % 20 = 0").isEmpty()
    assert 1000 <= candidates.count() < most_candidates
