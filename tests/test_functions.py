"""Edge case tests for column functions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import count_distinct, explode, lit

from clickloom.facts.flat_tables import flatten_event_items
from clickloom.functions import urls
from clickloom.functions.events import event_digest, session_key
from clickloom.functions.numbers import sum_money, safe_divide
from clickloom.functions.params import param
from clickloom.functions.text import single_spaced, trimmed
from clickloom.functions.times import DAY, floor_to, utc_week
from clickloom.operators.flatten import explode_items
from tests.rows import SITE_URL, make_param, event, make_flat_events, item, write_inputs


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("function", "address", "expected"),
    [
        (urls.page_path, SITE_URL, ""),
        (urls.page_path, f"{SITE_URL}/a/?b#c", "/a/"),
        (urls.page_path, "shop/a", "/"),
        (urls.page_path, None, "/"),
        (urls.is_web_address, "shop/a", False),
        (urls.full_path, f"{SITE_URL}/a?b", "/a?b"),
        (urls.full_path, f" {SITE_URL}/a", f" {SITE_URL}/a"),
        (urls.clean_address, "/a?b\rc\nd#e", "/a\nd"),
        (urls.is_category_address, "/categories/a/?b", True),
        (urls.is_category_address, "/categories/a/\n", False),
        (urls.is_product_address, "/categories/a/?b", True),
        (urls.is_product_address, "/categories/a/\n", False),
        (urls.is_product_address, "/categories/a/\r", True),
        (urls.is_variation_link, "/a?b&variationCode=1", True),
        (urls.category_slug, "/categories/a", None),
        (urls.category_slug, "/categories//categories/b/", "b"),
        (urls.page_type, "/categories/a", "category"),
        (urls.page_type, "/categories/a/b/c/", "c"),
        (urls.page_type, "/categories/a//", None),
        (urls.page_type, None, "Other"),
        (urls.section, "/cart/search/", "search"),
        (urls.section, "/categories/a", None),
        (trimmed, "\t\xa0a b\x85\n", "a b"),
        (single_spaced, "a\xa0\t b", "a b"),
    ],
)
def test_url_and_text_functions(spark, function, address, expected):
    assert evaluate_column(spark, function(lit(address).cast("string"))) == expected


def test_param_uses_first_matching_entry_even_if_value_is_null(spark):
    params = [
        None,
        {"key": "market_id"},
        make_param("market_id", "us"),
        make_param("it's", 7),
    ]
    events = make_flat_events(spark, [event() | {"event_params": params}])
    assert events.select("market_id", param("it's", "int_value")).first() == (None, 7)


def test_param_of_wrong_type_is_not_cast(spark):
    assert make_flat_events(spark, [event(session="12")]).first().ga_session_id is None


def test_is_checkout_error_matches_any_error_id_entry(spark):
    param_lists = [
        [make_param("error_id", "login"), make_param("error_id", "checkout")],
        [make_param("error_id", "login"), make_param("page_title", "checkout")],
        None,
    ]
    events = make_flat_events(
        spark, [event() | {"event_params": params} for params in param_lists]
    )
    assert [row.is_checkout_error for row in events.collect()] == [True, False, False]


def test_session_keys_collide_only_without_a_separator(spark):
    sessions = [("a1", 23), ("a12", 3), ("a1", None), (None, 3)]
    events = make_flat_events(
        spark, [event(user=user, session=session_id) for user, session_id in sessions]
    )
    key_counts = events.select(
        count_distinct(session_key()), count_distinct(session_key(":"))
    )
    assert key_counts.first() == (1, 2)


@pytest.mark.parametrize(
    ("keep_empty", "positions"), [(False, [0, 1]), (True, [None, None, 0, 1])]
)
def test_explode_items_drops_events_without_items_unless_keep_empty(
    spark, keep_empty, positions
):
    events = make_flat_events(
        spark, [event(items=items) for items in (None, [], [item(), None])]
    )
    items = explode_items(events, "item_id", "item_sku", keep_empty=keep_empty)
    assert [row.item_position for row in items.collect()] == positions


def test_event_digest_distinguishes_null_and_empty_values(spark):
    variants = [
        {},
        {"items": []},
        {"items": [None]},
        {"items": [{}]},
        {"ecommerce": None},
    ]
    rows = [
        event(shard=shard) | variant for variant in variants for shard in ("a", "b")
    ]
    assert make_flat_events(spark, rows).select(
        event_digest()
    ).distinct().count() == len(variants)


@pytest.mark.parametrize("odd", [2e19, -3e300, 1e-12, float("inf"), float("nan")])
def test_sum_money_preserves_extreme_and_non_finite_values(spark, odd):
    amounts = spark.range(1).select(explode(lit([10.1, odd, -10.1])).alias("amount"))
    assert repr(amounts.select(sum_money("amount")).first()[0]) == repr(odd)


def test_sum_money_avoids_floating_point_error(spark):
    amounts = spark.range(1).select(explode(lit([10.1, 20.2, -30.3])).alias("amount"))
    assert amounts.select(sum_money("amount")).first()[0] == 0


def test_prices_not_castable_to_decimal_become_null(spark, tmp_path):
    prices = [0.1234567896, float("nan"), float("inf"), 1e30]
    data_dir = write_inputs(
        tmp_path, web_events=[event(items=[item(price=p) for p in prices])]
    )
    actual = [row.price for row in flatten_event_items(spark, data_dir).collect()]
    assert actual == [Decimal("0.123456790"), None, None, None]


def test_safe_divide_by_zero_returns_null(spark):
    assert evaluate_column(spark, safe_divide(lit(1), lit(0))) is None


def test_pre_epoch_timestamps_are_floored(spark):
    assert evaluate_column(spark, floor_to(lit(-1), DAY)) == -DAY
    assert evaluate_column(spark, utc_week(lit(-3 * DAY - 1))) == dt.date(1969, 12, 22)
