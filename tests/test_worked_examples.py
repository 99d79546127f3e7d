"""Small test cases with hand-calculated expected results, independent of any other code."""

import datetime as dt

import pytest

from clickloom.functions.times import MINUTE, SECOND
from clickloom.jobs import JOBS
from clickloom.settings import INFO_LINK_CLASSES, LIVE_HOST
from tests.compare import to_multiset, collect_rows
from tests.rows import (
    PRODUCT_PAGE_URL,
    SITE_URL,
    make_delivery,
    event,
    item,
    write_inputs,
)

DAY = dt.date(2026, 1, 10)
PUMPS = f"{SITE_URL}/categories/pumps/"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, events=(), **tables):
        return collect_rows(
            JOBS[job](spark, write_inputs(tmp_path, web_events=list(events), **tables))
        )

    return run_job


@pytest.mark.parametrize(
    "job, sku", [("page_performance", "B"), ("page_performance_param_sku", "9")]
)
def test_page_performance_uses_first_brand_max_product_and_defaults(run, job, sku):
    brand_url = f"{PUMPS}ACME-pro-1"
    unmapped_url = f"{SITE_URL}/categories/hats/x/"
    about_url = f"{SITE_URL}/about"
    cart_items = [item("A", item_sku=9, line_of_business="Lab"), item("B", item_sku=10)]
    events = [
        *(event(page_location=brand_url, at=offset) for offset in (0, 0, 1)),
        event("add_to_cart", page_location=f"{brand_url}?x=1", items=cart_items),
        event(page_location=unmapped_url),
        event(user="v", page_location=PUMPS),
        event("screen_view", user="v", session=None, page_location=about_url),
    ]
    with_product = (DAY, None, None, "Lab", sku, "Pumps", None)
    no_product = (DAY, *[None] * 6)
    assert run(job, events) == to_multiset(
        [
            (
                *with_product,
                "Acme Pro",
                "Pumps",
                "Flow",
                "ACME-pro-1",
                brand_url,
                None,
                1,
                2,
                1,
            ),
            (
                *no_product,
                "Non-Brand",
                "Other",
                "Other Category",
                "x",
                unmapped_url,
                None,
                1,
                1,
                1,
            ),
            (*no_product, None, "Pumps", "Flow", "category", PUMPS, None, 1, 1, 0),
            (
                *no_product,
                None,
                "Other",
                "Non-Category Page",
                "Other",
                about_url,
                None,
                0,
                1,
                0,
            ),
        ]
    )


def test_add_to_cart_joins_viewers_across_markets_but_not_on_null_pages(run):
    events = [
        *(event(user=user, page_location=" /A", market_id=user) for user in "uv"),
        *(
            event("add_to_cart", page_location=page, market_id="us")
            for page in ("/a", "/a", "/b")
        ),
        event(),
        event("add_to_cart"),
        event("add_to_cart", session=None, page_location="/c"),
    ]
    assert run("add_to_cart_by_page", events) == to_multiset(
        [
            (DAY, "us", LIVE_HOST, 2, 1, "/a"),
            (DAY, "us", LIVE_HOST, None, 1, "/b"),
            (DAY, None, LIVE_HOST, None, 1, None),
        ]
    )


def test_item_engagement_fans_out_on_joins_and_requires_both_thresholds(run):
    cart_items = [item(add_to_cart_type=source) for source in ("PDP", "PDP", "pdp")]
    events = [event("view_item", user=user, items=[item()]) for user in "uuvw"]
    events.append(event("add_to_cart", items=cart_items))
    pump = {"item_name": "Pump", "item_category": "Pumps", "date": DAY}
    durations = [("u1", 9), ("u1", 10), ("v1", 60)]
    click = {"date": DAY, "link_classes": INFO_LINK_CLASSES}
    rows = run(
        "item_engagement",
        events,
        item_durations=[
            {**pump, "session_id": session, "duration_seconds": seconds}
            for session, seconds in durations
        ],
        item_interactions=[
            {**click, "session_id": session} for session in ("u1", "u1", "v1")
        ],
    )
    expected = 4 * [("PDP", 9, 2, 0), ("PDP", 10, 2, 1)] + [
        (None, 60, 1, 0),
        (None, None, 0, 0),
    ]
    assert rows == to_multiset(
        (DAY, None, "Pump", "Pumps", *values) for values in expected
    )


def test_item_metrics_repeat_in_full_for_each_cart_source(run):
    events = [
        event(
            "add_to_cart",
            user=user,
            market_id="us",
            items=[item(add_to_cart_type=source)],
        )
        for user, source in [
            ("u", "PDP"),
            ("u", "pdp"),
            ("v", "PDP"),
            ("v", "Search"),
            ("v", "ad"),
        ]
    ]
    metrics = {
        "date": DAY,
        "item_category": "pumps",
        "view_item_sessions": 5,
        "item_revenue": 0.1,
    }
    raw_keys = [("US", "Pump"), ("us\t", " PUMP"), (None, "Pump")]
    metric_rows = [
        {**metrics, "market_id": market, "item_name": name} for market, name in raw_keys
    ]
    assert run(
        "item_metrics_with_cart_source", events, item_sessions_market=metric_rows
    ) == to_multiset(
        [
            (DAY, "US", "pdp", "PUMPS", "PUMP", 10, 2, 0, 0.2),
            (DAY, "US", "search", "PUMPS", "PUMP", 10, 1, 0, 0.2),
            (DAY, None, None, "PUMPS", "PUMP", 5, 0, 0, 0.1),
        ]
    )


def test_item_jobs_filter_events_and_preserve_duplicates(run):
    item_with_source = item(quantity=2, add_to_cart_type="x")
    null_name_item = item(name=None, add_to_cart_type="x")
    events = [
        event("view_item", items=[item_with_source, item_with_source]),
        event("view_item", session=None, items=[]),
        event(
            "purchase",
            user="v",
            items=[item_with_source, null_name_item, item(quantity=None)],
        ),
    ]
    assert run("item_view_rows", events) == to_multiset(
        2 * [(DAY, None, "u1", "Pump", "Pumps")] + [(DAY, None, None, None, None)]
    )
    assert run("item_cart_source_rows", events) == to_multiset(
        (DAY, session, "x", "Pump", "Pumps") for session in ("u1", "u1", "v1")
    )
    assert run("item_performance_by_source", events) == to_multiset(
        [
            (DAY, None, "Pump", "Pumps", "x", 6, 3),
            (DAY, None, None, "Pumps", "x", 1, 1),
            (DAY, None, "Pump", "Pumps", None, None, 1),
        ]
    )


def test_category_and_catalog_cohorts_use_different_page_and_host_filters(run):
    events = [
        event(page_location=PUMPS.rstrip("/") + "?page=2"),
        event("view_cart"),
        *(event("purchase", order=order) for order in "ST"),
        event(user="v", page_location=PRODUCT_PAGE_URL),
        event("add_to_cart", user="v"),
        event(user="w", page_location=PUMPS, host="test"),
        event(user="x", page_location=f"{PUMPS}?variationCode=1"),
    ]
    assert run("category_page_funnel", events) == to_multiset(
        [(DAY, 1, 1, 1, 0, 0, 1, 2)]
    )
    assert run("catalog_page_funnel", events) == to_multiset(
        [(DAY, 3, 3, 1, 1, 0, 1, 2)]
    )


def test_funnel_step_times_exclude_out_of_order_steps(run):
    delays = {"a": 10, "b": 20, "c": 120, "d": -5}
    events = [event("view_item", user=user) for user in delays]
    events += [
        event("add_to_cart", user=user, at=seconds * SECOND + 1)
        for user, seconds in delays.items()
    ]
    assert run("funnel_step_times", events) == to_multiset(
        [("add_to_cart", 3, 20.0, 100.0)]
    )


def test_browsers_with_same_account_resolve_to_one_customer(run):
    events = [event("view_item", user=user, account="me") for user in "uv"]
    events += [event("purchase", user="v"), event("view_item", user="w")]
    assert run("customer_funnel", events) == to_multiset(
        [(dt.date(2026, 1, 1), 3, 2, 0, 2, 0, 1)]
    )


def test_list_click_through_requires_view_in_same_session_and_time_window(run):
    events = [
        event("view_item_list", user=user, items=[item("A"), item("B")])
        for user in "uv"
    ]
    events += [
        event("view_item", at=MINUTE, items=[item("B")]),
        event("view_item", at=31 * MINUTE, items=[item("A")]),
        event("view_item", user="v", session=2, at=1, items=[item("A")]),
    ]
    assert run("list_position_click_through", events) == to_multiset(
        [(1, 2, 0, 0.0), (2, 2, 1, 0.5)]
    )


def test_session_is_attributed_to_first_event_referrer(run):
    events = [
        event(user=user, page_referrer="https://find.example/?q=1") for user in "uv"
    ]
    events += [
        event("purchase", at=1, order="T", page_referrer=SITE_URL),
        event(user="w"),
        event("add_to_cart", user="w", at=1, page_referrer=SITE_URL),
    ]
    assert run("referrer_conversion", events) == to_multiset(
        [("find.example", 2, 0, 1, 0.5), ("(direct)", 1, 1, 0, 0.0)]
    )


def test_cart_removal_counts_only_after_add_to_cart(run):
    cart_items = [
        item("A", add_to_cart_type="PDP"),
        item("B", add_to_cart_type="pdp"),
        item("C"),
    ]
    events = [
        event("add_to_cart", items=cart_items),
        event("remove_from_cart", at=1, items=[item("A")]),
        event("remove_from_cart", at=-1, items=[item("B")]),
    ]
    assert run("cart_removals", events) == to_multiset(
        [("pdp", 2, 1, 0.5), ("(not set)", 1, 0, 0.0)]
    )


def test_engagement_time_excludes_duplicates_and_negative_durations(run):
    durations = [("u", 1500), ("u", 1500), ("u", 500), ("v", 4000), ("w", -9)]
    events = [
        event(user=user, page_location=PRODUCT_PAGE_URL, engagement_time_msec=ms)
        for user, ms in durations
    ]
    assert run("category_engagement_time", events) == to_multiset(
        [("Flow", "Pumps", 2, 6.0, 3.0)]
    )


def test_delivery_lateness_uses_reporting_days_starting_at_5am(run):
    deliveries = [
        make_delivery(i, event(date="20260131"), hour)
        for i, hour in enumerate([4, 5, 6, 23])
    ]
    assert run("delivery_lateness", late_events=deliveries) == to_multiset(
        [(0, 1, 0.25), (1, 3, 1.0)]
    )


def test_item_view_duration_ends_at_next_view_or_session_end(run):
    viewed_items = [item(), item(), item(name="Hose")]
    half_second = SECOND // 2
    events = [
        *(event("view_item", items=viewed_items) for _ in range(2)),
        event("add_to_cart", at=half_second),
        event(at=3 * half_second),
        event("view_item", at=MINUTE, items=[item()]),
        event("purchase", at=MINUTE + 5 * half_second, date="20260111"),
        *(event("view_item", user=user, items=[item()]) for user in "vw"),
        event("add_to_cart", user="w", at=SECOND),
        event(user="w", at=MINUTE),
    ]
    expected_durations = [
        ("u1", "Pump", 4),
        ("u1", "Hose", 1),
        ("v1", "Pump", 0),
        ("w1", "Pump", 60),
    ]
    assert run("derive_item_durations", events) == to_multiset(
        (session, name, "Pumps", DAY, seconds)
        for session, name, seconds in expected_durations
    )


def test_campaign_attribution_uses_inclusive_30_day_lookback_window(run):
    lookback = 30 * 24 * 60 * MINUTE
    touchpoints = [
        ("old", -lookback - 1),
        ("A", -lookback),
        ("b", -5),
        (" a", 0),
        ("b", 0),
        ("late", 1),
    ]
    events = [
        event(at=offset, page_location=f"/?x=1&utm_campaign={campaign}#top")
        for campaign, offset in touchpoints
    ]
    events += [
        event(user="v", at=1, page_location=f"/?utm_campaign={campaign}")
        for campaign in "ab"
    ]
    events += [event("purchase", user=user, order="T", revenue=8.0) for user in "uv"]
    events.append(event("purchase", at=9, order="T", revenue=float("inf")))
    assert run("campaign_attribution", events) == to_multiset(
        [("a", 1, 8.0, 0.0, 4.0), ("b", 1, 0.0, 8.0, 4.0), ("(none)", 1, 8.0, 8.0, 8.0)]
    )
