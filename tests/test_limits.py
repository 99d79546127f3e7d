"""Boundary tests for job time limits and thresholds, with hand-computed expected values."""

import datetime as dt

import pytest

from clickloom.analyses.attribution import attribute_orders_to_last_cart_add
from clickloom.analyses.audience import count_active_users
from clickloom.analyses.buyers import summarize_post_registration_orders
from clickloom.analyses.funnels import find_deepest_funnel_runs
from clickloom.analyses.merchandise import summarize_cart_outcomes
from clickloom.audits.anomalies import compute_error_rates, compute_hit_rates
from clickloom.audits.export import audit_shards
from clickloom.functions.times import HOUR, MINUTE, shard_name
from clickloom.reports.items import cart_sessions_by_known_source, sessions_by_source
from tests.rows import NOON, event, make_flat_events, item

START_DATE = dt.date(2026, 1, 1)


def day(offset):
    return shard_name(START_DATE + dt.timedelta(days=offset))


@pytest.mark.parametrize(("beyond", "start"), [(0, 0), (1, 1)])
def test_funnel_uses_later_start_when_conversion_window_is_exceeded(
    spark, beyond, start
):
    end = 168 * HOUR + beyond
    event_names = ("view_item_list", "view_item_list", "view_item", "add_to_cart")
    rows = [
        *(event(name, at=i) for i, name in enumerate(event_names)),
        event("purchase", at=end),
    ]
    assert find_deepest_funnel_runs(make_flat_events(spark, rows)).first() == (
        "u",
        4,
        NOON + start,
        NOON + end,
    )


@pytest.mark.parametrize(
    ("later", "source"),
    [(-1, "(no cart)"), (0, "pdp"), (720 * HOUR, "pdp"), (720 * HOUR + 1, "(no cart)")],
)
def test_add_to_cart_attribution_window_is_30_days(spark, later, source):
    rows = [
        event("add_to_cart", items=[item(add_to_cart_type="PDP")]),
        event("purchase", session=2, at=later, order="T", items=[item()]),
    ]
    assert (
        attribute_orders_to_last_cart_add(make_flat_events(spark, rows))
        .first()
        .add_to_cart_type
        == source
    )


@pytest.mark.parametrize(
    ("later", "session", "outcome"),
    [
        (0, 1, "abandoned"),
        (168 * HOUR, 1, "bought_in_session"),
        (168 * HOUR, None, "bought_later"),
        (168 * HOUR + 1, 1, "abandoned"),
    ],
)
def test_cart_conversion_window_is_7_days(spark, later, session, outcome):
    rows = [
        event("add_to_cart", items=[item()]),
        event("purchase", session=session, at=later, items=[item()]),
    ]
    assert summarize_cart_outcomes(make_flat_events(spark, rows)).first()[outcome] == 1


def test_post_registration_orders_are_counted_through_day_30(spark):
    rows = []
    for days_to_order in (-1, 0, 1, 7, 8, 30, 31):
        registration = {
            "user": str(days_to_order),
            "registration_step": "registration_complete",
        }
        rows.append(event("registration_step", date=day(0), **registration))
        rows.append(
            event(
                "purchase",
                str(days_to_order),
                date=day(days_to_order),
                order="T",
                revenue=2.0,
            )
        )
    assert summarize_post_registration_orders(
        make_flat_events(spark, rows)
    ).first() == (START_DATE, 7, 1, 3, 5, 5, 10.0)


def test_active_user_windows_span_1_7_and_28_days(spark):
    events = make_flat_events(
        spark, [event("session_start", date=day(0)), event(date=day(40))]
    )
    totals = (
        count_active_users(events).groupBy().sum("active_1d", "active_7d", "active_28d")
    )
    assert totals.first() == (1, 7, 28)


@pytest.mark.parametrize(
    ("at", "misdated"),
    [(-7 * HOUR - 1, 1), (-7 * HOUR, 0), (17 * HOUR - 1, 0), (17 * HOUR, 1)],
)
def test_reporting_day_boundary_is_5am(spark, at, misdated):
    assert (
        audit_shards(make_flat_events(spark, [event(at=at)])).first().misdated_events
        == misdated
    )


@pytest.mark.parametrize(("last", "is_robot"), [(MINUTE - 1, True), (MINUTE, False)])
def test_bot_flag_requires_15_hits_in_under_a_minute(spark, last, is_robot):
    rows = [event(at=offset) for offset in (*range(14), last)] * 2
    assert (
        compute_hit_rates(make_flat_events(spark, rows)).first().robot_like == is_robot
    )


@pytest.mark.parametrize(("sessions", "is_spike"), [(15, True), (16, False)])
def test_error_rate_of_exactly_twice_the_baseline_is_a_spike(spark, sessions, is_spike):
    def make_checkout_events(date, num_sessions, num_errors):
        errors = ["checkout"] * num_errors + [None] * (num_sessions - num_errors)
        return [
            event("begin_checkout", "u", i, 0, date, error_id=error)
            for i, error in enumerate(errors)
        ]

    rows = (
        make_checkout_events(day(-1), 5, 5)
        + make_checkout_events(day(0), 10, 1)
        + make_checkout_events(day(28), sessions, 3)
    )
    assert (
        max(compute_error_rates(make_flat_events(spark, rows)).collect()).is_spike
        == is_spike
    )


def test_item_reports_differ_on_session_key_collisions(spark):
    items = [item(add_to_cart_type="PDP")]
    rows = [
        event("add_to_cart", user, session_id, items=items)
        for user, session_id in (("a1", 23), ("a12", 3))
    ]
    events = make_flat_events(spark, rows)
    assert sessions_by_source(events).first().sessions_add_to_cart == 2
    assert cart_sessions_by_known_source(events).first().sessions_add_to_cart == 1
