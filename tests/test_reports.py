"""Tests for subtle report rules, using hand-computed expected results, and for the daily run."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickloom.functions.events import has_event_name
from clickloom.functions.urls import is_product_address
from clickloom.operators.cohorts import (
    build_page_cohort,
    compute_session_outcomes,
    with_outcomes,
)
from clickloom.plans.refresh import refresh_all_reports
from clickloom.reports.checkout import checkout_outcomes, recovery_by_first_error
from clickloom.reports.items import item_metrics_with_cart_source
from clickloom.reports.kpis import all_users_daily_kpis, searcher_kpis
from clickloom.reports.page_funnels import page_funnel
from clickloom.reports.segments import SEGMENT_EVENTS, funnel_by_segment
from clickloom.sources.inputs import read_events
from clickloom.sources.schemas import SchemaError
from tests.compare import to_multiset, collect_rows
from tests.rows import PRODUCT_PAGE_URL, event, make_flat_events, item, write_inputs

DAY_ONE = dt.date(2026, 1, 10)
DAY_TWO = dt.date(2026, 1, 11)


def test_session_spanning_midnight_attributes_orders_to_both_dates(spark):
    rows = [
        event(page_location=PRODUCT_PAGE_URL),
        event(page_location=PRODUCT_PAGE_URL, at=1),
        event(page_location=PRODUCT_PAGE_URL, date="20260111"),
        *(
            event("purchase", order=order_id, date="20260111")
            for order_id in ("T", "T", "(not set)")
        ),
        event(user="v", session=None, page_location=PRODUCT_PAGE_URL),
        event("add_to_cart", user="v", session=None),
        event(user="w", page_location=f"{PRODUCT_PAGE_URL}?variationCode=2"),
    ]
    assert collect_rows(
        page_funnel(make_flat_events(spark, rows), is_product_address)
    ) == to_multiset([(DAY_ONE, 2, 1, 0, 0, 0, 1, 1), (DAY_TWO, 1, 1, 0, 0, 0, 1, 1)])


def test_searcher_kpis_count_user_only_on_search_date(spark):
    rows = [
        event("add_to_cart"),
        event("view_search_results", session=2, at=1),
        event("begin_checkout", date="20260111"),
        event("view_search_results", user=None, date="20260111"),
    ]
    assert collect_rows(searcher_kpis(make_flat_events(spark, rows))) == to_multiset(
        [(DAY_ONE, 1, 2, 1, 0, 0, 0)]
    )


def test_recovery_requires_purchase_strictly_after_error(spark):
    markets = (None, "us", "de")
    rows = [
        *(
            event(user=user, error_id="checkout", market_id=m)
            for user in "uv"
            for m in markets
        ),
        event("purchase", user="u"),
        event("purchase", user="v", at=1),
    ]
    report_df = recovery_by_first_error(make_flat_events(spark, rows))
    assert collect_rows(report_df) == to_multiset([(DAY_ONE, "de", 2, 1)])


def test_checkout_sessions_merge_users_with_same_ga_session_id(spark):
    rows = [
        event("begin_checkout", user="u"),
        event("site_error", user="v", error_id="checkout"),
        event("purchase", session=2),
        event(market_id="de"),
    ]
    assert collect_rows(
        checkout_outcomes(make_flat_events(spark, rows))
    ) == to_multiset([(None, DAY_ONE, 1, 1, 0, 0), ("de", DAY_ONE, 0, 0, 0, 0)])


def test_page_product_lookup_ignores_date_and_query_string(spark):
    rows = [
        event(page_location=f"{PRODUCT_PAGE_URL}?min=1"),
        event(
            "view_item",
            date="20260111",
            page_location=PRODUCT_PAGE_URL,
            items=[item("SKU-1")],
        ),
    ]
    funnel_df = funnel_by_segment(make_flat_events(spark, rows)).select(
        "date", "segment", "item_sku"
    )
    assert collect_rows(funnel_df) == to_multiset(
        (day, segment, "SKU-1")
        for day in (DAY_ONE, DAY_TWO)
        for segment in ("1. Overall", "4. Product")
    )


def test_overall_segment_covers_all_sessions_and_is_largest(spark, sample_dir):
    events_df = read_events(spark, sample_dir).filter(has_event_name(*SEGMENT_EVENTS))
    sessions_by_segment = dict(
        funnel_by_segment(events_df).groupBy("segment").sum("sessions").collect()
    )
    session_day_count = (
        events_df.select("date", "session_id").dropna().distinct().count()
    )
    assert (
        sessions_by_segment["1. Overall"]
        == max(sessions_by_segment.values())
        >= session_day_count
    )


def test_outcomes_join_does_not_duplicate_cohort_rows(spark, odd_dir):
    events_df = read_events(spark, odd_dir)
    cohort_df = build_page_cohort(events_df, is_product_address)
    joined_df = with_outcomes(cohort_df, compute_session_outcomes(events_df))
    assert collect_rows(joined_df.select(*cohort_df.columns)) == collect_rows(
        cohort_df.distinct()
    )


def test_report_filters_by_run_date_and_host_and_overwrites_table(spark, tmp_path):
    rows = [event(), event(date="20260111"), event(date="20260111", host="test")]
    input_dir = write_inputs(tmp_path / "in", web_events=rows)
    output_dir = str(tmp_path / "out")
    first_run_df = all_users_daily_kpis(spark, input_dir, DAY_TWO, output_dir)
    second_run_df = all_users_daily_kpis(
        spark, input_dir, output_dir=output_dir, host="test"
    )
    assert [row.event_date for row in first_run_df.collect()] == [DAY_ONE]
    assert [row.event_date for row in second_run_df.collect()] == [DAY_TWO]


def test_item_metrics_view_reads_from_materialized_cart_table(spark, odd_dir, tmp_path):
    item_metrics_with_cart_source(spark, odd_dir, output_dir=str(tmp_path))
    input_files = " ".join(spark.table("item_metrics_with_cart_source").inputFiles())
    assert f"{tmp_path}/item_cart_sessions_by_source" in input_files
    assert "web_events" not in input_files


def test_daily_run_validates_input_schemas_before_writing(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", web_events=[event()])
    pq.write_table(pa.table({"slug": [1]}), f"{input_dir}/category_rules.parquet")
    with pytest.raises(
        SchemaError, match="category_rules .* slug is bigint, not string"
    ):
        refresh_all_reports(spark, input_dir, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
