"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from clickloom.analyses.navigation import get_session_views
from clickloom.functions.times import SECOND
from clickloom.jobs import JOBS
from clickloom.operators.joins import lookup_join, salted_lookup_join
from clickloom.operators.timeline import SLICE_SECONDS_CONF_KEY, with_previous
from clickloom.plans.refresh import REPORTS
from clickloom.reports.engagement import count_engagement_rows
from clickloom.reports.pages import PAGE_PERFORMANCE, PAGE_PERFORMANCE_PARAM_SKU
from clickloom.reports.run import ReportRun
from clickloom.settings import SESSION_KEY, TIMESTAMP_COL
from clickloom.sources.inputs import read_events
from tests.compare import assert_matches_reference_sql
from tests.plans import LARGE_DATA_CONF, get_final_adaptive_plan, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(configured):
    with configured(LARGE_DATA_CONF):
        yield


def get_report_plan(spark, data_dir, report_name):
    (report,) = (report for report in REPORTS if report.name == report_name)
    return get_physical_plan(ReportRun(spark, data_dir).build(report))


def get_largest_partition_fraction(df):
    partition_counts_df = (
        df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    return partition_counts_df.select(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize(
    "report",
    [
        "all_users_daily_kpis",
        "add_to_cart_by_page",
        "checkout_error_recovery",
        "product_page_funnel",
        "segmented_funnel",
    ],
)
def test_report_uses_one_scan_and_no_joins(spark, odd_dir, report):
    plan = get_report_plan(spark, odd_dir, report)
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("report", ["product_page_funnel", "segmented_funnel"])
def test_funnel_uses_four_shuffles(spark, odd_dir, report):
    assert get_report_plan(spark, odd_dir, report).count("Exchange") == 4


@pytest.mark.parametrize("report", ["page_performance", "segmented_funnel"])
def test_item_arrays_are_not_exploded_to_extract_labels(spark, odd_dir, report):
    assert not re.findall(
        "Generate .*arrays_zip", get_report_plan(spark, odd_dir, report)
    )


def test_scan_applies_predicate_pushdown_and_nested_schema_pruning(spark, odd_dir):
    kpis_scan = get_report_plan(spark, odd_dir, "all_users_daily_kpis").split(
        "PushedFilters"
    )[1]
    assert "GreaterThanOrEqual(table_suffix,20250101)" in kpis_scan
    assert "EqualTo(device.web_info.hostname," in kpis_scan
    assert not re.findall("string_value|double_value|items|purchase_revenue", kpis_scan)

    items_scan = get_report_plan(spark, odd_dir, "item_view_rows").split(
        "PushedFilters"
    )[1]
    assert "EqualTo(event_name,view_item)" in items_scan
    assert "items:array<struct<item_name:string,item_category:string>>" in items_scan


def test_time_slices_and_their_summaries_share_one_scan(spark, odd_dir):
    views_df = get_session_views(read_events(spark, odd_dir))
    dfs = [
        with_previous(views_df, SESSION_KEY, col("path"), "previous", ["path"]),
        JOBS["cart_page_attribution"](spark, odd_dir),
        JOBS["seven_day_user_funnel"](spark, odd_dir),
    ]
    assert [get_final_adaptive_plan(df).count("FileScan") for df in dfs] == [1, 1, 1]


def test_top_items_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(JOBS["top_items_by_market"](spark, odd_dir))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)


def test_single_key_timeline_is_distributed_across_partitions(spark):
    events_df = spark.range(100_000).selectExpr(
        "string(id < 0) AS key", f"id * {SECOND} AS {TIMESTAMP_COL}"
    )
    lagged_df = with_previous(
        events_df, ["key"], col(TIMESTAMP_COL), "previous"
    ).dropna()
    assert get_largest_partition_fraction(lagged_df) < 0.25


def test_narrow_time_slices_distribute_event_burst_across_partitions(spark, configured):
    events_df = spark.range(100_000).selectExpr(
        "string(id < 0) AS key", f"id * 5000 AS {TIMESTAMP_COL}"
    )
    with configured({SLICE_SECONDS_CONF_KEY: "1"}):
        lagged_df = with_previous(
            events_df, ["key"], col(TIMESTAMP_COL), "previous"
        ).dropna()
    assert get_largest_partition_fraction(lagged_df) < 0.25


@pytest.mark.parametrize("seconds", ["1", "86400"])
@pytest.mark.parametrize(
    "job", ["cart_page_attribution", "seven_day_user_funnel", "robot_like_users"]
)
def test_results_are_independent_of_time_slice_width(
    spark, odd_dir, configured, job, seconds
):
    with configured({SLICE_SECONDS_CONF_KEY: seconds}):
        assert_matches_reference_sql(JOBS[job](spark, odd_dir), job, odd_dir)


def test_lookup_join_splits_skewed_partition_when_lookup_is_aggregated(
    spark, configured
):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    lookup_df = spark.range(1_000).groupBy((col("id") % 500).alias("key")).count()
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(low_skew_threshold_conf):
        assert "skew=true" not in get_final_adaptive_plan(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert "skew=true" in get_final_adaptive_plan(
            lookup_join(skewed_df, lookup_df, ["key"])
        )


def test_salted_join_distributes_null_keys_across_partitions(spark):
    df = spark.range(10_000).selectExpr("if(id < 100, id, NULL) AS key", "id")
    joined_df = salted_lookup_join(
        df, df.dropna().toDF("key", "found"), ["key"], scatter="id"
    )
    assert (
        get_largest_partition_fraction(joined_df) < 0.25
        and joined_df.dropna().count() == 100
    )


def test_dwell_time_join_distributes_single_session_and_item_across_partitions(spark):
    key_exprs = [
        "'s' session_id",
        "DATE '2026-01-10' AS date",
        "'i' item_name",
        "'c' item_category",
    ]
    dwell_df = spark.range(5000).selectExpr(
        *key_exprs, "id AS duration_seconds", "string(id % 3) market_id"
    )
    empty_df = dwell_df.limit(0).selectExpr(
        "*", "'' AS add_to_cart_type", "'' AS link_classes"
    )
    joined_df = count_engagement_rows(dwell_df, empty_df, dwell_df, empty_df).filter(
        "copies > 0"
    )
    assert (
        get_largest_partition_fraction(joined_df) < 0.25 and joined_df.count() == 15_000
    )
