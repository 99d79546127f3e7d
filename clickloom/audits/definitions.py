"""Audits of the reports' page rules, host filter, session keys and cart source allowlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    struct,
    when,
)

from clickloom.functions.events import (
    has_session,
    has_user,
    is_cart_source,
    is_page_view,
    has_event_name,
    on_host,
    session_key,
    valid_transaction,
)
from clickloom.functions.numbers import sum_or_zero
from clickloom.functions.text import lower_trimmed
from clickloom.functions.times import month_start
from clickloom.functions.urls import (
    is_category_address,
    is_product_address,
    is_variation_link,
    page_path,
    section_flags,
)
from clickloom.operators.counting import distinct_values, with_share
from clickloom.operators.flatten import explode_items
from clickloom.settings import LIVE_HOST, SESSION_KEY, TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events


def compare_page_rules(events: DataFrame) -> DataFrame:
    """Aggregate traffic by each combination of full-URL and path rule matches."""
    url = col("page_location")
    sections = section_flags(col("path"))
    rule_flags = {
        "raw_category": is_category_address(url),
        "raw_product": is_product_address(url),
        "variation": is_variation_link(url),
        "path_category": sections["category"],
        "path_product": sections["product"],
    }
    views = (
        events.filter(is_page_view() & url.isNotNull())
        .withColumn("path", page_path(url))
        .withColumns(
            {"view": when(has_user(), struct(USER_COL, TIMESTAMP_COL)), **rule_flags}
        )
    )
    return (
        distinct_values(views, list(rule_flags), ["page_location", "view", USER_COL])
        .groupBy(*rule_flags)
        .agg(
            count(url).alias("addresses"),
            count("view").alias("page_views"),
            count(USER_COL).alias("users"),
            F.min(url).alias("example_address"),
        )
    )


def summarize_traffic_by_host(events: DataFrame, host: str) -> DataFrame:
    """Aggregate monthly traffic by raw hostname, with its status under the `host` filter."""
    filter_status = (
        when(on_host(host), "kept")
        .when(lower_trimmed("hostname") == host, "near_miss")
        .otherwise("dropped")
    )
    host_traffic = events.groupBy(month_start("date").alias("month"), "hostname").agg(
        filter_status.alias("verdict"),
        count("*").alias("events"),
        count_distinct(USER_COL).alias("users"),
        count_distinct(valid_transaction()).alias("transactions"),
    )
    return with_share(host_traffic, "events", ["month"], "event_share")


def find_session_key_collisions(events: DataFrame) -> DataFrame:
    """Find short session keys that map to more than one (user, session ID) pair."""
    keys_by_scheme = create_map(
        lit("concatenated"),
        session_key(),
        lit("number_only"),
        col("ga_session_id").cast("string"),
    )
    return (
        events.filter(has_session())
        .select(*SESSION_KEY)
        .distinct()
        .select(USER_COL, explode(keys_by_scheme).alias("scheme", "session_key"))
        .groupBy("scheme", "session_key")
        .agg(
            count("*").alias("sessions"),
            F.min(USER_COL).alias("first_user"),
            F.max(USER_COL).alias("last_user"),
        )
        .filter(col("sessions") > 1)
    )


def audit_source_spellings(events: DataFrame) -> DataFrame:
    """Count monthly cart line items by raw source value, and flag the allowlists it matches."""
    cart_items = explode_items(
        events.filter(has_event_name("add_to_cart")), "add_to_cart_type", "quantity"
    )
    source_counts = cart_items.groupBy(
        month_start("date").alias("month"), "add_to_cart_type"
    ).agg(
        coalesce(is_cart_source(ignore_case=False), lit(False)).alias("in_exact_list"),
        coalesce(is_cart_source(ignore_case=True), lit(False)).alias("in_folded_list"),
        count("*").alias("item_rows"),
        sum_or_zero("quantity").alias("units"),
    )
    return with_share(materialize(source_counts), "item_rows", ["month"], "row_share")


def page_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify mismatches between the URL and path rules for category and product pages."""
    return compare_page_rules(read_events(spark, data_dir))


def host_traffic_audit(
    spark: SparkSession, data_dir: str, host: str = LIVE_HOST
) -> DataFrame:
    """Show traffic the live-host filter keeps, drops, or drops only due to case or whitespace."""
    return summarize_traffic_by_host(read_events(spark, data_dir), host)


def session_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct sessions that collide under the reports' short session keys."""
    return find_session_key_collisions(read_events(spark, data_dir))


def cart_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many cart line items the exact and case-insensitive source allowlists exclude."""
    return audit_source_spellings(read_events(spark, data_dir))
