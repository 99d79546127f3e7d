"""Tests for loads, merges and backfills under reruns, failures and out-of-order arrival."""

import datetime as dt
import json

import pytest

from clickloom.operators.flatten import flatten_events
from clickloom.plans.backfill import backfill_product_page_funnel
from clickloom.plans.late_events import merge_late_events, restate_daily_kpis
from clickloom.plans.loading import (
    ingest_export_lines,
    overlay_intraday_shards,
    store_event_shards,
)
from clickloom.plans.nightly import ReconciliationError, load_sources_to_reports
from clickloom.plans.profiles import upsert_profiles, upsert_user_profiles
from clickloom.plans.retention import purge_inactive_users
from clickloom.reports.kpis import all_users_daily_kpis
from clickloom.sources.export_json import parse_export_lines
from clickloom.sources.folders import Folder
from clickloom.sources.inputs import read_events, read_input
from clickloom.sources.tables import KeyedTable, PartitionedTable, VersionedTable
from tests.compare import assert_matches_reference_sql, to_multiset, collect_rows
from tests.failures import list_data_files, stopping, writing_at_most
from tests.plans import measure_shuffle_bytes
from tests.rows import (
    PRODUCT_PAGE_URL,
    make_incompressible_events,
    make_delivery,
    event,
    make_flat_events,
    write_inputs,
)

VALID_JSON_FIELDS = '"event_date":"20260110","event_timestamp":"17","event_name":"x"'

# Synthetic, deliberately corrupted export lines mapped to their expected parse status.
EXPECTED_STATUS_BY_LINE = {
    f" {{{VALID_JSON_FIELDS}}}\r": "ok",
    f'{{{VALID_JSON_FIELDS},"new":[{{}}],"new":1,"closing":5,"items":"none","device":7}}': "ok",
    f'{{{VALID_JSON_FIELDS},"event_timestamp":-9223372036854775808,"event_date":"20240229"}}': "ok",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    f"[{{{VALID_JSON_FIELDS}}}]": "malformed",
    f"{{{VALID_JSON_FIELDS}": "malformed",
    f"{{{VALID_JSON_FIELDS},}}": "malformed",
    f"{{{VALID_JSON_FIELDS}}} x": "malformed",
    f"{{{VALID_JSON_FIELDS}}}]": "malformed",
    f"{{{VALID_JSON_FIELDS}}}{{{VALID_JSON_FIELDS}}}": "malformed",
    f"{{{VALID_JSON_FIELDS}}},{{{VALID_JSON_FIELDS}}}": "malformed",
    f'{{{VALID_JSON_FIELDS},"items":[{{"price":NaN}}]}}': "malformed",
    f'{{"device":{{"web_info":tru}},{VALID_JSON_FIELDS}}}': "malformed",
    f'{{"closing":"x\t,{VALID_JSON_FIELDS}}}': "malformed",
    "{'event_date':'20260110'}": "malformed",
    "{}": "bad_date",
    f'{{{VALID_JSON_FIELDS},"event_date":"20250229"}}': "bad_date",
    f'{{{VALID_JSON_FIELDS},"event_date":"2026-01-10"}}': "bad_date",
    f'{{{VALID_JSON_FIELDS},"event_date":"20260110\\n"}}': "bad_date",
    f'{{{VALID_JSON_FIELDS},"event_timestamp":"9223372036854775808"}}': "bad_timestamp",
    f'{{{VALID_JSON_FIELDS},"event_timestamp":1.5}}': "bad_timestamp",
    f'{{{VALID_JSON_FIELDS},"event_timestamp":true}}': "bad_timestamp",
    f'{{{VALID_JSON_FIELDS},"event_name":""}}': "no_name",
    f'{{{VALID_JSON_FIELDS},"event_name":null}}': "no_name",
    f'{{{VALID_JSON_FIELDS},"event_name":{{"a":1}}}}': "no_name",
    f'{{{VALID_JSON_FIELDS},"event_name":["x"]}}': "no_name",
}


def export_lines(texts, start=0):
    numbered_texts = enumerate(texts, start)
    return [
        {"line_id": line_id, "file_name": "f", "line_text": text}
        for line_id, text in numbered_texts
    ]


def get_expected_parse_result(text):
    """Return the expected ingestion result for a line, using Python's JSON parser as a reference."""

    def parse_int64(value):
        is_int64 = (
            str(value).removeprefix("-").isdigit() and -(2**63) <= int(value) < 2**63
        )
        return int(value) if is_int64 else None

    null_fields = (None,) * 7
    try:
        row = {**json.loads(text)}
    except (TypeError, ValueError):
        return "malformed", *null_fields
    try:
        date = dt.datetime.strptime(row["event_date"], "%Y%m%d").date()
    except (KeyError, TypeError, ValueError):
        return "bad_date", *null_fields
    if parse_int64(row.get("event_timestamp")) is None:
        return "bad_timestamp", *null_fields
    if not row.get("event_name"):
        return "no_name", *null_fields

    params = filter(None, row.get("event_params") or [])
    session_param = (
        next((p.get("value") for p in params if p["key"] == "ga_session_id"), None)
        or {}
    )
    revenue = (row.get("ecommerce") or {}).get("purchase_revenue")
    return (
        "ok",
        date,
        parse_int64(row["event_timestamp"]),
        row["event_name"],
        row.get("user_pseudo_id"),
        parse_int64(session_param.get("int_value")),
        len(row["items"]) if isinstance(row.get("items"), list) else 0,
        revenue if isinstance(revenue, float) else None,
    )


def test_parser_assigns_expected_status_to_corrupt_lines(spark):
    lines_df = spark.createDataFrame(
        [(text,) for text in EXPECTED_STATUS_BY_LINE], "line_text string"
    )
    assert (
        dict(parse_export_lines(lines_df).select("line_text", "status").collect())
        == EXPECTED_STATUS_BY_LINE
    )


def test_parser_nulls_only_fields_with_mismatched_types(spark):
    items = '[{"item_id":5,"quantity":"2","price":"free"},{"quantity":2.5,"price":3}]'
    text = f'{{"user_pseudo_id":{{"a":1}},"items":{items},"user_id":"me",{VALID_JSON_FIELDS}}}'
    parsed_df = parse_export_lines(spark.createDataFrame([(text,)], "line_text string"))
    fields = [
        "user_pseudo_id",
        "user_id",
        "items.item_id",
        "items.quantity",
        "items.price",
    ]
    assert parsed_df.select(*fields).first() == (
        None,
        "me",
        [None, None],
        [2, None],
        [None, 3.0],
    )


def test_ingestion_nulls_only_invalid_array_elements(spark, tmp_path):
    params = '[5,"x",{"key":"ga_session_id","value":{"int_value":"7"}},[]]'
    lines = export_lines(
        [
            f'{{{VALID_JSON_FIELDS},"event_params":{params},"items":[{{"item_id":"A"}},5]}}'
        ]
    )
    ingested_df = ingest_export_lines(spark, write_inputs(tmp_path, export_lines=lines))
    assert ingested_df.select("status", "ga_session_id", "item_count").first() == (
        "ok",
        7,
        2,
    )


def test_ingestion_matches_python_json_parser(spark, data_dir):
    lines = read_input(spark, data_dir, "export_lines").collect()
    expected = [
        (line.line_id, *get_expected_parse_result(line.line_text)) for line in lines
    ]
    assert collect_rows(ingest_export_lines(spark, data_dir)) == to_multiset(expected)


def test_reloading_shard_overwrites_only_that_shard(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_dir = write_inputs(
        tmp_path / "both", web_events=[event(), event(), event(date="20260111")]
    )
    store_event_shards(spark, initial_dir, output_dir=output_dir)
    reload_dir = write_inputs(tmp_path / "again", web_events=[event()])
    shards_df = store_event_shards(spark, reload_dir, output_dir=output_dir)
    assert dict(shards_df.select("table_suffix", "events").collect()) == {
        "20260110": 1,
        "20260111": 1,
    }
    assert all_users_daily_kpis(spark, output_dir).count() == 2


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_daily_shard_supersedes_intraday_in_any_arrival_order(spark, tmp_path, order):
    batches = [[event()], [event(shard="intraday_20260110")] * 2]
    for n in order:
        input_dir = write_inputs(tmp_path / str(n), web_events=batches[n])
        current_df = overlay_intraday_shards(spark, input_dir, str(tmp_path / "out"))
    assert collect_rows(current_df) == to_multiset(
        [(dt.date(2026, 1, 10), "daily", 1, 2, 1)]
    )


def test_merge_result_is_independent_of_batching_and_failures(
    spark, odd_tables, odd_dir, tmp_path
):
    events = odd_tables["web_events"]
    late_events = odd_tables["late_events"]
    output_dir = str(tmp_path / "out")
    late_only_dir = write_inputs(tmp_path / "a", late_events=late_events[100:])
    merge_late_events(spark, late_only_dir, output_dir)
    second_dir = write_inputs(
        tmp_path / "b", web_events=events, late_events=late_events[40:120]
    )
    with stopping(PartitionedTable, "replace_partitions", at_call=2, after=True):
        merge_late_events(spark, second_dir, output_dir)
    merge_late_events(spark, second_dir, output_dir)
    third_dir = write_inputs(
        tmp_path / "c", web_events=events, late_events=late_events[:50]
    )
    assert_matches_reference_sql(
        merge_late_events(spark, third_dir, output_dir), "merge_late_events", odd_dir
    )


def test_merge_rewrites_only_affected_date_partitions(spark, tmp_path):
    events = [event(), event(), event(date="20260111")]
    output_dir = tmp_path / "out"
    merge_late_events(
        spark, write_inputs(tmp_path / "a", web_events=events), str(output_dir)
    )
    files_before = list_data_files(output_dir)
    late_events = [make_delivery(1, event(market_id="de"))]
    input_dir = write_inputs(tmp_path / "b", web_events=events, late_events=late_events)
    assert collect_rows(
        merge_late_events(spark, input_dir, str(output_dir)).drop("event_date")
    ) == to_multiset([("de", 1, 0, 1, 0.0), (None, 1, 0, 0, 0.0)])
    assert {
        file.parent.name for file in list_data_files(output_dir) ^ files_before
    } == {"event_date=20260110"}


@pytest.mark.parametrize("deliveries_first", [False, True])
def test_merge_shuffles_only_update_candidates(spark, tmp_path, deliveries_first):
    events = make_incompressible_events(count=4000, size=1000)
    output_dir = str(tmp_path / "out")
    late_events = [
        make_delivery(1, events[7]),
        make_delivery(2, event(user=None)),
        make_delivery(3, event(user="new")),
    ]
    if deliveries_first:
        merge_late_events(
            spark, write_inputs(tmp_path / "a", late_events=late_events), output_dir
        )
    events += [event(user=None)] * 2
    input_dir = write_inputs(tmp_path / "b", web_events=events, late_events=late_events)
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(merge_late_events(spark, input_dir, output_dir))
    )
    assert 0 < shuffle_bytes < 4000 * 1000 / 4
    assert collect_rows(results[0].drop("event_date")) == to_multiset(
        [(None, 4002, 1, 2, 0.0)]
    )


def test_restatement_drops_empty_dates_and_adds_new_shards(spark, tmp_path):
    events = [event(date=f"2026011{day}") for day in range(4)]
    late_events = [
        make_delivery(1, event(host="test")),
        make_delivery(2, event(user="v", date="20260111")),
    ]
    for count in (3, 4):
        input_dir = write_inputs(
            tmp_path / str(count), web_events=events[:count], late_events=late_events
        )
        kpis_df = restate_daily_kpis(spark, input_dir, str(tmp_path / "out"))
    kpis_by_day = {
        row.event_date.day: (row.total_users, row.restated) for row in kpis_df.collect()
    }
    assert kpis_by_day == {11: (2, True), 12: (1, False), 13: (1, False)}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_restatement_preserves_data_from_earlier_batches(spark, tmp_path, order):
    batches = [
        {"web_events": [event(), event("add_to_cart", at=1)]},
        {
            "late_events": [
                make_delivery(1, event(user="v")),
                make_delivery(2, event(user="w", order="T")),
            ]
        },
        {"late_events": [make_delivery(3, event(user="w"), hour=1)]},
    ]
    for n in order:
        input_dir = write_inputs(tmp_path / str(n), **batches[n])
        if n == 1:
            with stopping(VersionedTable, "replace"):
                restate_daily_kpis(spark, input_dir, str(tmp_path / "out"))
        kpis_df = restate_daily_kpis(spark, input_dir, str(tmp_path / "out"))
    assert collect_rows(kpis_df) == to_multiset(
        [(dt.date(2026, 1, 10), 3, 3, 1, 0, 0, 0, True)]
    )


def test_backfill_recomputes_months_of_new_shards_and_their_sessions(spark, tmp_path):
    view_date_by_user = {
        "a": "20251130",
        "b": "20251231",
        "c": "20260110",
        "d": "20260120",
    }
    rows = [
        event(user=user, page_location=PRODUCT_PAGE_URL, date=day)
        for user, day in view_date_by_user.items()
    ]
    rows.append(event("purchase", user="b", order="T", date="20260101"))
    initial_dir = write_inputs(tmp_path / "a", web_events=rows[:3])
    output_dir = tmp_path / "out"
    backfill_product_page_funnel(spark, initial_dir, str(output_dir))

    files_before = list_data_files(output_dir)
    input_dir = write_inputs(tmp_path / "b", web_events=rows)
    funnel_df = backfill_product_page_funnel(spark, input_dir, str(output_dir))
    assert_matches_reference_sql(funnel_df, "backfill_product_page_funnel", input_dir)
    assert "month=202511" not in {
        file.parent.name for file in list_data_files(output_dir) ^ files_before
    }


def test_interrupted_backfill_recomputes_only_incomplete_month(
    spark, odd_dir, tmp_path
):
    with stopping(Folder, "mark", at_call=2):
        backfill_product_page_funnel(spark, odd_dir, str(tmp_path), months_at_once=1)
    files_before = list_data_files(tmp_path)
    funnel_df = backfill_product_page_funnel(spark, odd_dir, str(tmp_path))
    changed_dirs = {
        file.parent.name for file in list_data_files(tmp_path) ^ files_before
    }
    assert {name for name in changed_dirs if name.startswith("month=")} == {
        "month=202501"
    }
    assert_matches_reference_sql(funnel_df, "backfill_product_page_funnel", odd_dir)


def test_recomputed_month_is_overwritten_even_when_result_is_empty(spark, tmp_path):
    page_views = [
        event(page_location=PRODUCT_PAGE_URL, date=date)
        for date in ("20251231", "20260101")
    ]
    output_dir = str(tmp_path / "out")
    backfill_product_page_funnel(
        spark, write_inputs(tmp_path / "a", web_events=page_views), output_dir
    )
    corrected_dir = write_inputs(tmp_path / "b", web_events=[event(date="20260101")])
    funnel_df = backfill_product_page_funnel(
        spark, corrected_dir, output_dir, redo_months=["202601"]
    )
    assert [row.date for row in funnel_df.collect()] == [dt.date(2025, 12, 31)]


def test_profiles_are_independent_of_load_order_reruns_and_failures(
    spark, odd_dir, tmp_path
):
    output_folder = Folder(spark, str(tmp_path))
    upsert_profiles(
        output_folder, flatten_events(read_input(spark, odd_dir, "late_events"))
    )
    with stopping(KeyedTable, "upsert"):
        upsert_profiles(output_folder, read_events(spark, odd_dir))
    profiles_df = upsert_user_profiles(spark, odd_dir, str(tmp_path))
    assert_matches_reference_sql(profiles_df, "upsert_user_profiles", odd_dir)


def test_incremental_load_writes_only_affected_profiles(spark, tmp_path):
    output_folder = Folder(spark, str(tmp_path))
    upsert_profiles(
        output_folder,
        make_flat_events(spark, [event(user=str(n)) for n in range(5000)]),
    )
    with writing_at_most(2, tmp_path):
        profiles_df = upsert_profiles(
            output_folder, make_flat_events(spark, [event(user="7", session=2)])
        )
    assert dict(profiles_df.groupBy("sessions").count().collect()) == {1: 4999, 2: 1}


def test_interrupted_purge_resumes_and_retains_shared_session_id(spark, tmp_path):
    expired_events = [event(user="a", session=n, date="20250804") for n in (11, 2)]
    retained_events = [
        event(user="a1", date="20250805"),
        event(user=None, date="20250101"),
    ]
    clicks = [{"session_id": session} for session in ("a11", "a2", "unowned", None)]
    input_dir = write_inputs(
        tmp_path / "in",
        web_events=expired_events + retained_events,
        item_interactions=clicks,
    )
    output_dir = tmp_path / "out"
    with stopping(PartitionedTable, "rewrite_partitions", after=True):
        purge_inactive_users(spark, input_dir, output_dir=str(output_dir))

    files_before = list_data_files(output_dir)
    summary_df = purge_inactive_users(spark, input_dir, output_dir=str(output_dir))
    assert {
        file.parent.name for file in list_data_files(output_dir) ^ files_before
    } == {"day=2025-08-04"}
    assert collect_rows(summary_df.filter("removed_rows > 0")) == to_multiset(
        [("web_events", dt.date(2025, 8, 4), 2, 0), ("item_interactions", None, 1, 3)]
    )


def test_nightly_load_is_incremental_and_fails_reconciliation_on_missing_rows(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    lines = export_lines([json.dumps(event(user="l")), "cut {"])
    late_events = [
        make_delivery(1, event(order="T")),
        make_delivery(2, event(user="l", order="T")),
    ]
    intraday_events = [event(user=user, shard="intraday_20260110") for user in "uxyz"]
    first_dir = write_inputs(
        tmp_path / "a",
        web_events=intraday_events,
        export_lines=lines,
        late_events=late_events,
    )
    with stopping(PartitionedTable, "rewrite_partitions"):
        load_sources_to_reports(spark, first_dir, output_dir=output_dir)
    with pytest.raises(ReconciliationError, match="20260110"):
        load_sources_to_reports(
            spark, write_inputs(tmp_path / "none"), output_dir=output_dir
        )
    with stopping(PartitionedTable, "rewrite_partitions", after=True):
        load_sources_to_reports(spark, first_dir, output_dir=output_dir)

    daily_events = [event(), event(), event(user="v")]
    late_events = [make_delivery(3, event(user="l"), hour=1)]
    second_dir = write_inputs(
        tmp_path / "b",
        web_events=daily_events,
        export_lines=lines,
        late_events=late_events,
    )
    assert collect_rows(
        load_sources_to_reports(spark, second_dir, output_dir=output_dir)
    ) == to_multiset([(dt.date(2026, 1, 10), 3, 1, 3, 2, 3, 3, 3, 1)])
    assert spark.read.parquet(f"{output_dir}/quarantined_lines").count() == 1


def test_nightly_load_does_not_shuffle_events_unaffected_by_late_data(spark, tmp_path):
    events = make_incompressible_events(count=4000, size=1000)
    results = []
    input_dir = write_inputs(
        tmp_path, web_events=events, late_events=[make_delivery(1, events[7])]
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(load_sources_to_reports(spark, input_dir))
    )
    assert 0 < shuffle_bytes < 4000 * 1000 / 4
    assert [tuple(row)[1:7] for row in results[0].collect()] == [
        (4000, 0, 1, 1, 4000, 4000)
    ]
