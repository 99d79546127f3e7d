"""Tests for publishing a single report to the catalog and exporting it as CSV."""

import csv
import datetime as dt

import pytest

from clickloom.plans.publishing import export_ordered_report, republish_report
from clickloom.settings import CART_SOURCES
from clickloom.sources.folders import Folder
from clickloom.sources.tables import VersionedTable
from tests.compare import assert_matches_reference_sql, to_multiset, collect_rows
from tests.failures import list_data_files, stopping
from tests.rows import event, item, write_inputs

TABLE = "item_cart_sessions_by_source"
VIEW = "item_metrics_with_cart_source"
DAYS = [dt.date(2026, 1, day) for day in (10, 11, 12)]


def test_persistent_view_reflects_table_rebuilds(spark, tmp_path):
    cart_items = [item(add_to_cart_type=CART_SOURCES[0])]
    dates = ("20260110", "20260111")
    dimensions = {"market_id": "US", "item_category": "Pumps", "item_name": "Pump"}
    input_dir = write_inputs(
        tmp_path / "in",
        web_events=[
            event("add_to_cart", date=date, items=cart_items, market_id="us")
            for date in dates
        ],
        item_sessions_market=[{"date": DAYS[1], **dimensions}],
    )
    output_dir = tmp_path / "out"
    spark.sql(f"CREATE DATABASE rebuilt LOCATION '{tmp_path}/catalog'")
    options = {"output_dir": str(output_dir), "database": "rebuilt"}

    assert collect_rows(
        republish_report(spark, input_dir, TABLE, DAYS[:0:-1], **options)
    ) == to_multiset(
        [
            (DAYS[2], TABLE, DAYS[0], 1, 1),
            (DAYS[2], TABLE, DAYS[1], 1, 1),
            (DAYS[2], VIEW, DAYS[1], 1, 1),
            (DAYS[1], TABLE, DAYS[0], 1, 1),
            (DAYS[1], VIEW, DAYS[1], 1, 0),
        ]
    )
    with stopping(VersionedTable, "replace"):
        republish_report(spark, input_dir, TABLE, DAYS[2:], **options)
    assert spark.newSession().table(f"rebuilt.{TABLE}").count() == 1
    assert {file.parents[1].name for file in list_data_files(output_dir)} == {TABLE}

    table = VersionedTable(Folder(spark, str(output_dir / TABLE)))
    assert table.superseded(keep=1) == [str(min((output_dir / TABLE).iterdir()))]
    assert table.superseded(keep=2) == []


def test_republish_removes_only_superseded_versions_from_same_run(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", web_events=[event("page_view", date="20260110")]
    )
    report_name = "all_users_daily_kpis"
    output_dir = tmp_path / "out"
    republish_report(spark, input_dir, report_name, DAYS[:1], str(output_dir))
    summary_df = republish_report(
        spark, input_dir, report_name, DAYS[1:], str(output_dir), keep_versions=1
    )

    versions = sorted(
        folder.name.split("-")[0] for folder in (output_dir / report_name).iterdir()
    )
    assert versions == ["v00000001", "v00000003"]
    assert collect_rows(summary_df) == to_multiset(
        [(day, report_name, DAYS[0], 1, 0) for day in DAYS[1:]]
    )


def test_republish_rejects_unknown_report(spark, empty_dir):
    with pytest.raises(ValueError, match="no report"):
        republish_report(spark, empty_dir, "nothing")


def test_csv_export_is_sorted_across_files_and_preserves_values(
    spark, tmp_path, configured
):
    item_names = [
        None,
        "",
        " ",
        '""',
        'a "b", c',
        "x\ny\r\nz\r",
        "\\",
        '\\"',
        "#",
        "泵 😀",
        "null",
    ]
    rows = [
        event("add_to_cart", session=n, date=f"2026011{n % 3}", items=[item(name=name)])
        for index, name in enumerate(item_names)
        for n in range(index + 1)
    ]
    input_dir = write_inputs(tmp_path / "in", web_events=rows)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exported_df = export_ordered_report(spark, input_dir, output_dir=str(tmp_path))
    assert_matches_reference_sql(
        exported_df.drop("row_position"), "item_source_by_market", input_dir
    )

    sorted_rows = exported_df.orderBy("row_position").collect()
    sort_keys = [(str(row.date), row.sessions_add_to_cart) for row in sorted_rows]
    assert [row.row_position for row in sorted_rows] == list(
        range(1, len(sorted_rows) + 1)
    )
    assert sort_keys == sorted(sort_keys, reverse=True)

    files = sorted(tmp_path.rglob("part-*.csv"))
    csv_rows = [row for file in files for row in csv.DictReader(file.open(newline=""))]
    assert len(files) > 1
    assert [
        (row["date"], int(row["sessions_add_to_cart"])) for row in csv_rows
    ] == sort_keys
