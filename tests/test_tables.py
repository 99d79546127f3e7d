"""Tests for input validation, shared folders, and table writes and failure recovery."""

import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from clickloom.audits.export import export_quality_audit
from clickloom.sources.folders import (
    Folder,
    materialize,
    scratch_folder,
    get_shared_folder,
)
from clickloom.sources.inputs import filter_shards_by_date
from clickloom.sources.schemas import (
    EVENT_FIELDS,
    STRING,
    SchemaError,
    nullable_struct,
    validate_schema,
)
from clickloom.sources.tables import (
    SMALL_SPLITS_CONF,
    KeyedTable,
    PartitionedTable,
    VersionedTable,
)
from tests.compare import to_multiset, collect_rows
from tests.failures import list_data_files, stopping
from tests.rows import arrow_table, event, make_flat_events

SCHEMA = "key string, n int, day string"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame):
    table = PartitionedTable(Folder(spark, str(tmp_path / "table")), SCHEMA, "day")
    table.replace_partitions(frame(("a", 1, "01"), (None, 2, "01"), ("c", 3, "02")))
    return table


def test_date_filter_excludes_run_date_and_intraday_shards(spark):
    shards = ["20251231", "20260101", "20260228", "20260301", "intraday_20260115"]
    events_df = make_flat_events(spark, [event(shard=shard) for shard in shards])
    filtered_df = filter_shards_by_date(
        events_df, dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    )
    assert [row.table_suffix for row in filtered_df.collect()] == [
        "20260101",
        "20260228",
    ]


def test_schema_error_lists_all_mismatches():
    invalid_fields = {
        "event_timestamp": STRING,
        "device": nullable_struct(web_info=nullable_struct(browser=STRING)),
    }
    with pytest.raises(SchemaError) as exc_info:
        validate_schema(
            "web_events", nullable_struct(**EVENT_FIELDS | invalid_fields, extra=STRING)
        )
    assert str(exc_info.value).split(": ")[1].split("; ") == [
        "column table_suffix is missing",
        "column event_timestamp is string, not bigint",
        "column device.web_info.hostname is missing",
    ]


def test_export_audit_rejects_table_with_missing_column(spark, tmp_path):
    incomplete_table = arrow_table("web_events", [event()]).drop_columns("items")
    pq.write_table(incomplete_table, tmp_path / "web_events.parquet")
    with pytest.raises(SchemaError, match="column items is missing"):
        export_quality_audit(spark, str(tmp_path))


def test_scratch_tables_use_configured_checkpoint_dir(spark, configured, tmp_path):
    (tmp_path / "other").touch()
    with configured({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with configured({"spark.checkpoint.dir": str(tmp_path)}):
            with scratch_folder(spark) as scratch:
                assert scratch.keep(spark.range(3)).count() == 3
            assert [path.name for path in tmp_path.iterdir()] == ["other"]
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3)).inputFiles()
            )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session)


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(Folder(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3), "monday")
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "broken row").isNull())
        )
    assert (table.label(), table.read().count()) == ("monday", 3)
    table.replace(spark.range(0), "tuesday")
    assert (table.label(), table.read().count()) == ("tuesday", 0)


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    table, frame, tmp_path
):
    unaffected_files = list_data_files(tmp_path / "table" / "day=02")
    for _ in range(2):
        table.upsert(frame((None, 20, "01"), ("d", 4, "03")), ["key"])
    assert collect_rows(table.read()) == to_multiset(
        [("a", 1, "01"), (None, 20, "01"), ("c", 3, "02"), ("d", 4, "03")]
    )
    assert list_data_files(tmp_path / "table" / "day=02") == unaffected_files
    assert not list_data_files(tmp_path / "table" / "_staged")


def test_upsert_can_move_last_row_out_of_partition(table, frame):
    table.upsert(frame(("c", 30, "03")), ["key"], outdated=frame(("c", 3, "02")))
    assert collect_rows(table.read(["02", "03"])) == to_multiset([("c", 30, "03")])


def test_partition_lost_in_interrupted_rewrite_is_recovered_once(spark, table, frame):
    with stopping(PartitionedTable, "replace_partitions"):
        table.upsert(frame(("a", 10, "01")), ["key"])
    spark.range(0).write.mode("overwrite").parquet((table.folder / "day=01").path)

    table.upsert(frame(("a", 11, "01")), ["key"])
    table.recover()
    assert collect_rows(table.read(["01"])) == to_multiset(
        [("a", 11, "01"), (None, 2, "01")]
    )


def test_append_ignores_uncommitted_files_from_aborted_write(table, frame):
    uncommitted_dir = Path(
        table.folder.path, "_temporary/0/task_202601010000_0001_m_000000/day=02"
    )
    uncommitted_dir.mkdir(parents=True)
    uncommitted_rows = pa.table({"key": ["d"], "n": pa.array([4], "int32")})
    pq.write_table(uncommitted_rows, uncommitted_dir / "part-0.parquet")

    for _ in range(2):
        table.append_new(frame(("c", 30, "02"), ("d", 4, "02")), ["key"])
    assert collect_rows(table.read(["02"])) == to_multiset(
        [("c", 3, "02"), ("d", 4, "02")]
    )


def test_keyed_table_matches_dict_across_compactions_and_failed_writes(spark, tmp_path):
    schema = "key bigint, value bigint"
    keyed_table = KeyedTable(Folder(spark, str(tmp_path)), schema, ["key"])
    expected = {}
    assert keyed_table.read().isEmpty()
    for batch_id in range(6):
        keys = range(batch_id, batch_id + 3, 2) if batch_id else range(3000)
        updates_df = spark.range(keys.start, keys.stop, keys.step)
        updates_df = updates_df.selectExpr(
            "nullif(id, 4) AS key", f"id * 7919 + {batch_id} AS value"
        )
        if batch_id == 3:
            with pytest.raises(Exception, match="broken"):
                keyed_table.upsert(updates_df.filter("raise_error('broken') IS NULL"))
        keyed_table.upsert(
            updates_df, outdated=spark.range(batch_id - 2, batch_id - 1).toDF("key")
        )
        expected.pop(batch_id - 2, None)
        expected |= {None if key == 4 else key: key * 7919 + batch_id for key in keys}
        assert collect_rows(keyed_table.read()) == to_multiset(expected.items())
    assert keyed_table.writes() == 6 and len(keyed_table._layers()) <= 3


def test_passthrough_rows_are_repartitioned_only_to_avoid_small_files(
    spark, table, frame
):
    day_expr = "if(id % 100 = 0, '01', '02') AS day"
    passthrough_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "'k' AS key", "int(id) AS n", day_expr
    )
    files_before = list_data_files(Path(table.folder.path))
    table.append(frame(("d", 4, "01")), passthrough_df)
    new_file_partitions = sorted(
        file.parent.name
        for file in list_data_files(Path(table.folder.path)) - files_before
    )
    assert new_file_partitions == ["day=01"] + ["day=02"] * 4
    assert dict(table.read().groupBy("day").count().collect()) == {
        "01": 203,
        "02": 19_801,
    }


def test_interrupted_rewrite_recovers_passthrough_rows(spark, table, frame):
    with stopping(PartitionedTable, "replace_partitions"):
        table.rewrite_partitions(
            frame(("a", 10, "01")), ["01"], table.read().filter("key IS NULL")
        )
    assert [spark.conf.get(key, None) for key in SMALL_SPLITS_CONF] == [None, None]
    spark.range(0).write.mode("overwrite").parquet((table.folder / "day=01").path)
    table.recover()
    assert collect_rows(table.read()) == to_multiset(
        [("a", 10, "01"), (None, 2, "01"), ("c", 3, "02")]
    )
