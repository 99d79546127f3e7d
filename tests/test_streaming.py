"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
import time
from functools import partial

import pyarrow.parquet as pq
import pytest

from clickloom.functions.times import HOUR, MINUTE
from clickloom.sources.folders import Folder
from clickloom.sources.tables import KeyedTable
from clickloom.streaming.checkout import (
    live_error_recovery,
    live_error_windows,
    stream_cart_to_purchase,
    stream_error_recovery,
)
from clickloom.streaming.event_store import stream_event_store
from clickloom.streaming.live_table import ROCKSDB_STATE_CONF, read_event_stream
from clickloom.streaming.visits import stream_session_outcomes
from tests.compare import assert_matches_reference_sql, to_multiset, collect_rows
from tests.failures import stopping, writing_at_most
from tests.plans import measure_shuffle_bytes
from tests.rows import (
    CATEGORY_RULES,
    NOON,
    arrow_table,
    make_incompressible_events,
    event,
    write_inputs,
)

# Offset from `NOON` (a Saturday) to the start of the next UTC week.
WEEK_BOUNDARY_OFFSET = 36 * HOUR


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes events to a new source file and returns the input directory.

    The function's `rows` attribute lists all events written so far.
    """
    events_dir = tmp_path / "in" / "web_events.parquet"
    events_dir.mkdir(parents=True)
    rules = arrow_table("category_rules", CATEGORY_RULES)
    pq.write_table(rules, events_dir.parent / "category_rules.parquet")

    def write_batch(rows):
        write_batch.rows += rows
        file_index = len(list(events_dir.iterdir()))
        pq.write_table(
            arrow_table("web_events", rows), events_dir / f"part-{file_index}.parquet"
        )
        return str(events_dir.parent)

    write_batch.rows = []
    return write_batch


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize(
    "job", [stream_error_recovery, stream_cart_to_purchase, stream_session_outcomes]
)
def test_small_batch_writes_only_changed_rows(spark, job, arrive, output, tmp_path):
    cart_events = [
        event("add_to_cart", user=str(n), at=n, error_id="checkout")
        for n in range(5000)
    ]
    job(spark, arrive(cart_events), output)
    input_dir = arrive(
        [event("purchase", user=str(n), at=MINUTE, order="T") for n in range(60)]
    )
    with writing_at_most(3 * 60, tmp_path / "out"):
        result_df = job(spark, input_dir, output)
    assert_matches_reference_sql(
        result_df, job.__name__, write_inputs(tmp_path / "all", web_events=arrive.rows)
    )


def test_event_store_shuffles_only_potential_duplicates(spark, arrive, output):
    events = make_incompressible_events(count=8000, size=1000)
    same_key_events = [event(user=None), event(user=None), event(user=None, items=[])]
    for batch in (events[:4000], events[3990:]):
        input_dir = arrive(batch + same_key_events)
        shuffle_bytes = measure_shuffle_bytes(
            spark, partial(stream_event_store, spark, input_dir, output)
        )
        assert 0 < shuffle_bytes < 4000 * 1000 / 4
    event_counts_df = stream_event_store(spark, input_dir, output).select(
        "event_name", "events"
    )
    assert dict(event_counts_df.collect()) == {"scroll": 8000, "page_view": 2}


def test_late_event_merges_sessions_across_weeks_despite_restart(spark, arrive, output):
    start_offset = WEEK_BOUNDARY_OFFSET - 30 * MINUTE
    end_offset = WEEK_BOUNDARY_OFFSET + 30 * MINUTE
    input_dir = arrive(
        [
            event("purchase", at=start_offset, order="T"),
            event("purchase", at=end_offset, order="T"),
        ]
    )
    assert stream_session_outcomes(spark, input_dir, output).count() == 2

    arrive([event("add_to_cart", at=WEEK_BOUNDARY_OFFSET)])
    with stopping(KeyedTable, "upsert", after=True):
        stream_session_outcomes(spark, input_dir, output)
    assert collect_rows(
        stream_session_outcomes(spark, input_dir, output)
    ) == to_multiset([("u", NOON + start_offset, NOON + end_offset, 3, True, False, 1)])


def test_late_purchase_updates_abandoned_cart_from_previous_week(spark, arrive, output):
    cart_offset = WEEK_BOUNDARY_OFFSET - MINUTE
    input_dir = arrive(
        [event("add_to_cart", at=cart_offset), event("add_to_cart", at=cart_offset - 1)]
    )
    assert [
        row.abandoned
        for row in stream_cart_to_purchase(spark, input_dir, output).collect()
    ] == [
        True,
        True,
    ]
    arrive([event("purchase", at=cart_offset + HOUR)])
    assert collect_rows(
        stream_cart_to_purchase(spark, input_dir, output)
    ) == to_multiset(
        [
            ("u", 1, NOON + cart_offset, NOON + cart_offset + HOUR, False),
            ("u", 1, NOON + cart_offset - 1, None, True),
        ]
    )


def test_live_table_supports_processing_time_trigger_and_restores_spark_conf(
    spark, arrive, output
):
    input_dir = arrive([event("purchase", at=2), event(at=1, error_id="checkout")])
    live_table = live_error_recovery(
        read_event_stream(spark, input_dir), Folder(spark, output)
    )
    query = live_table.start(processingTime="1 second")
    try:
        query.processAllAvailable()
        assert "rocksdb" in query.lastProgress.json
    finally:
        query.stop()
    assert collect_rows(
        live_table.read().select("recovered", "still_blocked")
    ) == to_multiset([(True, False)])
    assert [spark.conf.get(key, None) for key in ROCKSDB_STATE_CONF] == [None, None]


def test_small_state_uses_fewer_shuffle_partitions(spark, arrive, output, configured):
    input_dir = arrive([event("purchase")])
    with configured({"spark.sql.shuffle.partitions": "500"}):
        live_table = live_error_windows(
            read_event_stream(spark, input_dir), Folder(spark, output)
        )
        query = live_table.start(availableNow=True)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 8


def test_new_file_with_old_modification_time_is_processed(spark, arrive, output):
    input_dir = arrive([event(user="u", error_id="checkout")])
    stream_error_recovery(spark, input_dir, output)
    arrive([event(user="v", error_id="checkout")])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        f"{input_dir}/web_events.parquet/part-1.parquet", (one_year_ago, one_year_ago)
    )
    assert stream_error_recovery(spark, input_dir, output).count() == 2
