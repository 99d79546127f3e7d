import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from clickloom.llm import sharding
from clickloom.llm.sharding import assign_shards, document_shards, write_shards
from tests.llm.texts import documents, make_edge_case_documents, write_corpus


def count_rows_per_shard(rows):
    """Assert that each shard's slots are contiguous, then return the row count per shard."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def test_assigns_all_rows_to_balanced_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "BAND_ROWS", 50)
    hot_key_rows = [(7, "copy")] * 300 + [(None, f"no id {i}") for i in range(300)]
    rows = [
        *((i, f"text {i}") for i in range(405)),
        *hot_key_rows,
        *make_edge_case_documents(),
    ]
    assignments = document_shards(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    expected = Counter(
        (doc_id, len(data) + 16, zlib.crc32(data), "rows") for doc_id, data in encoded
    )
    assert Counter(row[:4] for row in assignments) == expected
    loads = count_rows_per_shard(assignments)
    assert (
        set(loads) == set(range(40)) and max(loads.values()) - min(loads.values()) == 1
    )


def test_hash_ring_probing_skips_only_full_shards(spark):
    keys_df = spark.range(3000).selectExpr("id AS doc_id", "xxhash64(id) AS position")
    assignments = assign_shards(keys_df, 10, slack=0.1, virtual_nodes=4).collect()
    positions, shards = sharding._build_hash_ring(spark, 10, 4)
    loads = count_rows_per_shard(assignments)
    capacity = sharding.compute_shard_capacities(3000, 10, 0.1)[0]
    assert max(loads.values()) == capacity and any(row.hops for row in assignments)
    for row in assignments:
        start_index = bisect_left(positions, row.position)
        *skipped, assigned = (
            shards[(start_index + hop) % 40] for hop in range(row.hops + 1)
        )
        assert assigned == row.shard and all(
            loads[shard] == capacity for shard in skipped
        )


def test_adding_shard_remaps_few_keys_and_repartitioning_remaps_none(spark):
    keys_df = spark.range(40_000).toDF("doc_id")
    baseline, repartitioned, resharded = (
        {
            row.doc_id: (row.shard, row.slot)
            for row in assign_shards(df, num_shards).collect()
        }
        for df, num_shards in [
            (keys_df, 40),
            (keys_df.repartition(5), 40),
            (keys_df, 41),
        ]
    )
    assert baseline == repartitioned
    assert sum(baseline[key][0] != resharded[key][0] for key in baseline) < 0.08 * len(
        baseline
    )


def test_writes_complete_shards_with_contiguous_slots(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_documents())
    write_shards(assign_shards(docs_df, 3), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in stored) == Counter(
        make_edge_case_documents()
    )
    assert count_rows_per_shard(stored) == {0: 4, 1: 4, 2: 4} and {
        row.rank for row in stored
    } == {"extra"}


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
