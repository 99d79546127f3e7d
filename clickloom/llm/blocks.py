"""Corpus-wide counts and lookups over blocks of texts, without exploding to a row per word.

Each block emits its distinct keys (words, n-grams or shingles, encoded as longs) as one array per
shard of the key space. Shards return result arrays in the same order, which are joined back to
their blocks. A hot key therefore costs one element per block, and no key table is ever broadcast.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from clickloom.llm.arrays import iter_chunks, to_list_array, flatten_list_array
from clickloom.sources.folders import Folder

BLOCK_BYTES = 8 << 20

# Take keys modulo a prime first, so that patterns in their low bits don't cause shard skew.
SHARD_HASH_PRIME = 1_000_000_007

KeyCounter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
KeyLookup = Callable[[np.ndarray], np.ndarray]


class BlockTable(NamedTuple):
    """A materialized table with one row per block of texts, and the number of key shards."""

    table: DataFrame
    shards: int


def store_blocks(df: DataFrame, scratch_dir: Folder) -> BlockTable:
    """Store rows as compressed blocks of bounded `text` size, in input order without a shuffle."""
    serialized_blocks = df.mapInArrow(_serialize_blocks, "payload binary")
    table = scratch_dir.keep(
        serialized_blocks.withColumn("block", monotonically_increasing_id())
    )
    return BlockTable(table, max(table.count(), 1))


def partition_keys(blocks: BlockTable, count_keys: KeyCounter) -> DataFrame:
    """Return the distinct `keys` and `counts` from `count_keys` for each `block` and `shard`."""
    num_shards = blocks.shards

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"], batch["payload"]):
                keys, counts = count_keys(_deserialize_block(payload))
                order = _argsort_by_shard(keys, num_shards)
                shard_ids, lengths = np.unique(
                    _get_shard_ids(keys, num_shards), return_counts=True
                )
                arrays = to_list_array(keys[order], lengths), to_list_array(
                    counts[order].astype(np.int32), lengths
                )
                columns = [pa.repeat(block_id, len(shard_ids)), shard_ids, *arrays]
                yield pa.record_batch(columns, ["block", "shard", "keys", "counts"])

    schema = "block bigint, shard bigint, keys array<bigint>, counts array<int>"
    return blocks.table.mapInArrow(partition_batches, schema)


def sum_key_counts(partitioned_keys: DataFrame) -> DataFrame:
    """Return one row per `key` with its `total` count across all blocks."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        keys, _, totals = _sum_shard_counts(shard)
        return pa.table({"key": keys, "total": totals})

    return partitioned_keys.groupBy("shard").applyInArrow(
        aggregate_shard, "key bigint, total bigint"
    )


def lookup_key_totals(partitioned_keys: DataFrame) -> DataFrame:
    """Look up each partitioned key's total count across all blocks."""

    def lookup_shard_totals(shard: pa.Table) -> pa.Table:
        _, inverse_indices, totals = _sum_shard_counts(shard)
        return _build_lookup_results(shard, totals[inverse_indices])

    schema = "block bigint, shard bigint, answers array<bigint>"
    return partitioned_keys.groupBy("shard").applyInArrow(lookup_shard_totals, schema)


def lookup_key_values(
    blocks: BlockTable, partitioned_keys: DataFrame, lookup_table: DataFrame
) -> DataFrame:
    """Look up each key's `value` in `lookup_table`, which must contain every `key` exactly once."""

    def lookup_shard_values(shard: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        indices = pc.index_in(pc.list_flatten(shard["keys"]), lookup_rows["key"])
        return _build_lookup_results(
            shard, lookup_rows["value"].take(indices).to_numpy()
        )

    sharded_lookup = lookup_table.withColumn(
        "shard", pmod("key", lit(SHARD_HASH_PRIME)) % blocks.shards
    )
    cogrouped = (
        partitioned_keys.drop("counts")
        .groupBy("shard")
        .cogroup(sharded_lookup.groupBy("shard"))
    )
    return cogrouped.applyInArrow(
        lookup_shard_values, "block bigint, shard bigint, answers array<double>"
    )


def map_blocks_with_lookup(
    blocks: BlockTable,
    answers: DataFrame,
    map_fn: Callable[[pa.RecordBatch, KeyLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each block, with a function mapping its emitted keys to lookup results."""
    num_shards = blocks.shards

    def process_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        shard_ordered_values, _ = flatten_list_array(
            lookup_results.sort_by("shard")["answers"]
        )

        def lookup_keys(keys: np.ndarray) -> np.ndarray:
            values = np.empty_like(shard_ordered_values)
            values[_argsort_by_shard(keys, num_shards)] = shard_ordered_values
            return values

        return map_fn(_deserialize_block(block["payload"][0]), lookup_keys)

    return (
        blocks.table.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk in iter_chunks(batches, BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch({"payload": [sink.getvalue().to_pybytes()]})


def _deserialize_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()


def _get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return keys % SHARD_HASH_PRIME % num_shards


def _argsort_by_shard(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return np.argsort(
        _get_shard_ids(keys, num_shards).astype(np.min_scalar_type(num_shards)),
        kind="stable",
    )


def _sum_shard_counts(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, inverse_indices = np.unique(
        flatten_list_array(shard["keys"])[0], return_inverse=True
    )
    return (
        keys,
        inverse_indices,
        np.bincount(inverse_indices, flatten_list_array(shard["counts"])[0]).astype(
            np.int64
        ),
    )


def _build_lookup_results(shard: pa.Table, values: np.ndarray) -> pa.Table:
    answers = to_list_array(values, pc.list_value_length(shard["keys"]).to_numpy())
    return pa.table(
        {"block": shard["block"], "shard": shard["shard"], "answers": answers}
    )
