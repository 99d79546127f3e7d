"""Pack document chunks (pieces) into training sequences with bulk-synchronous best-fit bin packing.

Each iteration orders the unplaced pieces and the gaps (free space in open sequences) by descending
size and pairs them by bracket matching: a gap opens a bracket and a piece closes one. This gives
each piece the smallest gap that fits it and is not taken by a longer piece. An entry's bracket
depth is the offset of its size group plus its rank in that group, so ranks resolve all conflicts
and a shuffle by depth co-locates each pair. Gaps then shrink by the space used, and the next
iteration begins.
"""

import os
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from clickloom.llm.arrays import to_list_array
from clickloom.llm.corpus import read_table, row_struct, workspace
from clickloom.llm.tokens import tokenize_into_chunks
from clickloom.sources.folders import materialize

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Number of salt buckets (lanes) used to rank same-size entries, so a common size doesn't cause skew.
LANES = 32

# Pieces up to FILLER_SHARE of the capacity can fill the space left by loose matches. If none
# remain, a gap only accepts a piece at least TIGHT_FIT_SHARE as long as the longest that could fit;
# otherwise it is deferred to the next iteration.
FILLER_SHARE = 1 / 16
TIGHT_FIT_SHARE = 0.8

GAP, PIECE = 0, 1


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`. Ties are broken by a
    hash of the first two, and duplicate rows are placed separately. A new sequence is opened only
    when the remaining pieces cannot all fit without it. Each iteration is materialized to shared
    storage.
    """
    spark = pieces.sparkSession
    with workspace(spark) as scratch:
        indexed = scratch.keep(
            pieces.select(row_struct(pieces), monotonically_increasing_id().alias("id"))
        )
        entries = indexed.select(
            lit(PIECE).alias("kind"),
            col("row.length").cast("int").alias("size"),
            xxhash64("row.doc_id", "row.piece").alias("tie"),
            "id",
        )
        placements, num_sequences = [
            spark.range(0).selectExpr("id", "id AS sequence_id", "id AS offset")
        ], 0
        while (counts := _build_size_histogram(entries, capacity))[:, PIECE].any():
            first_new_id, num_sequences = (
                num_sequences,
                num_sequences + _min_sequences_needed(counts.sum(axis=2)),
            )
            counts[capacity, GAP] += _count_sequences_per_lane(
                num_sequences
            ) - _count_sequences_per_lane(first_new_id)
            new_gaps = spark.range(first_new_id, num_sequences).select(
                lit(GAP), lit(capacity), "id", "id"
            )
            updated = scratch.keep(
                _match_pieces_to_gaps(entries.union(new_gaps), counts)
            )
            placements.append(updated.select("id", "sequence_id", "offset").dropna())
            entries = updated.filter("sequence_id IS NULL AND size > 0").select(
                *entries.columns
            )

        output_row = col("row").withField("sequence_id", col("sequence_id"))
        output_row = output_row.withField("offset", col("offset")).alias("row")
        joined = indexed.join(reduce(DataFrame.union, placements), "id")
        return materialize(joined.select(output_row).select("row.*"))


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate the token `ids` of each sequence's pieces in offset order."""
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return placed_pieces.groupBy("sequence_id").agg(ids.alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's placement and checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable. Nulls, empty texts and
    duplicate rows are handled as in `tokenize_into_chunks`.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_chunks(docs, tokenizer_file, CAPACITY, END_ID)
    return place_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CAPACITY
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into training sequences and return a manifest of every piece."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def _lane() -> Column:
    return pmod("tie", lit(LANES)).cast("int")


def _count_sequences_per_lane(num_sequences: int) -> np.ndarray:
    return (num_sequences - np.arange(LANES) + LANES - 1) // LANES


def _build_size_histogram(entries: DataFrame, capacity: int) -> np.ndarray:
    """Count entries by size, kind and lane. The result's shape depends only on `capacity`."""
    counts_table = entries.groupBy("size", "kind", _lane()).count().toArrow()
    sizes, kinds, lanes, group_counts = (
        column.to_numpy() for column in counts_table.columns
    )
    if not ((sizes >= 1) & (sizes <= capacity)).all():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    counts = np.zeros((capacity + 1, 2, LANES), np.int64)
    counts[sizes, kinds, lanes] = group_counts
    return counts


def _min_sequences_needed(counts: np.ndarray) -> int:
    """Return a lower bound on new sequences, from piece volume and count at each size threshold."""
    capacity = len(counts) - 1
    sizes = np.arange(len(counts))
    lower_bound = 0
    for size in np.flatnonzero(counts[:, PIECE]):
        piece_counts = counts[size:, PIECE]
        gap_counts = counts[size:, GAP]
        excess_tokens = (piece_counts - gap_counts) @ sizes[size:]
        excess_pieces = piece_counts.sum() - gap_counts @ (sizes[size:] // size)
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // size)),
        )
    return int(lower_bound)


def _match_pieces_to_gaps(entries: DataFrame, counts: np.ndarray) -> DataFrame:
    """Run one matching iteration, placing matched pieces and updating each gap's remaining size."""
    capacity = len(counts) - 1
    is_gap = col("kind") == GAP
    pending_sizes = np.flatnonzero(counts[:, PIECE].any(axis=1))

    # Gaps and pieces alternate within a depth, so each partition has at most two entries per size.
    depth_window = Window.partitionBy("depth").orderBy(desc("size"), "kind")
    candidate_gap = when(is_gap, struct("id", "size"))
    min_fill_ratio = (
        TIGHT_FIT_SHARE if pending_sizes[0] > FILLER_SHARE * capacity else 0
    )
    is_tight_fit = col("size") >= min_fill_ratio * least(
        "gap.size", lit(int(pending_sizes[-1]))
    )
    matched = (
        _with_bracket_depths(entries, counts, pending_sizes)
        .withColumn(
            "gap", coalesce(candidate_gap, lag(candidate_gap).over(depth_window))
        )
        .withColumn("gap", when(is_tight_fit, col("gap")))
        .filter("depth = deepest")
    )

    sequence_window = Window.partitionBy(coalesce("gap.id", -1 - col("id")))
    fill_window = sequence_window.orderBy(desc("kind"), desc("depth"))
    used = F.sum("size").over(
        fill_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    return matched.withColumn("used", used).select(
        "kind",
        (col("size") - when(is_gap, col("used")).otherwise(0))
        .cast("int")
        .alias("size"),
        "tie",
        "id",
        when(~is_gap, col("gap.id")).alias("sequence_id"),
        (capacity - col("gap.size") + col("used")).alias("offset"),
    )


def _with_bracket_depths(
    entries: DataFrame, counts: np.ndarray, pending_sizes: np.ndarray
) -> DataFrame:
    """Explode entries to one row per bracket, with its `depth` and the entry's maximum, `deepest`.

    A gap opens one bracket for each time the longest piece fits in it, so it can take several short
    pieces per iteration. Gaps too small for any piece and brackets no piece reaches are dropped.
    """
    steps = np.full(counts.shape[:2], -1)
    steps[:, GAP] = np.maximum(np.arange(len(counts)) // pending_sizes[-1], 1)
    depth_deltas = counts * steps[:, :, None]
    end_depths = np.cumsum(depth_deltas[::-1]).reshape(counts.shape)[::-1]
    min_depth = int(end_depths[pending_sizes, PIECE].min()) + 1

    sizes, kinds = np.nonzero(counts.any(axis=2))
    offsets = to_list_array(
        (end_depths - depth_deltas)[sizes, kinds].ravel(), np.full(len(sizes), LANES)
    )
    lookup_columns = {
        "size": sizes,
        "kind": kinds,
        "step": steps[sizes, kinds],
        "offsets": offsets,
    }
    offset_lookup = entries.sparkSession.createDataFrame(pa.table(lookup_columns))

    rank = row_number().over(
        Window.partitionBy("size", "kind", _lane()).orderBy("tie", "id")
    )
    depth_after = col("offsets")[_lane()] + col("rank") * col("step")
    start_depth = greatest(
        col("deepest") - F.abs("step") + 1, least("deepest", lit(min_depth))
    )
    return (
        entries.filter(col("size") >= int(pending_sizes[0]))
        .withColumn("rank", rank)
        .join(broadcast(offset_lookup), ["size", "kind"])
        .withColumn(
            "deepest", when(col("kind") == GAP, depth_after).otherwise(depth_after + 1)
        )
        .select(
            *entries.columns,
            "deepest",
            explode(sequence(start_depth, "deepest")).alias("depth"),
        )
    )
