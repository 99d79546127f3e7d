"""Exact Jaccard similarity self-join on word n-grams, using a blocked sparse matrix product.

Distinct texts are the rows of an incidence matrix and shingles are its columns, so multiplying it
by its transpose gives all pairwise overlaps. Most of that computation is pruned:

- Shingles found in only one text are dropped. A row with too few shingles left cannot match.
- Prefix and length filtering (Xiao et al. 2008): similar rows share one of their rarest shingles
  and are close in size. A row is replicated only to tiles whose other block has such a candidate.
- Near-duplicates usually share their minimum shingle hash. Rows are grouped into families by this
  blocking key, so each row is compared with few blocks. Large families are split into multiple
  blocks, and no task holds more than two blocks.

Each text is represented by its distinct n-grams of `width` words, with A-Z lowercased and each
n-gram hashed to 64 bits. A text with fewer words is a single shingle. A text that is null or has
no words has no shingles and never matches.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from clickloom.llm.arrays import distinct, to_list_array, parent_indices
from clickloom.llm.blocks import (
    KeyLookup,
    lookup_key_totals,
    map_blocks_with_lookup,
    partition_keys,
    store_blocks,
)
from clickloom.llm.components import empty_components, merge_components, with_component
from clickloom.llm.corpus import (
    doc_id,
    deduplicate_by_keys,
    read_table,
    text_or_empty,
    row_struct,
    workspace,
)
from clickloom.llm.overlaps import FOREST_SCHEMA, LINK_SCHEMA, tile_forest, tile_links
from clickloom.llm.words import hash_shingles, split_words
from clickloom.operators.joins import lookup_join
from clickloom.sources.folders import Folder, materialize

SHINGLE_WIDTH = 5
THRESHOLD = 0.8

# Target number of entries and maximum number of rows per matrix block.
BLOCK_ENTRIES = 1 << 17
BLOCK_ROWS = 256

# Number of times large families are reblocked, to connect their rows in linear time.
REBLOCKING_ROUNDS = 3

MATRIX_ROW_SCHEMA = """
    fingerprint binary, original_id bigint, size bigint, prefix int, shingles array<bigint>
"""


def find_similar_groups(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and
    `original_id` (the minimum id with identical text). Rows with null ids are matched normally, but
    ignored when choosing the minimum. Duplicate rows are preserved and extra columns are ignored.
    """
    fingerprinted = docs.select(doc_id(), _fingerprint())
    clustered = lookup_join(
        fingerprinted,
        _cluster_texts(docs, width, _to_fraction(threshold)),
        ["fingerprint"],
    )

    def use_doc_id_if_empty(col_name: str) -> Column:
        return when(col("size") == 0, col("doc_id")).otherwise(col(col_name))

    return clustered.select(
        "doc_id",
        col("size").alias("n_shingles"),
        use_doc_id_if_empty("component_id").alias("component_id"),
        use_doc_id_if_empty("original_id").alias("original_id"),
    )


def find_similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Return all similar pairs of distinct texts as `left_id`, `right_id` and `jaccard`.

    Each text is identified by its minimum id. A group of n near-duplicates yields up to
    n * (n - 1) / 2 pairs; use `find_similar_groups` to avoid enumerating them.
    """
    exact_threshold = _to_fraction(threshold)
    with workspace(docs.sparkSession) as scratch:
        rows = _build_matrix_rows(docs, width, exact_threshold, scratch).filter(
            "prefix > 0"
        )
        replicated = _replicate_to_candidate_blocks(
            rows, empty_components(docs.sparkSession), exact_threshold, scratch
        )
        pairs = _multiply(replicated, partial(tile_links, exact_threshold), LINK_SCHEMA)
        node_attrs = rows.select("node", struct("original_id", "size"))
        for endpoint, alias in ("source", "a"), ("target", "b"):
            pairs = lookup_join(pairs, node_attrs.toDF(endpoint, alias), [endpoint])
        return materialize(
            pairs.select(
                least("a", "b").original_id.alias("left_id"),
                greatest("a", "b").original_id.alias("right_id"),
                expr("overlap / (a.size + b.size - overlap) AS jaccard"),
            )
        )


def keep_one_per_group(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the minimum id in each group, with all its columns. Null ids sort last.

    Duplicate rows are reduced to one. Texts with no words form a separate group for each id.
    """
    duplicates = (
        _cluster_texts(docs, width, _to_fraction(threshold))
        .filter("NOT leads")
        .select("fingerprint")
    )
    id_key = xxhash64(doc_id()).cast("string").cast("binary")
    dedup_key = (
        when(text_or_empty().rlike(r"\S"), _fingerprint())
        .otherwise(id_key)
        .alias("fingerprint")
    )
    deduplicated = deduplicate_by_keys(
        docs.select(row_struct(docs), dedup_key), "fingerprint"
    )
    return deduplicated.join(duplicates, "fingerprint", "left_anti").select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_similar_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator()


def _fingerprint() -> Column:
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16).alias("fingerprint")


def _cluster_texts(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Cluster distinct texts into connected components.

    Returns `fingerprint`, `size`, `original_id`, `component_id` and `leads`, which flags the
    component's representative. Large families are connected first using only diagonal tiles. The
    full product then skips already connected rows, so most pairs in a very large group need no tile.
    """
    build_forest = partial(tile_forest, threshold)
    with workspace(docs.sparkSession) as scratch:
        texts = _build_matrix_rows(docs, width, threshold, scratch)
        rows, components = texts.filter("prefix > 0"), empty_components(
            docs.sparkSession
        )
        components = merge_components(
            components,
            scratch.keep(
                _multiply(_reblock_large_families(rows), build_forest, FOREST_SCHEMA)
            ),
        )
        replicated = _replicate_to_candidate_blocks(
            rows, components, threshold, scratch
        )
        components = merge_components(
            components, scratch.keep(_multiply(replicated, build_forest, FOREST_SCHEMA))
        )

        members = with_component(texts.drop("shingles"), components)
        sort_key = struct(isnull("original_id"), "original_id", "fingerprint")
        representatives = members.groupBy("component").agg(
            F.min(sort_key).alias("leader")
        )
        return materialize(
            lookup_join(members, representatives, ["component"]).selectExpr(
                "fingerprint",
                "size",
                "original_id",
                "leader.original_id AS component_id",
                "leader.fingerprint = fingerprint AS leads",
            )
        )


def _build_matrix_rows(
    docs: DataFrame, width: int, threshold: Fraction, scratch: Folder
) -> DataFrame:
    """Build one `node` per distinct text, with its `size` and its shared `shingles`, rarest first.

    Any match must contain one of the first `prefix` shingles. The list is empty for texts that
    cannot have a match.
    """
    texts = (
        docs.select(doc_id(), text_or_empty())
        .groupBy("text")
        .agg(F.min("doc_id").alias("original_id"))
        .withColumn("fingerprint", _fingerprint())
    )
    with workspace(docs.sparkSession) as block_scratch:
        blocks = store_blocks(texts, block_scratch)
        rows = map_blocks_with_lookup(
            blocks,
            lookup_key_totals(
                partition_keys(blocks, partial(_count_document_frequencies, width))
            ),
            partial(_prune_rows, width, threshold),
            MATRIX_ROW_SCHEMA,
        )
        return scratch.keep(rows.withColumn("node", monotonically_increasing_id()))


def _build_incidence_matrix(
    width: int, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted shingle hashes and each entry's row and column, in row-major order."""
    words = split_words(block["text"])
    hashes, counts = hash_shingles(words.hashes()[words.codes], words.counts, width)
    keys, columns = np.unique(hashes.view(np.int64), return_inverse=True)
    return keys, *np.divmod(
        distinct(parent_indices(counts) * len(keys) + columns), len(keys)
    )


def _count_document_frequencies(
    width: int, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    keys, _, columns = _build_incidence_matrix(width, block)
    return keys, np.bincount(columns)


def _prune_rows(
    width: int, threshold: Fraction, block: pa.RecordBatch, answers_to: KeyLookup
) -> pa.Table:
    keys, rows, columns = _build_incidence_matrix(width, block)
    doc_freqs = answers_to(keys)[columns]
    sizes = np.bincount(rows, minlength=block.num_rows)
    shared_counts = np.bincount(rows[doc_freqs > 1], minlength=block.num_rows)
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)

    retained_indices = np.flatnonzero((doc_freqs > 1) & (prefix_lengths[rows] > 0))
    retained_indices = retained_indices[
        np.lexsort((doc_freqs[retained_indices], rows[retained_indices]))
    ]
    return pa.table(
        {
            "fingerprint": block["fingerprint"],
            "original_id": block["original_id"],
            "size": sizes,
            "prefix": prefix_lengths.astype(np.int32),
            "shingles": to_list_array(
                keys[columns[retained_indices]], shared_counts * (prefix_lengths > 0)
            ),
        }
    )


def _assign_blocks(rows: DataFrame, blocking_key: Column) -> DataFrame:
    """Add each row's blocking key (`family`), that family's block count (`parts`) and its `block`."""
    keyed_rows = rows.withColumn("family", blocking_key)
    padded_entries = F.sum(
        greatest(F.size("shingles"), lit(BLOCK_ENTRIES // BLOCK_ROWS))
    )
    block_counts = keyed_rows.groupBy("family").agg(
        ceil(padded_entries / BLOCK_ENTRIES).alias("parts")
    )
    salt = pmod(xxhash64("family", "node"), "parts")
    return lookup_join(keyed_rows, block_counts, ["family"]).withColumn(
        "block", xxhash64("family", salt)
    )


def _reblock_large_families(rows: DataFrame) -> DataFrame:
    """Reblock large families once per seed, setting `other` to `block` to get only diagonal tiles."""
    large_family_rows = _assign_blocks(rows, array_min("shingles")).filter("parts > 1")
    seeds = explode(lit(list(range(REBLOCKING_ROUNDS)))).alias("seed")
    blocking_key = array_min(
        transform("shingles", lambda shingle: xxhash64("seed", shingle))
    )
    reblocked = _assign_blocks(
        large_family_rows.select("node", "size", "shingles", seeds), blocking_key
    )
    return reblocked.withColumn("other", col("block"))


def _replicate_to_candidate_blocks(
    rows: DataFrame, components: DataFrame, threshold: Fraction, scratch: Folder
) -> DataFrame:
    """Replicate each row for every `other` block that may contain a match outside its component."""
    # Give each large component its own family, so its blocks need not be compared with each other.
    large_components = (
        components.groupBy("component").count().filter(col("count") > BLOCK_ROWS // 4)
    )
    members = with_component(
        rows, lookup_join(components, large_components, ["component"])
    )
    blocking_key = when(isnull("count"), array_min("shingles")).otherwise(
        col("component")
    )
    blocked_rows = scratch.keep(_assign_blocks(members, blocking_key))

    prefix = posexplode(F.slice("shingles", 1, col("prefix"))).alias("place", "shingle")
    prefix_entries = blocked_rows.withColumn("shared", F.size("shingles")).select(
        "*", prefix
    )
    inverted_index = prefix_entries.groupBy("shingle", "family", "parts").agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only"
        ),
    )

    # Positional filter: shingles before the first one two rows share add nothing to their overlap.
    size = col("size")
    max_overlap = (col("shared") - col("place")).cast("bigint")
    min_union = size + greatest(col("smallest") - max_overlap, lit(0))
    is_candidate = (
        ~col("only").eqNullSafe(col("component"))
        & (col("largest") * threshold.denominator >= size * threshold.numerator)
        & (max_overlap * threshold.denominator >= min_union * threshold.numerator)
    )
    candidate_blocks = (
        prefix_entries.drop("family", "parts")
        .join(inverted_index, "shingle")
        .filter(is_candidate)
        .select("node", "family", "parts")
        .distinct()
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .select("node", xxhash64("family", "part").alias("other"))
    )
    return blocked_rows.join(candidate_blocks, "node")


def _multiply(
    visits: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    low = least("block", "other").alias("low")
    high = greatest("block", "other").alias("high")
    tiles = visits.select("node", "size", "shingles", "block", low, high).groupBy(
        "low", "high"
    )
    return tiles.applyInArrow(lambda tile: work(tile), schema)
