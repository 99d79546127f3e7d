"""A BM25 inverted index with batched query search using block-max WAND (Ding and Suel 2011).

Each entry's weights are normalised to sum to 1, so a score is the fraction of the entry's total
BM25 weight matched by the query, and one threshold works for entries of any length. Posting lists
share block boundaries, so a range of entries can be pruned by summing block maxima.
"""

from typing import NamedTuple

import numpy as np

from clickloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    iter_weighted_slices,
)

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 16

CURSORS_AT_ONCE = 1 << 20

# Bounds and scores are summed in different orders, so allow for rounding to avoid dropping a match.
SCORE_TOLERANCE = 1e-7


class InvertedIndex(NamedTuple):
    """Postings sorted by term and entry, with the maximum weight per block and per term."""

    terms: np.ndarray
    entry_count: int
    postings: np.ndarray
    repeats: np.ndarray
    weights: np.ndarray
    block_offsets: np.ndarray
    block_ranges: np.ndarray
    block_maxima: np.ndarray
    term_offsets: np.ndarray
    term_maxima: np.ndarray


class CollectionStats(NamedTuple):
    """Collection-wide statistics. `holders` is the document frequency of each term in a partition."""

    entry_count: int
    mean_length: float
    holders: np.ndarray


def build_index(
    hashes: np.ndarray, lengths: np.ndarray, stats: CollectionStats | None = None
) -> InvertedIndex:
    """Build an index from the entries' concatenated term `hashes` and their positive `lengths`.

    A term id is an index into `terms`, and a posting is encoded as `term * entry_count + entry`.
    When indexing one partition of a collection, pass `stats` to get collection-wide weights.
    """
    count = len(lengths)
    terms, codes = np.unique(hashes, return_inverse=True)
    postings, term_freqs = np.unique(
        codes * count + parent_indices(lengths), return_counts=True
    )
    term_ids, entry_ids = np.divmod(postings, count)
    stats = stats or CollectionStats(count, lengths.mean(), np.bincount(term_ids))
    doc_freqs = stats.holders[term_ids]
    idf = np.log1p((stats.entry_count - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = K1 * (1 - B + B * lengths[entry_ids] / stats.mean_length)
    weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
    return _build_block_max_index(
        terms,
        count,
        postings,
        term_freqs,
        weights / np.bincount(entry_ids, weights)[entry_ids],
    )


def compute_score_lower_bounds(
    index: InvertedIndex, min_matches: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each entry's score given `min_matches` matched term occurrences."""
    entry_ids = np.repeat(index.postings % index.entry_count, index.repeats)
    occurrence_weights = np.repeat(index.weights / index.repeats, index.repeats)
    lengths = np.bincount(entry_ids)
    prefix_indices = concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.minimum(min_matches, lengths)
    )
    lowest_indices = np.lexsort((occurrence_weights, entry_ids))[prefix_indices]
    return np.bincount(
        entry_ids[lowest_indices], occurrence_weights[lowest_indices]
    ) * (1 - SCORE_TOLERANCE)


def rescale_index(index: InvertedIndex, scales: np.ndarray) -> InvertedIndex:
    """Divide each entry's weights by its scale, which effectively gives per-entry thresholds."""
    weights = index.weights / scales[index.postings % index.entry_count]
    return _build_block_max_index(
        index.terms, index.entry_count, index.postings, index.repeats, weights
    )


def _build_block_max_index(
    terms: np.ndarray,
    count: int,
    postings: np.ndarray,
    repeats: np.ndarray,
    weights: np.ndarray,
) -> InvertedIndex:
    term_ids, entry_ids = np.divmod(postings, count)
    block_starts = np.flatnonzero(run_start_mask(term_ids, entry_ids // BLOCK_ENTRIES))
    term_maxima = np.zeros(len(terms))
    np.maximum.at(term_maxima, term_ids, weights)
    return InvertedIndex(
        terms=terms,
        entry_count=count,
        postings=postings,
        repeats=repeats,
        weights=weights,
        block_offsets=np.append(block_starts, len(weights)),
        block_ranges=entry_ids[block_starts] // BLOCK_ENTRIES,
        block_maxima=np.maximum.reduceat(weights, block_starts),
        term_offsets=lengths_to_offsets(
            np.bincount(term_ids[block_starts], minlength=len(terms))
        ),
        term_maxima=term_maxima,
    )


def search(
    index: InvertedIndex, query_ids: np.ndarray, terms: np.ndarray, threshold: float
) -> list[tuple[int, int, float]]:
    """Return `(query, entry, score)` for every match scoring at least `threshold`.

    `query_ids` and `terms` are parallel arrays of each query's distinct terms, sorted by query id.
    """
    is_candidate = (
        np.bincount(query_ids, index.term_maxima[terms])[query_ids]
        >= threshold - SCORE_TOLERANCE
    )
    candidate_ids, term_counts = np.unique(query_ids[is_candidate], return_counts=True)
    terms = terms[is_candidate]
    query_offsets = lengths_to_offsets(term_counts)
    block_counts = np.diff(index.term_offsets)[terms]
    cursor_counts = np.diff(lengths_to_offsets(block_counts)[query_offsets])
    range_count = index.entry_count // BLOCK_ENTRIES + 1

    matches = []
    for batch in iter_weighted_slices(cursor_counts + range_count, CURSORS_AT_ONCE):
        term_slice = slice(query_offsets[batch.start], query_offsets[batch.stop])
        blocks = concat_ranges(
            index.term_offsets[terms[term_slice]], block_counts[term_slice]
        )
        lanes = (
            parent_indices(cursor_counts[batch]) * range_count
            + index.block_ranges[blocks]
        )
        active = (
            np.bincount(lanes, index.block_maxima[blocks])[lanes]
            >= threshold - SCORE_TOLERANCE
        )
        for lane, entry_id, score in _wand(
            index, lanes[active], blocks[active], threshold
        ):
            matches.append(
                (int(candidate_ids[batch.start + lane // range_count]), entry_id, score)
            )
    return matches


def _wand(
    index: InvertedIndex, lanes: np.ndarray, blocks: np.ndarray, threshold: float
) -> list[tuple[int, int, float]]:
    """Run WAND vectorised across lanes. A lane is one query's cursors in one range of entries."""
    matches, cursors = [], index.block_offsets[blocks]
    while len(lanes):
        entry_ids = index.postings[cursors] % index.entry_count
        order = np.argsort(lanes * BLOCK_ENTRIES + entry_ids % BLOCK_ENTRIES)
        lanes, blocks, cursors, entry_ids = (
            x[order] for x in (lanes, blocks, cursors, entry_ids)
        )
        is_lane_start = run_start_mask(lanes)
        lane_starts = np.flatnonzero(is_lane_start)
        lane_indices = np.cumsum(is_lane_start) - 1

        # The pivot is the first entry where the cumulative upper bound reaches the threshold.
        prefix_sums = np.concatenate([[0], np.cumsum(index.block_maxima[blocks])])
        meets_threshold = (
            prefix_sums[1:] - prefix_sums[lane_starts][lane_indices]
            >= threshold - SCORE_TOLERANCE
        )
        pivots = np.minimum.reduceat(
            np.where(meets_threshold, entry_ids, index.entry_count), lane_starts
        )

        aligned = entry_ids[lane_starts] == pivots
        scores = np.bincount(
            lane_indices, index.weights[cursors] * (entry_ids == pivots[lane_indices])
        )
        hits = aligned & (scores >= threshold)
        matches += zip(
            lanes[lane_starts[hits]].tolist(),
            pivots[hits].tolist(),
            scores[hits].tolist(),
        )

        # Advance cursors to the pivot, or past it once it is scored. Drop lanes with no pivot.
        has_pivot = pivots[lane_indices] < index.entry_count
        skips = np.maximum((pivots + aligned)[lane_indices] - entry_ids, 0)[has_pivot]
        lanes, blocks = lanes[has_pivot], blocks[has_pivot]
        cursors = np.searchsorted(
            index.postings, index.postings[cursors[has_pivot]] + skips
        )
        in_block = cursors < index.block_offsets[blocks + 1]
        lanes, blocks, cursors = lanes[in_block], blocks[in_block], cursors[in_block]
    return matches
