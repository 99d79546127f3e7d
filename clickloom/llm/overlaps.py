"""Compute overlaps and similar pairs for one tile of an incidence matrix times its transpose."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    flatten_list_array,
)

# Dense multiplication is cheaper for columns that contribute to more than this fraction of a tile.
DENSE_SHARE = 1 / 256

LINK_SCHEMA = "source bigint, target bigint, overlap bigint"
FOREST_SCHEMA = "source bigint, target bigint"


def tile_links(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return the pairs of rows, one from each of the tile's blocks, that meet the Jaccard threshold.

    Rows must have `node`, `size`, `shingles` and `block`. A diagonal tile, where `low` equals
    `high`, is treated as a self-join of that block.
    """
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    overlaps = count_overlaps(left["shingles"], right["shingles"])
    size_sums = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    is_similar = (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )
    i, j = np.nonzero(
        np.triu(is_similar, 1) if tile["low"][0] == tile["high"][0] else is_similar
    )
    return pa.table(
        {
            "source": left["node"].take(i),
            "target": right["node"].take(j),
            "overlap": overlaps[i, j],
        }
    )


def tile_forest(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Reduce the tile's edges to a forest with the same components and at most one edge per row."""
    edges = tile_links(threshold, tile)
    endpoints = np.stack([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes != nodes[roots]
    return pa.table({"source": nodes[has_parent], "target": nodes[roots[has_parent]]})


def count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each set in `left` and each set in `right`."""
    (left_keys, left_lengths), (right_keys, right_lengths) = flatten_list_array(
        left
    ), flatten_list_array(right)
    n_left = len(left_lengths)
    n_right = len(right_lengths)
    keys, columns = np.unique(
        np.concatenate([left_keys, right_keys]), return_inverse=True
    )
    left_columns, right_columns = np.split(columns, [len(left_keys)])
    left_rows = parent_indices(left_lengths)
    right_rows = parent_indices(right_lengths)
    right_counts = np.bincount(right_columns, minlength=len(keys))
    pair_counts = np.bincount(left_columns, minlength=len(keys)) * right_counts
    is_dense = pair_counts > DENSE_SHARE * n_left * n_right

    # In a sparse column, each left entry increments its overlap with every right row in that column.
    match_counts = np.where(is_dense, 0, right_counts)[left_columns]
    right_rows_by_column = right_rows[np.argsort(right_columns)]
    matched_rows = right_rows_by_column[
        concat_ranges(lengths_to_offsets(right_counts)[left_columns], match_counts)
    ]
    sparse_overlaps = np.bincount(
        np.repeat(left_rows, match_counts) * n_right + matched_rows,
        minlength=n_left * n_right,
    )

    def to_dense(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
        matrix = np.zeros((n_rows, is_dense.sum()))
        mask = is_dense[columns]
        matrix[rows[mask], lengths_to_offsets(is_dense)[columns[mask]]] = 1
        return matrix

    dense_overlaps = (
        to_dense(left_rows, left_columns, n_left)
        @ to_dense(right_rows, right_columns, n_right).T
    )
    return sparse_overlaps.reshape(n_left, n_right) + dense_overlaps.astype(np.int64)
