"""Vectorized word splitting and shingle hashing. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

WHITESPACE = " \t\n\v\f\r"

# Odd 64-bit constant derived from the golden ratio, used to combine hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: flattened `codes` into `vocabulary`, with word `counts` per text.

    Expensive operations run once per vocabulary entry, and the results are looked up by code.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def spellings(self) -> list[bytes]:
        """Return the vocabulary entries as UTF-8 bytes."""
        return (
            self.vocabulary.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)


def split_words(texts: pa.Array, lower: bool = True) -> EncodedWords:
    """Split non-null texts into dictionary-encoded words, lowercasing ASCII letters by default."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = word_lists.flatten()
    counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)

    # Drop the empty strings produced by leading or trailing whitespace.
    non_empty = pc.binary_length(words).to_numpy() > 0
    if not non_empty.all():
        words = words.filter(non_empty)
        counts = np.diff(lengths_to_offsets(non_empty)[lengths_to_offsets(counts)])
    encoded = pc.dictionary_encode(words)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every `width`-word shingle and the number of shingles per text.

    `word_hashes` is flattened across all texts. A text with fewer than `width` words yields one
    shingle, and a text with no words yields none.
    """
    padded = np.zeros(len(word_hashes) + width * (len(word_counts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + width * parent_indices(word_counts)] = (
        word_hashes
    )
    shingle_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingle_hashes ^= shingle_hashes >> np.uint64(32)
        shingle_hashes *= HASH_MULTIPLIER
        shingle_hashes += padded[offset : offset + len(shingle_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return (
        shingle_hashes[
            concat_ranges(lengths_to_offsets(word_counts + width)[:-1], shingle_counts)
        ],
        shingle_counts,
    )
