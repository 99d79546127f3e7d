"""Score texts with a byte-level context-tree model of the corpus and a unigram baseline.

Texts are normalized by lowercasing A-Z, joining words with single spaces and appending a line feed
as the end-of-text marker. Counts are aggregated over all training rows and stored in tables that
blocks of texts look up through a shuffle, so the model can far exceed a single executor's memory.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from clickloom.llm.arrays import lengths_to_offsets, parent_indices
from clickloom.llm.blocks import (
    KeyLookup,
    lookup_key_values,
    map_blocks_with_lookup,
    partition_keys,
    sum_key_counts,
    store_blocks,
)
from clickloom.llm.context_tree import compute_ngram_log_probabilities
from clickloom.llm.corpus import doc_id, fold_id, read_table, text_or_empty, workspace
from clickloom.llm.words import split_words
from clickloom.sources.folders import materialize

DEPTH = 4
SMOOTHING = 0.1
FOLDS, HELD_OUT_FOLD = 10, 0

# Words and n-grams share one key space: word hashes have the sign bit set, and n-grams leave the
# most significant byte unused.
MAX_DEPTH = 6
WORD_KEY_FLAG = np.int64(-1 << 63)

END = b"\n"


class _EncodedTokens(NamedTuple):
    """Dictionary-encoded words or n-grams: flattened `codes` into `keys`, with `counts` per text."""

    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def score_texts(docs: DataFrame, held_out: Column, depth: int = DEPTH) -> DataFrame:
    """Train on the rows that are not `held_out`, then score the full text of every row.

    `score` is the text's log10 probability given contexts of up to `depth` bytes, and
    `bits_per_byte` is its cross-entropy. `base_score` is its log10 probability under a smoothed
    unigram model trained on `train_tokens` tokens. `n_tokens` counts the text's tokens, including
    the end marker, and `n_known` counts those seen in training.

    Null text is treated as empty, leaving only the end marker. Duplicate rows are each counted,
    rows with null ids are scored normally, a null `held_out` is treated as false, and extra columns
    are ignored. With no training rows, every byte costs eight bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {MAX_DEPTH}")
    texts = docs.select(
        doc_id(), coalesce(held_out, lit(False)).alias("held_out"), text_or_empty()
    )
    with workspace(docs.sparkSession) as scratch:
        blocks = store_blocks(texts, scratch)
        partitioned_keys = scratch.keep(
            partition_keys(blocks, partial(_count_keys, depth))
        )
        totals = scratch.keep(sum_key_counts(partitioned_keys))
        word_counts = totals.filter("key < 0")
        ngram_counts = totals.filter("key >= 0")

        n_train_docs = texts.filter(~col("held_out")).count()
        n_train_words, vocab_size = word_counts.selectExpr(
            "coalesce(sum(total), 0)", "count_if(total > 0)"
        ).first()
        log_normalizer = math.log10(
            n_train_words
            + n_train_docs
            + SMOOTHING * (vocab_size + (n_train_docs > 0) + 1)
        )

        model = compute_ngram_log_probabilities(ngram_counts, depth, scratch).union(
            word_counts
        )
        text_stats = map_blocks_with_lookup(
            blocks,
            lookup_key_values(blocks, partitioned_keys, model),
            partial(_aggregate_text_scores, depth),
            "doc_id bigint, held_out boolean, words bigint, known bigint, log_counts double, "
            "bytes bigint, score double",
        )
        n_tokens = col("words") + 1
        base_score = (
            col("log_counts")
            + math.log10(n_train_docs + SMOOTHING)
            - n_tokens * log_normalizer
        )
        scored = text_stats.select(
            "doc_id",
            "held_out",
            n_tokens.alias("n_tokens"),
            (col("known") + int(n_train_docs > 0)).alias("n_known"),
            lit(n_train_words + n_train_docs).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            "score",
            (-col("score") * math.log2(10) / col("bytes")).alias("bits_per_byte"),
        )
        return materialize(scored)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on 90% of them; low likelihood often indicates junk."""
    return score_texts(
        read_table(spark, data_dir, "documents"), fold_id(FOLDS) == HELD_OUT_FOLD
    )


def _words(texts: pa.Array) -> _EncodedTokens:
    words = split_words(texts)
    return _EncodedTokens(
        words.hashes().view(np.int64) | WORD_KEY_FLAG, words.codes, words.counts
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> _EncodedTokens:
    """Encode each byte with its `depth` preceding bytes, left-padding each text with end markers."""
    windows = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        normalized = b" ".join(text.lower().split()) + END
        windows.append(
            np.ndarray(len(normalized), ">i8", 7 * END + normalized, strides=1)
        )
    ngrams = np.concatenate(windows, dtype=np.int64)
    ngrams &= (1 << 8 * (depth + 1)) - 1
    encoded = pc.dictionary_encode(pa.array(ngrams))
    counts = np.fromiter(map(len, windows), np.int64)
    return _EncodedTokens(
        encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), counts
    )


def _count_keys(depth: int, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    train_mask = ~block["held_out"].to_numpy(zero_copy_only=False)
    tokenizations = _words(block["text"]), _extract_ngrams(block["text"], depth)
    counts = [
        np.bincount(
            tokens.codes[np.repeat(train_mask, tokens.counts)],
            minlength=len(tokens.keys),
        )
        for tokens in tokenizations
    ]
    return np.concatenate([tokens.keys for tokens in tokenizations]), np.concatenate(
        counts
    )


def _aggregate_text_scores(
    depth: int, block: pa.RecordBatch, answers_to: KeyLookup
) -> pa.Table:
    words = _words(block["text"])
    ngrams = _extract_ngrams(block["text"], depth)
    values = answers_to(np.concatenate([words.keys, ngrams.keys]))
    word_freqs, log_probabilities = np.split(values, [len(words.keys)])

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            parent_indices(words.counts), word_values[words.codes], block.num_rows
        )
        return sums.astype(word_values.dtype)

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "words": words.counts,
            "known": sum_per_text((word_freqs > 0).astype(np.int64)),
            "log_counts": sum_per_text(np.log10(word_freqs + SMOOTHING)),
            "bytes": ngrams.counts,
            "score": np.add.reduceat(
                log_probabilities[ngrams.codes], lengths_to_offsets(ngrams.counts)[:-1]
            ),
        }
    )
