import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from clickloom.llm import blocks
from clickloom.llm.language_model import language_model_scores, score_texts
from tests.llm.texts import (
    documents,
    make_edge_case_documents,
    read_sample_rows,
    tokenize_words,
    write_corpus,
)


def bits_with_contexts(text, depth):
    """Yield (context, bit prefix within the byte, bit) for each bit. Context bytes are latest first."""
    data = ("\n" * depth + " ".join(tokenize_words(text)) + "\n").encode()
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        for n in range(8):
            yield data[position - depth : position][::-1], bits[:n], bits[n]


def log_weighted_probability(observations, depth):
    """Compute the context tree weighting (CTW) log probability of (context, bit) pairs by definition."""
    counts, kt_log_prob = Counter(), 0.0
    for n, (_, bit) in enumerate(observations):
        kt_log_prob += math.log((counts[bit] + 0.5) / (n + 1))
        counts[bit] += 1
    if not depth:
        return kt_log_prob
    children_log_prob = sum(
        log_weighted_probability(
            [(context[1:], bit) for context, bit in observations if context[0] == byte],
            depth - 1,
        )
        for byte in {context[0] for context, _ in observations}
    )
    return math.log((math.exp(kt_log_prob) + math.exp(children_log_prob)) / 2)


@pytest.mark.parametrize("depth", [0, 3])
def test_scores_match_reference_context_tree_weighting(spark, depth):
    train_texts = [
        "The cat sat on the mat",
        "the cat\tate  the rat",
        "été",
        "été",
        None,
    ]
    texts = [*train_texts, "the rat sat", "Zq日", ""]
    train_observations = [
        observation
        for text in train_texts
        for observation in bits_with_contexts(text, depth)
    ]

    def iter_bit_log_probs(text):
        for context, prefix, bit in bits_with_contexts(text, depth):
            history = [
                (ctx, outcome)
                for ctx, train_prefix, outcome in train_observations
                if train_prefix == prefix
            ]
            yield log_weighted_probability(
                [*history, (context, bit)], depth
            ) - log_weighted_probability(history, depth)

    docs = documents(spark, enumerate(texts))
    scored = (
        score_texts(docs, col("doc_id") >= len(train_texts), depth)
        .orderBy("doc_id")
        .collect()
    )
    expected = [sum(iter_bit_log_probs(text)) / math.log(10) for text in texts]
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-6)
    assert scored[5].bits_per_byte == pytest.approx(-expected[5] * math.log2(10) / 12)


def test_unigram_baseline_matches_reference_and_noise_has_low_likelihood(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 300_000)
    rows = [*read_sample_rows(sample_dir, "documents"), *make_edge_case_documents()]
    held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    }
    tokenized_docs = [(doc_id, [*tokenize_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not held_out[doc_id]
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_baseline(doc_id, tokens):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        return (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        ), score

    scored = language_model_scores(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert len(scored) == len(rows)
    expected = dict(compute_baseline(*doc) for doc in tokenized_docs)
    assert {row[:5]: row.base_score for row in scored} == pytest.approx(expected)
    held_out_bpb = sorted(row.bits_per_byte for row in scored if row.held_out)
    (noise_bpb,) = (row.bits_per_byte for row in scored if row.doc_id == 9004)
    assert held_out_bpb[len(held_out_bpb) // 2] < 2.5 < noise_bpb


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_texts(documents(spark, [(1, "ab c")]), lit(True), depth=1).collect()
    assert row[2:6] == (3, 0, 0, 0) and row.bits_per_byte == pytest.approx(8)


def test_empty_table(spark):
    assert score_texts(documents(spark, []), lit(False), depth=1).isEmpty()
