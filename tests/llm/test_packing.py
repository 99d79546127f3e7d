import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickloom.llm.packing import (
    assemble_sequences,
    pack_documents,
    packing_manifest,
    place_pieces,
)
from clickloom.llm.tokens import tokenize_into_chunks
from tests.llm.texts import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    read_sample_rows,
    write_corpus,
)

# Covers Unicode combining marks, context-sensitive casing and a literal special token.
EDGE_CASE_DOCUMENT = (1, "e ́x J̌ ΟΔΟΣ Σ it 's 'S\u0085a<|endoftext|>b ~ x~ 1 2")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_sequences(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_manifest_matches_tokenizer_chunks_and_packs_efficiently(
    spark, sample_dir, tmp_path
):
    rows = [
        *read_sample_rows(sample_dir, "documents"),
        *make_edge_case_documents(),
        EDGE_CASE_DOCUMENT,
        (2, "a " * 4095),
    ]
    manifest = packing_manifest(spark, write_corpus(tmp_path, documents=rows)).collect()
    chunks = expected_chunks(rows, "word_bpe_49k.json", 4096)
    assert Counter(row[:5] for row in manifest) == Counter(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    baseline_count = best_fit_decreasing([row.length for row in manifest], 4096)
    assert count_sequences(manifest, 4096) <= 1.005 * baseline_count


def test_sequences_contain_token_ids_from_whitespace_preserving_tokenizer(spark):
    rows = [*make_edge_case_documents(), EDGE_CASE_DOCUMENT]
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), tokenizer_file("byte_bpe_50k.json"), 64, 1
    )
    assert collect_multiset(chunks_df) == Counter(
        expected_chunks(rows, "byte_bpe_50k.json", 64)
    )
    placements_df = place_pieces(chunks_df, 64)
    sequences = dict(assemble_sequences(placements_df).collect())
    for row in placements_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 1000,
        [51] * 30 + [34] * 70,
        [60] * 5 + [1] * 300,
        random.Random(1).choices(range(1, 101), k=2000),
        random.Random(2).choices(range(15, 40), k=1000),
    ],
    ids=["tiny", "awkward", "tiny in large gaps", "uniform", "thirds"],
)
def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, lengths):
    rows = [(None, 0, length, "extra") for length in lengths]
    chunks_df = spark.createDataFrame(
        rows, "doc_id bigint, piece int, length bigint, id string"
    )
    placements = place_pieces(chunks_df, 100).collect()
    assert Counter(row[:4] for row in placements) == Counter(rows)
    assert count_sequences(placements, 100) <= 1.01 * best_fit_decreasing(lengths, 100)


def test_assigns_each_chunk_to_best_fit_sequence(spark):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate([80, 70, 60, 25, 15])]
    chunks_df = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint")
    offsets = {row.length: row.offset for row in place_pieces(chunks_df, 100).collect()}
    assert offsets == {80: 0, 70: 0, 60: 0, 25: 70, 15: 80}
    with pytest.raises(ValueError):
        place_pieces(chunks_df, 79)


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
