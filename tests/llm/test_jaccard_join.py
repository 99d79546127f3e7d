from collections import Counter
from itertools import combinations

import pytest

from clickloom.llm import blocks, jaccard_join
from clickloom.llm.jaccard_join import (
    keep_one_per_group,
    near_duplicate_groups,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.texts import (
    TextGenerator,
    collect_multiset,
    find_components,
    documents,
    make_edge_case_documents,
    read_sample_rows,
    tokenize_words,
)


def shingle_set(text, shingle_size):
    words = tokenize_words(text)
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, shingle_size, threshold_pct):
    shingle_sets = [(doc_id, shingle_set(text, shingle_size)) for doc_id, text in rows]
    overlaps = (
        (id_a, id_b, len(a & b), len(a) + len(b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
    )
    return {
        (id_a, id_b): overlap / (total_size - overlap)
        for id_a, id_b, overlap, total_size in overlaps
        if overlap and 100 * overlap >= threshold_pct * (total_size - overlap)
    }


def expected_groups(rows, shingle_size, threshold_pct):
    component_ids = find_components(
        dict(rows), brute_force_similar_pairs(rows, shingle_size, threshold_pct)
    )
    return Counter(
        (doc_id, len(shingle_set(text, shingle_size)), component_ids[doc_id])
        for doc_id, text in rows
    )


def make_near_duplicate_texts():
    """Build a loose cluster, an edit chain, shared passages, and pairs on both sides of the threshold."""
    generator = TextGenerator(6)
    original = generator.text(120)
    passage = generator.text(80)
    chain = [generator.text(100)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 1))
    texts = [
        original,
        *chain,
        *(generator.edited(original, 1 + n % 4) for n in range(120)),
    ]
    texts += [f"{passage} {generator.text(1 + n)}" for n in range(30)]
    texts += [" ".join(generator.rare[:n]) for n in (20, 23)]
    texts += [" ".join(generator.rare[100 : 100 + n]) for n in (19, 23)]
    return list(
        enumerate([*texts, "A b", "a\tB ", "a b c", "x " * 50, "x x x x", "É", "é"])
    )


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 16)


def test_sample_groups_match_brute_force(spark, sample_dir):
    actual_df = near_duplicate_groups(spark, sample_dir).drop("original_id")
    assert collect_multiset(actual_df) == expected_groups(
        read_sample_rows(sample_dir, "documents"), 4, 85
    )


def test_groups_across_blocks_match_brute_force(spark, small_blocks):
    rows = [
        *make_near_duplicate_texts(),
        (500, None),
        (501, ""),
        (502, ""),
        (503, "a b c"),
    ]
    actual_df = find_similar_groups(documents(spark, rows), 4, 0.85).drop("original_id")
    assert collect_multiset(actual_df) == expected_groups(rows, 4, 85)


@pytest.mark.parametrize("width, percent", [(4, 85), (2, 50)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, small_blocks, width, percent):
    pairs_df = find_similar_pairs(
        documents(spark, make_near_duplicate_texts()), width, percent / 100
    )
    first_id_by_text = {
        text: doc_id for doc_id, text in reversed(make_near_duplicate_texts())
    }
    expected = brute_force_similar_pairs(
        sorted((doc_id, text) for text, doc_id in first_id_by_text.items()),
        width,
        percent,
    )
    assert collect_multiset(pairs_df) == Counter(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )


def test_dense_cluster_requires_few_tiles_per_row(spark, small_blocks, monkeypatch):
    row_counts = []
    original_multiply = jaccard_join._multiply

    def count_and_multiply(tile_rows_df, *args):
        row_counts.append(tile_rows_df.count())
        return original_multiply(tile_rows_df, *args)

    monkeypatch.setattr(jaccard_join, "_multiply", count_and_multiply)
    generator = TextGenerator(7)
    original = generator.text(300)
    docs = documents(
        spark, [(doc_id, generator.edited(original, 1)) for doc_id in range(800)]
    )
    assert {row.component_id for row in find_similar_groups(docs).collect()} == {0}
    assert sum(row_counts) < 10 * 800


def test_keeps_one_row_per_group(spark):
    edge_cases = make_edge_case_documents()
    duplicates = [
        (9500, edge_cases[7][1] + " more"),
        (None, edge_cases[8][1]),
        (9501, edge_cases[9][1].upper().lower()),
    ]
    deduped_df = keep_one_per_group(documents(spark, [*duplicates, *edge_cases]))
    assert collect_multiset(deduped_df) == collect_multiset(
        documents(spark, set(edge_cases) - {edge_cases[9]} | {duplicates[2]})
    )


def test_empty_table(spark):
    assert find_similar_groups(documents(spark, [])).isEmpty()


def test_documents_without_words_form_singleton_groups(spark):
    actual_df = find_similar_groups(documents(spark, [(1, None), (2, " "), (None, "")]))
    assert collect_multiset(actual_df) == Counter(
        [(1, 0, 1, 1), (2, 0, 2, 2), (None, 0, None, None)]
    )
