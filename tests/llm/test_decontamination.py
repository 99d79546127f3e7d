import string
from collections import Counter

import numpy as np
import pytest

from clickloom.llm import bm25
from clickloom.llm.decontamination import (
    contamination_verdicts,
    find_leaks,
    remove_contaminated,
    split_items,
)
from tests.llm.texts import (
    TextGenerator,
    collect_multiset,
    documents,
    make_edge_case_documents,
    read_sample_rows,
    tokenize_words,
    write_corpus,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def word_ngrams(text, ngram_size):
    words = [word.strip(string.punctuation) for word in tokenize_words(text)]
    return list(zip(*(words[offset:] for offset in range(ngram_size))))


def brute_force_leaks(rows, items):
    for doc_id, text in rows:
        doc_trigrams, doc_long_ngrams = set(word_ngrams(text, 3)), set(
            word_ngrams(text, 13)
        )
        for item_id, question, answer in items:
            item_text, question_length = f"{question} {answer}", len(
                tokenize_words(question)
            )
            match_starts = [
                pos
                for pos, trigram in enumerate(word_ngrams(item_text, 3))
                if trigram in doc_trigrams
            ]
            matched_positions = {
                start + offset for start in match_starts for offset in range(3)
            }
            overlaps = (
                sum(pos < question_length for pos in matched_positions)
                / max(question_length, 1),
                sum(pos >= question_length for pos in matched_positions)
                / max(len(tokenize_words(answer)), 1),
            )
            has_long_match = not doc_long_ngrams.isdisjoint(word_ngrams(item_text, 13))
            if has_long_match or (max(overlaps) >= 0.6 and len(matched_positions) >= 6):
                yield doc_id, item_id, len(matched_positions), *overlaps


def collect_leaks(spark, rows, items):
    leaks_df = find_leaks(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    columns = "doc_id", "item_id", "shared_words", "question_overlap", "answer_overlap"
    return collect_multiset(leaks_df.select(*columns))


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6])
def test_wand_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr(bm25, "CURSORS_AT_ONCE", 5000)
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 30, 150)
    index = bm25.build_index(rng.zipf(1.2, lengths.sum()) % 500, lengths)
    weights = np.zeros((len(index.terms), index.entry_count))
    weights.flat[index.postings] = index.weights
    queries = rng.random((300, len(index.terms))) < rng.random((300, 1)) / 2
    scores = queries @ weights

    hits = bm25.search(index, *np.nonzero(queries), threshold)
    assert (
        sorted(hit[:2] for hit in hits)
        == list(zip(*np.nonzero(scores >= threshold)))
        != []
    )
    assert all(
        score == pytest.approx(scores[query, entry]) for query, entry, score in hits
    )


def test_weights_are_normalized_bm25_scores():
    index = bm25.build_index(np.array([1, 1, 2, 2]), np.array([3, 1]))
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare = np.log(2) * 2 / (2 + length_norm)
    common = np.log(1.2) / (1 + length_norm)
    assert index.weights == pytest.approx(
        [rare / (rare + common), common / (rare + common), 1]
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 2500])
def test_detects_leaks_regardless_of_position_formatting_or_minor_edits(
    spark, index_bytes
):
    generator = TextGenerator(4)
    items = [(n, generator.text(28), generator.text(12)) for n in range(10)]
    items += [
        (10, generator.text(500), None),
        (None, None, generator.text(20)),
        (11, "the of", ""),
    ]
    item_texts = [f"{question or ''} {answer or ''}" for _, question, answer in items]
    injected_texts = {
        1: item_texts[1].replace("e", "E").replace(" ", ",\n"),
        2: generator.edited(item_texts[2], 4),
        3: items[3][1],
        4: " ".join(sorted(item_texts[4].split())),
        5: f"{item_texts[5]} {generator.text(400)} {item_texts[6]}",
        6: item_texts[10],
        None: item_texts[11],
    }
    rows = [
        (doc_id, f"{generator.text(100)} {text} {generator.text(100)}")
        for doc_id, text in injected_texts.items()
    ]
    rows += [(100 + n, f"{generator.text(n)} {item_texts[0]}") for n in range(200)]
    rows += [rows[0], *make_edge_case_documents()]

    items_df = spark.createDataFrame([*items, items[0], (12, None, None)], ITEMS_SCHEMA)
    leaks = find_leaks(
        documents(spark, rows), items_df, index_bytes=index_bytes
    ).collect()
    expected = [(1, 1), (2, 2), (3, 3), (5, 5), (5, 6), (6, 10), (None, None)]
    expected += [(100 + n, 0) for n in range(200)]
    assert Counter((leak.doc_id, leak.item_id) for leak in leaks) == Counter(expected)
    overlaps = {
        leak.doc_id: (leak.question_overlap, leak.answer_overlap) for leak in leaks
    }
    assert (overlaps[1], overlaps[3]) == ((1, 1), (1, 0))


def test_partial_leaks_match_brute_force(spark):
    # The items and their truncated, edited and fragmented copies are synthetic test data.
    generator = TextGenerator(6)
    shared_prefix = "which one of the following statements about the text is not true"
    items = [
        (n, generator.text(2 * n), generator.text(n)) for n in (*range(1, 25), 150)
    ]
    items += [
        (30 + n, f"{shared_prefix} {generator.text(8)}", generator.text(n))
        for n in range(8)
    ]
    texts = [shared_prefix]
    for _, question, answer in items:
        words = f"{question} {answer}".split()
        fragments = (
            f"{' '.join(trigram)} {generator.text(130)}"
            for trigram in word_ngrams(answer, 3)[::3]
        )
        lines = [" ".join(words[n : n + 7]) for n in range(0, len(words), 7)]
        texts += [answer, " ".join(words[len(words) // 2 :]), " ".join(fragments)]
        texts += ["\n".join(line for line in lines if generator.random.random() < 0.6)]
        texts += [generator.edited(" ".join(words), len(words) // 4)]
    rows = [
        (doc_id, f"{generator.text(40)}\n{text}\n{generator.text(40)}")
        for doc_id, text in enumerate(texts)
    ]
    expected = Counter(brute_force_leaks(rows, items))
    assert collect_leaks(spark, rows, items) == expected and len(expected) > 100


def test_detects_13_gram_match_at_any_offset(spark):
    # The items and their excerpts are synthetic test data.
    words = [f"word{n}" for n in range(559)]
    long_item, short_item = words[:500], words[500:]
    items = [(1, " ".join(long_item[:334]), " ".join(long_item[334:]))]
    items += [(2, " ".join(short_item[:40]), " ".join(short_item[40:]))]
    contaminated = [
        long_item[:200],
        short_item[17:51],
        *(long_item[n : n + 13] for n in range(488)),
    ]
    clean = [
        long_item[:12],
        long_item[328:340],
        [*long_item[:8], "apart", *long_item[6:14]],
    ]
    rows = list(enumerate(map(" ".join, contaminated + clean)))
    flagged_ids = {doc_id for doc_id, *_ in collect_leaks(spark, rows, items)}
    assert len(flagged_ids) == len(contaminated) and max(flagged_ids) < len(
        contaminated
    )


def test_leaks_and_scores_are_independent_of_index_shard_count(spark):
    # The items with shared phrases and their truncated copies are synthetic test data.
    generator = TextGenerator(7)
    phrases = [generator.text(6) for _ in range(5)]
    items = [
        (n, f"{phrases[n % 5]} {generator.text(9 + n)} " * 2, generator.text(n))
        for n in range(30)
    ]
    docs = documents(
        spark, [(item_id, " ".join(text.split()[:14])) for item_id, text, _ in items]
    )
    items_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    unsharded, sharded = (
        collect_multiset(find_leaks(docs, items_df, index_bytes=size))
        for size in (1 << 20, 4000)
    )
    assert len(unsharded - sharded) == 0 and len(unsharded) == sharded.total() == 30


def test_removes_only_contaminated_rows_when_ids_are_duplicated(spark):
    question = TextGenerator(5).text(30)
    docs = documents(
        spark, [*make_edge_case_documents(), (9006, question), (None, question)]
    )
    clean_df = remove_contaminated(
        docs, spark.createDataFrame([(1, question, "yes")], ITEMS_SCHEMA)
    )
    assert collect_multiset(clean_df) == collect_multiset(
        documents(spark, make_edge_case_documents())
    )


def test_splits_items_at_question_mark_or_after_two_thirds(spark):
    texts = ["Who? And why?\nNobody knows", "a b c d e f", "Is it?", None]
    items_df = split_items(
        spark.createDataFrame(enumerate(texts), "item_id bigint, text string")
    )
    assert [tuple(item[1:]) for item in items_df.collect()] == [
        ("Who? And why?", "Nobody knows"),
        ("a b c d", "e f"),
        ("Is it?", ""),
        ("", ""),
    ]


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [text for _, text in read_sample_rows(sample_dir, "benchmark")]
    docs = read_sample_rows(sample_dir, "documents")
    excerpts = [excerpt for item in items for excerpt in (item[:50], item[-50:])]
    expected = {
        doc_id: any(excerpt in text for excerpt in excerpts) for doc_id, text in docs
    }
    actual = contamination_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: row.contaminated for row in actual} == expected


def test_empty_tables(spark, tmp_path):
    no_items_dir = write_corpus(tmp_path, documents=[(1, "text")], benchmark=[])
    assert contamination_verdicts(spark, no_items_dir).collect() == [
        (1, False, 0, 0, 0, 0)
    ]
    no_documents_dir = write_corpus(tmp_path, documents=[], benchmark=[(1, "text")])
    assert contamination_verdicts(spark, no_documents_dir).isEmpty()
    no_words_dir = write_corpus(
        tmp_path, documents=[(1, None)], benchmark=[(1, "text")]
    )
    assert contamination_verdicts(spark, no_words_dir).collect() == [
        (1, False, 0, 0, 0, 0)
    ]
