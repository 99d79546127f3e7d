from collections import Counter

from clickloom.sources.folders import materialize
from corpus_pipeline import STAGES, run
from tests.llm.texts import (
    documents,
    make_edge_case_documents,
    read_sample_rows,
    write_corpus,
)


def test_each_stage_removes_expected_documents(spark, sample_dir):
    texts, labels = (
        dict(read_sample_rows(sample_dir, name)) for name in ("documents", "labels")
    )
    benchmark_texts = [text for _, text in read_sample_rows(sample_dir, "benchmark")]
    high_quality = (
        texts[doc_id].split()
        for doc_id, label in labels.items()
        if label and len(texts[doc_id]) > 3000
    )
    clean_texts = [
        " ".join(reversed(words[-200:])) for words, _ in zip(high_quality, range(4))
    ]
    rows = [
        *enumerate(clean_texts[:2]),
        (1, clean_texts[1]),
        (None, clean_texts[2]),
        (10, "$$$ ".join(clean_texts[0].split())),
        (11, clean_texts[0]),
        (12, clean_texts[1].replace(" ", "  ")),
        (13, f"{clean_texts[3]} {benchmark_texts[0]}"),
        (14, None),
    ]
    docs_df, removed_ids = documents(spark, rows).selectExpr("*", "0L AS n_chars"), {}
    for name, stage in STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, sample_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        before, after = (
            Counter(row.doc_id for row in df.collect()) for df in (docs_df, filtered_df)
        )
        docs_df, removed_ids[name] = filtered_df, sorted((before - after).elements())

    assert removed_ids == {
        "quality_classifier": [10, 14],
        "line_dedup": [1, 11],
        "ngram_jaccard_join": [12],
        "benchmark_decontamination": [13],
    }
    assert {(row.text, row.n_chars) for row in docs_df.collect()} == {
        (t, len(t)) for t in clean_texts[:3]
    }
    packed = STAGES[-1][1](spark, docs_df, sample_dir).collect()
    assert {(row.doc_id, row.sequence_id) for row in packed} == {
        (0, 0),
        (1, 0),
        (None, 0),
    }


def test_handles_edge_case_rows_end_to_end(spark, tmp_path):
    labels = [(doc_id, 1) for doc_id, _ in make_edge_case_documents()]
    tables = {
        "documents": make_edge_case_documents(),
        "labels": labels,
        "benchmark": [(None, None)],
    }
    first_chunks = (
        run(spark, write_corpus(tmp_path, **tables)).filter("piece = 0").collect()
    )
    expected_ids = [9003, 9004, 9005, 9006, 9006, None, -3]
    assert Counter(row.doc_id for row in first_chunks) == Counter(expected_ids)


def test_empty_tables(spark, tmp_path):
    assert run(
        spark, write_corpus(tmp_path, documents=[], labels=[], benchmark=[])
    ).isEmpty()
