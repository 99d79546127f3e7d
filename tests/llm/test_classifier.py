import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickloom.llm.classifier import (
    Features,
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    quality_predictions,
    quality_score,
)
from tests.llm.texts import (
    documents,
    make_edge_case_documents,
    read_sample_rows,
    tokenize_words,
    write_corpus,
)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def predictions(spark, sample_dir):
    return {row.doc_id: row for row in quality_predictions(spark, sample_dir).collect()}


def test_linear_time_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 3))
    values = rng.random(5)
    model = QualityModel(np.array([0.3]), weights, factors, None, None)
    feature_ids = [0, 2, 3, 7, 8]
    pairs = combinations(zip(feature_ids, values), 2)
    logit = 0.3 + weights[feature_ids] @ values
    logit += sum(factors[a] @ factors[b] * x * y for (a, x), (b, y) in pairs)
    (actual,), _ = model.predict(Features(np.array(feature_ids), values, np.array([5])))
    assert actual == pytest.approx(1 / (1 + np.exp(-logit)))


def test_predicts_held_out_labels(predictions, sample_dir):
    labels = [
        (doc_id, label)
        for doc_id, label in read_sample_rows(sample_dir, "labels")
        if is_held_out(doc_id)
    ]
    for target in (0, 1):
        is_correct = [
            predictions[doc_id].predicted == target
            for doc_id, label in labels
            if label == target
        ]
        assert np.mean(is_correct) > 0.9
    for row in predictions.values():
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= 0.7,
        )


def test_held_out_labels_and_edge_case_rows_do_not_affect_scores(
    spark, predictions, sample_dir, tmp_path
):
    docs = read_sample_rows(sample_dir, "documents")
    labels = [
        (doc_id, label ^ is_held_out(doc_id))
        for doc_id, label in read_sample_rows(sample_dir, "labels")
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*make_edge_case_documents(), *docs[::-1], (5000, docs[0][1])],
        labels=[*labels, *labels[:9], (None, 0), (9003, None), (9000, 0), (9001, 1)],
    )
    rows = quality_predictions(spark, data_dir).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(docs) + len(make_edge_case_documents()) + 1
    assert all(
        scores[doc_id] == pytest.approx(row.score)
        for doc_id, row in predictions.items()
    )
    assert scores[5000] == scores[docs[0][0]] and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        scores[doc_id] == 0
        for doc_id, text in make_edge_case_documents()
        if doc_id and not tokenize_words(text)
    )


def test_learns_pairwise_feature_interactions(spark):
    docs = spark.range(400).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'red', 'blue') AS text",
        "nullif(id % 4 < 2, true) AS kind",
    )
    labels_df = docs.selectExpr(
        "doc_id", "int((text = 'red') = isnull(kind)) AS quality"
    )
    metadata = [col("kind")]
    score = quality_score(
        fit_quality_model(docs, labels_df, metadata, max_examples=100), metadata
    )
    retained_ids = {row.doc_id for row in filter_by_quality(docs, score).collect()}
    assert retained_ids == {
        row.doc_id for row in labels_df.filter("quality = 1").collect()
    }


def test_empty_tables(spark, tmp_path):
    assert quality_predictions(
        spark, write_corpus(tmp_path, documents=[], labels=[])
    ).isEmpty()
    docs = documents(spark, [(1, "some words")])
    model = fit_quality_model(
        docs, spark.read.parquet(str(tmp_path / "labels.parquet"))
    )
    assert docs.select(quality_score(model)).first()[0] == pytest.approx(0.5, abs=0.05)
