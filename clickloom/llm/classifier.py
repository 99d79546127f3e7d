"""A quality classifier: a factorisation machine over words, structure and metadata (Rendle 2010).

Each feature has a weight and a latent vector, and each pair of features in a document contributes
the dot product of their vectors. The pairwise term equals half the difference between the squared
sum and the sum of squares, so scoring is linear in the number of features. The model is fitted on a
bounded labelled sample, has a fixed size of about 2 MB, and scores the corpus without a shuffle.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    floor,
    length,
    lit,
    log2,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from clickloom.llm.arrays import (
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_text_slices,
    flatten_list_array,
)
from clickloom.llm.corpus import doc_id, fold_id, read_table, text_or_empty
from clickloom.llm.words import EncodedWords, split_words

THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2

MAX_EXAMPLES = 10_000
BUCKETS = 1 << 16
RANK = 8

STEPS, BATCH_SIZE = 600, 64
WEIGHT_RATE, VECTOR_RATE = 0.2, 0.02
L2_PENALTY = 1e-4

# Byte classes whose relative frequencies are used as structural features.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&<>@=+^~_",
    b"|/\\",
    b"\n",
)
NUM_STATISTICS = len(BYTE_CLASSES) + 5

# Clip z-scores to this magnitude so that a single outlier can't dominate a score.
MAX_DEVIATIONS = 6


class Features(NamedTuple):
    """A sparse feature matrix, stored as flattened feature ids and values plus row lengths."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, row_indices: np.ndarray) -> "Features":
        """Select the rows at the given indices."""
        entry_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[row_indices], self.lengths[row_indices]
        )
        return Features(
            self.ids[entry_indices],
            self.values[entry_indices],
            self.lengths[row_indices],
        )


class QualityModel(NamedTuple):
    """Factorisation machine parameters, plus each text statistic's mean and standard deviation."""

    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def standardise(self, features: Features) -> Features:
        """Convert the text statistics to clipped z-scores relative to the training sample."""
        stat_indices = np.flatnonzero(features.ids < NUM_STATISTICS)
        ids = features.ids[stat_indices]
        values = features.values.copy()
        z_scores = (values[stat_indices] - self.means[ids]) / self.deviations[ids]
        values[stat_indices] = np.clip(z_scores, -MAX_DEVIATIONS, MAX_DEVIATIONS)
        return features._replace(values=values)

    def predict(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each standardised row's probability of label 1 and sum of scaled latent vectors."""
        row_starts = lengths_to_offsets(features.lengths)[:-1]
        scaled = self.vectors[features.ids] * features.values[:, None]
        vector_sums = np.add.reduceat(scaled, row_starts)
        feature_terms = (
            self.weights[features.ids] * features.values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        logits = (
            self.bias
            + np.add.reduceat(feature_terms, row_starts, dtype=float)
            + (vector_sums**2).sum(1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, vector_sums


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model to `labels.quality` on at most `max_examples` documents, sampled by id hash.

    Each `metadata` expression over `docs` is a categorical feature, with null as its own category.
    Label rows containing nulls and texts without words are skipped. Duplicate ids resolve to the
    minimum label and the minimum text. With no training examples, every text scores about 0.5.
    """
    sampled_labels = (
        labels.select(doc_id(), col("quality").cast("float"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select(
            doc_id(), text_or_empty(), _hash_categories(metadata).alias("categories")
        )
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(struct("text", "categories")).alias("least"))
        .select("doc_id", "label", "least.*")
        .mapInArrow(
            _featurize_examples,
            "doc_id bigint, label float, ids array<int>, values array<float>",
        )
        .toArrow()
        .sort_by("doc_id")
    )
    (ids, lengths), (values, _) = flatten_list_array(
        examples["ids"]
    ), flatten_list_array(examples["values"])
    return _train(Features(ids, values, lengths), examples["label"].to_numpy())


def quality_score(model: QualityModel, metadata: Sequence[Column] = ()) -> Column:
    """Return the probability that the full `text` is high quality, or 0 if null or without words."""

    @arrow_udf("double")
    def score(texts: pa.Array, categories: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for batch in iter_text_slices(texts):
            features, has_words = _extract_features(texts[batch], categories[batch])
            scores[batch] = model.predict(model.standardise(features))[0] * has_words
        return pa.array(scores)

    return score(text_or_empty(), _hash_categories(metadata))


def filter_by_quality(
    docs: DataFrame, score: Column, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least `threshold`, preserving all columns and duplicates."""
    return docs.filter(score >= threshold)


def fit_quality_scorer(spark: SparkSession, data_dir: str) -> Column:
    """Fit a model on `data_dir`, excluding the held-out fold, and return its score expression.

    The metadata features are the text's size bucket and whether it is plain ASCII. Language and
    source are excluded so that documents aren't scored on their origin.
    """
    byte_length = octet_length(text_or_empty())
    metadata = [floor(log2(byte_length + 1)), byte_length == length(text_or_empty())]
    labels = read_table(spark, data_dir, "labels").filter(
        fold_id(FOLDS) != HELD_OUT_FOLD
    )
    model = fit_quality_model(
        read_table(spark, data_dir, "documents"), labels, metadata
    )
    return quality_score(model, metadata)


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag those in the held-out fold."""
    scored = read_table(spark, data_dir, "documents").select(
        doc_id(),
        (fold_id(FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        fit_quality_scorer(spark, data_dir).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _hash_categories(metadata: Sequence[Column]) -> Column:
    hashes = (
        xxhash64(lit(i), value.cast("string")) for i, value in enumerate(metadata)
    )
    return array(*(pmod(value, lit(BUCKETS)) for value in hashes)).cast("array<bigint>")


def _featurize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        (ids, values, lengths), has_words = _extract_features(
            chunk["text"], chunk["categories"]
        )
        columns = [
            chunk["doc_id"],
            chunk["label"],
            to_list_array(ids, lengths),
            to_list_array(values, lengths),
        ]
        yield pa.record_batch(columns, ["doc_id", "label", "ids", "values"]).filter(
            has_words
        )


def _extract_features(
    texts: pa.Array, categories: pa.Array
) -> tuple[Features, np.ndarray]:
    """Return the features (statistics, hashed categories and words) and a mask of texts with words."""
    words = split_words(texts)
    buckets = (words.hashes() % BUCKETS).astype(np.int64)[words.codes]
    row_bucket_keys, bucket_counts = np.unique(
        parent_indices(words.counts) * BUCKETS + buckets, return_counts=True
    )
    word_rows, word_buckets = np.divmod(row_bucket_keys, BUCKETS)
    term_freqs = bucket_counts / words.counts[word_rows]
    statistics = _compute_text_statistics(texts, words, word_rows, term_freqs)
    category_buckets, category_counts = flatten_list_array(categories)

    # Taking square roots of relative frequencies gives each text's word features unit L2 norm.
    feature_groups = [
        (*np.divmod(np.arange(statistics.size), NUM_STATISTICS), statistics.ravel()),
        (
            parent_indices(category_counts),
            NUM_STATISTICS + category_buckets,
            np.ones(len(category_buckets)),
        ),
        (word_rows, NUM_STATISTICS + word_buckets, np.sqrt(term_freqs)),
    ]
    row_indices, ids, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(row_indices, kind="stable")
    ids = ids[order].astype(np.int32)
    values = values[order].astype(np.float32)
    return Features(ids, values, np.bincount(row_indices)), words.counts > 0


def _compute_text_statistics(
    texts: pa.Array, words: EncodedWords, word_rows: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute byte class ratios, word count, word length and three repetition metrics per text."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    byte_lengths = np.fromiter(map(len, contents), float)
    other_byte_counts = [
        [len(text.translate(None, byte_class)) for text in contents]
        for byte_class in BYTE_CLASSES
    ]
    row_indices = parent_indices(words.counts)
    word_counts = np.maximum(words.counts, 1)
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    return np.column_stack(
        [
            *((byte_lengths - other_byte_counts) / np.maximum(byte_lengths, 1)),
            np.log(word_counts),
            np.log1p(byte_lengths / word_counts),
            np.bincount(word_rows, minlength=len(word_counts)) / word_counts,
            np.bincount(row_indices[1:][repeats_previous], minlength=len(word_counts))
            / word_counts,
            np.bincount(word_rows, term_freqs**2, len(word_counts)) - 1 / word_counts,
        ]
    )


def _train(features: Features, labels: np.ndarray) -> QualityModel:
    """Minimise the L2-regularised logistic loss with mini-batch AdaGrad."""
    rng = np.random.default_rng(0)
    statistics = features.values[features.ids < NUM_STATISTICS].reshape(
        -1, NUM_STATISTICS
    )
    if not len(labels):
        statistics = np.zeros((1, NUM_STATISTICS))
    model = QualityModel(
        bias=np.log(
            [(labels.sum() + 1) / (len(labels) - labels.sum() + 1)], dtype=float
        ),
        weights=np.zeros(NUM_STATISTICS + BUCKETS, np.float32),
        vectors=rng.normal(0, 0.01, (NUM_STATISTICS + BUCKETS, RANK)).astype(
            np.float32
        ),
        means=statistics.mean(0),
        deviations=statistics.std(0) + 0.01,
    )
    features = model.standardise(features)
    bias_optimiser = _AdaGrad(model.bias, WEIGHT_RATE, penalty=0)
    weight_optimiser = _AdaGrad(model.weights, WEIGHT_RATE, L2_PENALTY)
    vector_optimiser = _AdaGrad(model.vectors, VECTOR_RATE, L2_PENALTY)

    for _ in range(STEPS if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        batch = features.take(batch_indices)
        probabilities, vector_sums = model.predict(batch)
        row_indices = parent_indices(batch.lengths)
        gradients = (
            (probabilities - labels[batch_indices])[row_indices]
            * batch.values
            / BATCH_SIZE
        )
        interaction_sums = (
            vector_sums[row_indices] - model.vectors[batch.ids] * batch.values[:, None]
        )

        feature_ids, inverse = np.unique(batch.ids, return_inverse=True)
        bias_optimiser.step(0, np.mean(probabilities - labels[batch_indices]))
        weight_optimiser.step(feature_ids, np.bincount(inverse, gradients))
        vector_optimiser.step(
            feature_ids,
            np.array(
                [np.bincount(inverse, gradients * x) for x in interaction_sums.T]
            ).T,
        )
    return model


class _AdaGrad:
    def __init__(self, parameters: np.ndarray, learning_rate: float, penalty: float):
        self.parameters = parameters
        self.rate = learning_rate
        self.penalty = penalty

        # A positive initial accumulator prevents a full-size update for a word seen only once.
        self.squares = np.full_like(parameters, 1e-3)

    def step(self, indices: np.ndarray | int, gradient: np.ndarray) -> None:
        gradient = gradient + self.penalty * self.parameters[indices]
        self.squares[indices] += gradient**2
        self.parameters[indices] -= (
            self.rate * gradient / np.sqrt(self.squares[indices])
        )
