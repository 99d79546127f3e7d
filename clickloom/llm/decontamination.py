"""Detect benchmark contamination in training documents.

Questions and answers are indexed as separate BM25 entries, with word n-grams as terms, and each
document is used as a query. Retrieved items are then verified by measuring how much of the question
and answer is covered by shared n-grams, and by checking for a shared long n-gram. Each entry's
threshold is a lower bound on the score of a verified match, so retrieval has no false negatives.
Words are normalised by lowercasing ASCII letters and stripping surrounding punctuation.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    greatest,
    octet_length,
    pmod,
    regexp_replace,
    size,
    split,
    substring_index,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.arrays import (
    iter_chunks,
    distinct,
    find_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from clickloom.llm.bm25 import (
    CollectionStats,
    InvertedIndex,
    build_index,
    compute_score_lower_bounds,
    rescale_index,
    search,
)
from clickloom.llm.corpus import doc_id, read_table, text_or_empty, row_struct
from clickloom.llm.words import hash_shingles, split_words
from clickloom.operators.joins import lookup_join
from clickloom.sources.folders import Folder, materialize, scratch_folder

MIN_OVERLAP = 0.6
NGRAM_WORDS = 3

# Matches with fewer shared words are ignored, even if they cover the whole item.
MIN_SHARED_WORDS = 6

# A shared n-gram of this length counts as contamination regardless of the overlap ratio.
LONG_NGRAM_WORDS = 13

# Every task holds a copy of the index, so larger benchmarks are partitioned and searched in passes.
INDEX_BYTES = 8 << 20

DOCUMENT_KEYS = ["doc_id", "text_hash"]
MATCH_SCHEMA = pa.schema(
    dict.fromkeys([*DOCUMENT_KEYS, "item_id", "shared_words"], pa.int64())
    | dict.fromkeys(["question_overlap", "answer_overlap", "score"], pa.float64())
    | {"has_long_run": pa.bool_()}
)
POSTING_SCHEMA = pa.schema(dict.fromkeys(["part", "term", "entry_length"], pa.int64()))


class _ItemIndex(NamedTuple):
    ids: list[int | None]
    hashes: np.ndarray
    offsets: np.ndarray
    question_lengths: np.ndarray
    entry_items: np.ndarray
    thresholds: np.ndarray
    index: InvertedIndex


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_overlap: float = MIN_OVERLAP,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `question`, `answer`) it contains.

    A document contains an item if it covers at least `min_overlap` of the question or answer, or
    shares `LONG_NGRAM_WORDS` consecutive words with it. Output columns are `doc_id`, `text_hash`,
    `item_id`, `shared_words`, `question_overlap`, `answer_overlap`, `score` (the highest normalised
    BM25 score among the item's retrieved entries) and `has_long_run`.

    Null texts, questions and answers are treated as empty, and null is a valid id. Duplicate
    documents or items count once, and extra columns are ignored.
    """
    full_text = concat_ws(" ", "question", "answer").alias("text")
    item_texts = items.select(
        col("item_id").cast("bigint"), text_or_empty("question"), full_text
    )
    item_texts = item_texts.where(col("text").rlike(r"\S")).distinct()
    doc_texts = docs.select(*_document_key_columns(), text_or_empty())
    schema = from_arrow_schema(MATCH_SCHEMA)

    overlap = greatest("question_overlap", "answer_overlap")
    is_verified = (overlap >= min_overlap) & (col("shared_words") >= MIN_SHARED_WORDS)
    is_verified |= col("has_long_run")

    match_dfs = [docs.sparkSession.createDataFrame(MATCH_SCHEMA.empty_table())]
    with scratch_folder(docs.sparkSession) as scratch:
        # Materialise each pass before starting the next so that no query plan retains its index.
        for partition, stats in _iter_item_partitions(item_texts, index_bytes, scratch):
            match_batches = partial(
                _match_documents, _build_item_index(partition, stats, min_overlap)
            )
            match_dfs.append(
                scratch.keep(
                    doc_texts.mapInArrow(match_batches, schema).where(is_verified)
                )
            )
        return materialize(reduce(DataFrame.union, match_dfs).distinct())


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop documents flagged by `find_leaks`, preserving all columns and duplicates in the rest."""
    keyed_docs = docs.select(row_struct(docs), *_document_key_columns())
    return lookup_join(
        keyed_docs, find_leaks(docs, items), DOCUMENT_KEYS, "left_anti"
    ).select("row.*")


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each text into a question and answer at the last question mark followed by more text.

    Without one, treat it as a completion task: the first two thirds of the words form the question.
    """
    text = regexp_replace(text_or_empty(), r"\s+", " ")
    words = split(trim(text), " ")
    question_length = ceil(size(words) * 2 / 3).cast("int")
    answer_words = split(substring_index(trim(text), "? ", -1), " ")
    question_length = when(
        size(answer_words) < size(words), size(words) - size(answer_words)
    ).otherwise(question_length)
    return benchmark.select(
        "item_id",
        array_join(F.slice(words, 1, question_length), " ").alias("question"),
        array_join(F.slice(words, question_length + 1, size(words)), " ").alias(
            "answer"
        ),
    )


def contamination_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count, and maximum score and overlaps."""
    docs = read_table(spark, data_dir, "documents")
    metric_columns = ["score", "question_overlap", "answer_overlap"]
    leaks = (
        find_leaks(docs, split_items(read_table(spark, data_dir, "benchmark")))
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            count("*").alias("n_items"),
            *(F.max(name).alias(name) for name in metric_columns),
        )
    )
    doc_metrics = lookup_join(
        docs.select(*_document_key_columns()), leaks, DOCUMENT_KEYS
    ).fillna(0, ["n_items", *metric_columns])
    return doc_metrics.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", *metric_columns
    )


def _document_key_columns() -> list[Column]:
    return [doc_id(), xxhash64(text_or_empty()).alias("text_hash")]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    stripped = words._replace(
        vocabulary=pc.ascii_trim(words.vocabulary, string.punctuation)
    )
    return stripped.hashes()[words.codes], words.counts


def _build_index_entries(
    hashes: np.ndarray, lengths: np.ndarray, question_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram hashes, n-gram count, word count and item index of each question and answer.

    An n-gram spanning the question-answer boundary is included in both entries.
    """
    ngrams, ngram_counts = hash_shingles(hashes, lengths, NGRAM_WORDS)
    word_counts = np.stack([question_lengths, lengths - question_lengths], axis=1)
    entry_items, is_answer = np.nonzero(word_counts)
    starts = np.where(
        is_answer, np.maximum(question_lengths[entry_items] - NGRAM_WORDS + 1, 0), 0
    )
    entry_lengths = (
        np.where(
            is_answer,
            ngram_counts[entry_items],
            np.minimum(question_lengths, ngram_counts)[entry_items],
        )
        - starts
    )
    return (
        ngrams[
            concat_ranges(
                lengths_to_offsets(ngram_counts)[entry_items] + starts, entry_lengths
            )
        ],
        entry_lengths,
        word_counts[word_counts > 0],
        entry_items,
    )


def _iter_item_partitions(
    items: DataFrame, index_bytes: int, scratch: Folder
) -> Iterator[tuple[pa.Table, CollectionStats | None]]:
    """Yield each partition of the items, with collection-wide statistics if there are several."""
    num_partitions = math.ceil(
        (items.select(F.sum(octet_length("text"))).first()[0] or 0) / index_bytes
    )
    if num_partitions == 1:
        yield items.toArrow(), None
    if num_partitions <= 1:
        return

    items = scratch.keep(
        items.withColumn("part", pmod(xxhash64("item_id", "text"), num_partitions))
    )
    postings = scratch.keep(
        items.mapInArrow(_emit_postings, from_arrow_schema(POSTING_SCHEMA))
    )
    entry_stats = postings.select(count("entry_length"), avg("entry_length")).first()
    term_aggs = count("*").alias("holders"), collect_set("part").alias("parts")
    term_stats = scratch.keep(postings.groupBy("term").agg(*term_aggs))
    for partition_id in range(num_partitions):
        partition = items.where(col("part") == partition_id).toArrow()
        if partition.num_rows:
            partition_terms = (
                term_stats.where(array_contains("parts", partition_id))
                .drop("parts")
                .toArrow()
            )
            order = np.argsort(partition_terms["term"].to_numpy().view(np.uint64))
            yield partition, CollectionStats(
                *entry_stats, partition_terms["holders"].to_numpy()[order]
            )


def _emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct (entry, term). `entry_length` is set only on an entry's first row."""
    for chunk in iter_chunks(batches):
        ngrams, entry_lengths, _, entry_items = _build_index_entries(
            *_hash_item_words(chunk)
        )
        entry_ids = parent_indices(entry_lengths)
        ngrams = ngrams[np.lexsort((ngrams, entry_ids))].view(np.int64)
        masked_lengths = pa.array(
            entry_lengths[entry_ids], mask=~run_start_mask(entry_ids)
        )
        postings = pa.record_batch(
            [chunk["part"].take(entry_items[entry_ids]), ngrams, masked_lengths],
            schema=POSTING_SCHEMA,
        )
        yield postings.filter(run_start_mask(entry_ids, ngrams))


def _hash_item_words(
    items: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the items' word hashes and the word counts per item and per question."""
    return *_hash_words(items["text"]), split_words(items["question"]).counts


def _build_item_index(
    items: pa.Table, stats: CollectionStats | None, min_overlap: float
) -> _ItemIndex:
    (batch,) = items.combine_chunks().to_batches()
    hashes, lengths, question_lengths = _hash_item_words(batch)
    ngrams, entry_lengths, word_counts, entry_items = _build_index_entries(
        hashes, lengths, question_lengths
    )
    index = build_index(ngrams, entry_lengths, stats)

    # An n-gram covers at most NGRAM_WORDS words, so a verified match needs at least this many.
    min_ngrams = np.ceil(np.floor(min_overlap * word_counts) / NGRAM_WORDS).astype(
        np.int64
    )

    # A long n-gram may span question and answer, but one entry has at least half its short n-grams.
    min_long_match_ngrams = math.ceil((LONG_NGRAM_WORDS - NGRAM_WORDS + 1) / 2)
    thresholds = compute_score_lower_bounds(
        index, np.clip(min_ngrams, 1, min_long_match_ngrams)
    )
    return _ItemIndex(
        ids=items["item_id"].to_pylist(),
        hashes=hashes,
        offsets=lengths_to_offsets(lengths),
        question_lengths=question_lengths,
        entry_items=entry_items,
        thresholds=thresholds,
        index=rescale_index(index, thresholds),
    )


def _match_documents(
    items: _ItemIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        hashes, word_counts = _hash_words(chunk["text"])
        offsets = lengths_to_offsets(word_counts)
        matches = []
        for row, scores in _retrieve_candidates(items, hashes, word_counts).items():
            doc_hashes = hashes[offsets[row] : offsets[row + 1]]
            ngrams = distinct(_hash_ngrams(doc_hashes))
            long_ngrams = distinct(_hash_ngrams(doc_hashes, LONG_NGRAM_WORDS))
            doc_key = [chunk[name][row].as_py() for name in DOCUMENT_KEYS]
            for item, score in scores.items():
                item_hashes = items.hashes[
                    items.offsets[item] : items.offsets[item + 1]
                ]
                overlaps = _compute_overlaps(
                    item_hashes, items.question_lengths[item], ngrams
                )
                has_long_ngram = len(
                    item_hashes
                ) >= LONG_NGRAM_WORDS and _shares_long_ngram(item_hashes, long_ngrams)
                matches.append(
                    (
                        *doc_key,
                        items.ids[item],
                        *overlaps,
                        round(score, 6),
                        has_long_ngram,
                    )
                )
        if matches:
            yield pa.record_batch(list(zip(*matches)), schema=MATCH_SCHEMA)


def _retrieve_candidates(
    items: _ItemIndex, hashes: np.ndarray, word_counts: np.ndarray
) -> dict[int, dict[int, float]]:
    """Map each document to its candidate items and their best question or answer score."""
    index = items.index
    ngrams, ngram_counts = hash_shingles(hashes, word_counts, NGRAM_WORDS)
    term_ids = (
        pc.index_in(pa.array(ngrams), pa.array(index.terms)).fill_null(-1).to_numpy()
    )
    matched_indices = np.flatnonzero(term_ids >= 0)
    row_term_keys = (
        parent_indices(ngram_counts)[matched_indices] * len(index.terms)
        + term_ids[matched_indices]
    )
    row_indices, query_terms = np.divmod(distinct(row_term_keys), len(index.terms))

    candidates = defaultdict(dict)
    for row, entry_id, scaled_score in search(index, row_indices, query_terms, 1):
        scores = candidates[row]
        item = int(items.entry_items[entry_id])
        scores[item] = max(
            scaled_score * float(items.thresholds[entry_id]), scores.get(item, 0)
        )
    return candidates


def _hash_ngrams(hashes: np.ndarray, ngram_size: int = NGRAM_WORDS) -> np.ndarray:
    return hash_shingles(hashes, np.array([len(hashes)]), ngram_size)[0]


def _shares_long_ngram(item_hashes: np.ndarray, doc_ngrams: np.ndarray) -> bool:
    return bool(
        (
            find_sorted(doc_ngrams, _hash_ngrams(item_hashes, LONG_NGRAM_WORDS)) >= 0
        ).any()
    )


def _compute_overlaps(
    item_hashes: np.ndarray, question_length: int, doc_ngrams: np.ndarray
) -> tuple[int, float, float]:
    """Return the count of item words in shared n-grams, and the question and answer overlap ratios."""
    is_shared = find_sorted(doc_ngrams, _hash_ngrams(item_hashes)) >= 0
    is_covered = np.convolve(is_shared, np.ones(NGRAM_WORDS))[: len(item_hashes)] > 0
    coverage_masks = np.split(is_covered, [question_length])
    return int(is_covered.sum()), *(
        float(mask.sum() / max(len(mask), 1)) for mask in coverage_masks
    )
