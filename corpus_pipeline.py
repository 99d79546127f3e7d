"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickloom.llm.classifier import filter_by_quality, fit_quality_scorer
from clickloom.llm.corpus import read_table, workspace
from clickloom.llm.decontamination import remove_contaminated, split_items
from clickloom.llm.jaccard_join import keep_one_per_group
from clickloom.llm.line_dedup import remove_duplicate_lines
from clickloom.llm.packing import pack_documents
from clickloom.sources.folders import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or fail the classifier trained on the labels in `sf_dir`."""
    return filter_by_quality(docs, fit_quality_scorer(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first, and drop duplicate rows and documents with no lines left.

    `n_chars` is recomputed. Null and blank texts pass through unchanged.
    """
    return remove_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles. Texts with no words are kept."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in `sf_dir`. Null texts are kept."""
    return remove_contaminated(
        docs, split_items(read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each output on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(docs)
