"""Heuristic quality rules, run as a short-circuit cascade.

A document is kept unless a rule rejects it, so rule order affects only the cost. Rules are profiled
on a sample to measure their cost and which documents they reject, then run in descending order of
rejections per unit cost. Evaluation stops at a document's first rejection and needs no shuffle.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from clickloom.llm.arrays import iter_chunks
from clickloom.llm.corpus import doc_id, read_table, text_or_empty
from clickloom.llm.words import WHITESPACE

SAMPLE_SIZE = 2000
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# UTF-8 byte classes. Every code point has exactly one non-continuation byte.
SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
DIGITS_AND_PUNCTUATION = bytes(
    byte for byte in range(0x21, 0x7F) if not chr(byte).isalpha()
)


class TextMetrics(dict):
    """Metrics for one UTF-8 `text`, computed lazily and cached on first access."""

    def __missing__(self, name: str):
        self[name] = METRIC_FUNCTIONS[name](self)
        return self[name]


def _count_bytes(text: bytes, byte_class: bytes) -> int:
    return len(text) - len(text.translate(None, byte_class))


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    ngrams = list(zip(*(words[shift:] for shift in range(WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    covered = end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            covered += start + WINDOW_WORDS - max(start, end)
            end = start + WINDOW_WORDS
    return covered


METRIC_FUNCTIONS: dict[str, Callable[[TextMetrics], object]] = {
    "words": lambda m: m["text"].split(),
    "lines": lambda m: [line for line in m["text"].split(b"\n") if line.strip()],
    "n_words": lambda m: len(m["words"]),
    "word_chars": lambda m: len(
        m["text"].translate(None, WHITESPACE.encode() + UTF8_CONTINUATION_BYTES)
    ),
    "n_symbols": lambda m: _count_bytes(m["text"], SYMBOLS),
    "n_upper": lambda m: _count_bytes(m["text"], UPPER_CASE),
    "n_letter_words": lambda m: len(
        m["text"].translate(None, DIGITS_AND_PUNCTUATION).split()
    ),
    "n_dup_lines": lambda m: len(m["lines"]) - len(set(m["lines"])),
    "dup_line_bytes": lambda m: sum(map(len, m["lines"]))
    - sum(map(len, set(m["lines"]))),
    "n_repeat_words": lambda m: _count_repeated_words(m["words"]),
    "n_top_word": lambda m: max(Counter(m["words"]).values(), default=0),
}


class Rule(NamedTuple):
    """A named rejection predicate over text metrics."""

    name: str
    rejects: Callable[[TextMetrics], bool]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < MIN_WORDS)
REPEATED_PHRASES = Rule(
    "repeated_phrases",
    lambda m: 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"],
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("many_symbols", lambda m: m["n_symbols"] > 0.1 * m["n_words"]),
    Rule("upper_case", lambda m: m["n_upper"] > 0.4 * m["word_chars"]),
    Rule(
        "odd_word_length",
        lambda m: not 2 * m["n_words"] <= m["word_chars"] <= 15 * m["n_words"],
    ),
    Rule("few_letters", lambda m: m["n_letter_words"] < 0.7 * m["n_words"]),
    Rule("repeated_lines", lambda m: m["dup_line_bytes"] > 0.3 * len(m["text"])),
    Rule("one_word_dominates", lambda m: m["n_top_word"] > 0.5 * m["n_words"]),
)


class RuleProfile(NamedTuple):
    """Sample statistics: total cost per rule and document count per set of failed rules."""

    costs: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    precomputed_metrics: Sequence[str],
    sample_size: int,
) -> RuleProfile:
    """Profile each rule on about `sample_size` documents. `precomputed_metrics` are not timed."""

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            failed, costs = zip(
                *(
                    _time_rules(rules, m)
                    for m in _iter_metrics(batch, precomputed_metrics)
                )
            )
            failed_names = pa.array(failed, pa.list_(pa.string()))
            yield pa.record_batch({"failed": failed_names, "costs": costs})

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    total_costs = array(*(F.sum(col("costs")[i]) for i in range(len(rules))))
    groups = (
        docs.select(text_or_empty())
        .sample(fraction, seed=0)
        .mapInArrow(profile_batches, "failed array<string>, costs array<bigint>")
        .groupBy("failed")
        .agg(count("*").alias("documents"), total_costs.alias("costs"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(group.costs[i] for group in groups)
            for i, rule in enumerate(rules)
        },
        {frozenset(group.failed): group.documents for group in groups},
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Order rules greedily by rejections per unit cost among documents that pass earlier rules."""
    ordered, remaining, passing = [], list(rules), dict(profile.outcomes)

    def score_rule(rule: Rule) -> tuple[float, float]:
        cost = max(profile.costs[rule.name], 1)
        return (
            sum(n for failed, n in passing.items() if rule.name in failed) / cost,
            -cost,
        )

    while remaining:
        best = max(remaining, key=score_rule)
        remaining.remove(best)
        ordered.append(best)
        passing = {
            failed: n for failed, n in passing.items() if best.name not in failed
        }
    return ordered


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return `doc_id`, the metrics named in `report`, `kept` and `rejected_by` for each row.

    `rejected_by` is the first failing rule in the cascade. If several rules would fail, it depends
    on the profiled order; `kept` never does. Null text is treated as empty and therefore too short.
    Null IDs and duplicate rows are evaluated normally, and extra columns are ignored.
    """
    cascade = order_rules(rules, profile_rules(docs, rules, report, sample_size))

    def evaluate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            metric_values = {name: [] for name in report}
            reasons = []
            for metrics in _iter_metrics(batch, report):
                for name in report:
                    metric_values[name].append(metrics[name])
                reasons.append(
                    next((r.name for r in cascade if r.rejects(metrics)), None)
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **metric_values,
                    "rejected_by": pa.array(reasons, pa.string()),
                }
            )

    fields = [*(f"{name} bigint" for name in ("doc_id", *report)), "rejected_by string"]
    evaluated = docs.select(doc_id(), text_or_empty()).mapInArrow(
        evaluate_batches, ", ".join(fields)
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails a base rule, and whether it is kept."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_rules(
        read_table(spark, data_dir, "documents"), report=metric_names
    )
    base_failed = TOO_SHORT.rejects(evaluated) | REPEATED_PHRASES.rejects(evaluated)
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def _iter_metrics(
    batch: pa.RecordBatch, metric_names: Sequence[str]
) -> Iterator[TextMetrics]:
    for text in batch["text"].cast(pa.large_binary()).to_pylist():
        metrics = TextMetrics(text=text)
        metrics.update({name: metrics[name] for name in metric_names})
        yield metrics


def _time_rules(
    rules: Sequence[Rule], precomputed: TextMetrics
) -> tuple[list[str], list[int]]:
    failed, costs = [], []
    for rule in rules:
        metrics = TextMetrics(precomputed)
        start_ns = time.perf_counter_ns()
        if rule.rejects(metrics):
            failed.append(rule.name)
        costs.append(time.perf_counter_ns() - start_ns)
    return failed, costs
