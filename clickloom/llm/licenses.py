"""Detect short license notices with fuzzy matching that tolerates typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so any match contains at least one exactly.
An Aho-Corasick automaton finds all seeds in one pass, and fuzzy matching runs only around the hits.
Texts are normalized to lowercase words, so case, punctuation and line breaks don't count as edits.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    length,
    lit,
    size,
    sort_array,
    to_json,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.arrays import iter_chunks
from clickloom.llm.corpus import doc_id, read_table, text_or_empty

# A word is a run of digits, ASCII letters and non-ASCII characters.
WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

MATCH_TYPE = pa.struct(
    {"label": pa.string(), "phrase": pa.string()}
    | dict.fromkeys(["edits", "word", "start", "end"], pa.int64())
)
SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(MATCH_TYPE)}
)


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# The plain names of the three most common licenses.
LICENSE_NAMES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
)

# The names above, plus other license names and the opening words of well-known notices.
NOTICES = (
    *LICENSE_NAMES,
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("apache", "licensed under the apache license", 3),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "bsd license", 0),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("creative-commons", "creative commons attribution", 3),
    Notice("creative-commons", "licensed under cc by", 2),
    Notice("non-commercial", "cc by nc", 0),
    Notice("non-commercial", "attribution noncommercial", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("rights-reserved", "all rights reserved", 2),
)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan each row for notices and return `doc_id`, `n_words` and `matches` ordered by position.

    Matches cover whole words. Each has the notice's `label` and `phrase`, the edit distance
    (`edits`), the index of its first `word`, and its [`start`, `end`) span in code points of the
    original text. Positions are zero-based. When matches of the same notice overlap, the one with
    the fewest edits is kept, with ties going to the earliest. Null text is treated as empty, null
    ids and duplicate rows are scanned normally, and extra columns are ignored.
    """
    if any(
        len(_normalize_text(notice.phrase.encode())) - 2 <= notice.max_edits
        for notice in notices
    ):
        raise ValueError("A notice must be longer than the edits that it allows")

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _NoticeScanner(notices)
        for chunk in iter_chunks(batches):
            texts = chunk["text"].cast(pa.large_binary()).to_pylist()
            yield pa.record_batch(
                [chunk["doc_id"], *zip(*map(scanner.scan, texts))], schema=SCAN_SCHEMA
            )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        scan_batches, from_arrow_schema(SCAN_SCHEMA)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of exact `LICENSE_NAMES` matches.

    `score` is the best match's similarity (1 - edits / phrase length), or 0 if nothing matches.
    """
    license_names = [notice.phrase for notice in LICENSE_NAMES]
    scanned = find_notices(read_table(spark, data_dir, "documents")).withColumn(
        "exact",
        F.filter(
            "matches",
            lambda match: (match.edits == 0) & match.phrase.isin(license_names),
        ),
    )
    similarities = transform(
        "matches", lambda match: 1 - match.edits / length(match.phrase)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("exact").cast("bigint").alias("n_base"),
        array_min("exact.word").alias("first_word"),
        array_max("exact.word").alias("last_word"),
        _join_labels("exact.label").alias("base_labels"),
        _join_labels("matches.label").alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        to_json("matches").alias("spans"),
    )


class _NoticeScanner:
    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.phrases = [
            _normalize_text(notice.phrase.encode())[1:-1] for notice in notices
        ]
        self.patterns = []
        self.seeds = ahocorasick.Automaton()
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self.phrases)):
            fuzzy_pattern = (
                f"(?<= )(?:{regex.escape(phrase)}){{e<={notice.max_edits}}}(?= )"
            )
            self.patterns.append(regex.compile(fuzzy_pattern, regex.BESTMATCH))
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = phrase[start:end]
                self.seeds.add_word(
                    seed, [*self.seeds.get(seed, []), (notice_idx, end)]
                )
        self.seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        candidates = defaultdict(set)
        for hit_end, seed_entries in self.seeds.iter(normalized):
            for notice_idx, seed_end in seed_entries:
                candidates[notice_idx].add(hit_end + 1 - seed_end)
        verified_matches = sorted(
            (*match, notice_idx)
            for notice_idx, candidate_starts in candidates.items()
            for match in self._verify(normalized, notice_idx, candidate_starts)
        )

        word_spans = (
            [word.span() for word in WORD_PATTERN.finditer(_decode(text))]
            if verified_matches
            else []
        )
        matches, first_word, cursor = [], -1, 0
        for start, end, edits, notice_idx in verified_matches:
            first_word = first_word + normalized.count(" ", cursor, start)
            cursor = start
            last_word = first_word + normalized.count(" ", start, end)
            label, phrase, _ = self.notices[notice_idx]
            matches.append(
                (
                    label,
                    phrase,
                    edits,
                    first_word,
                    word_spans[first_word][0],
                    word_spans[last_word][1],
                )
            )
        return normalized.count(" ") - 1, matches

    def _verify(
        self, normalized: str, notice_idx: int, candidate_starts: set[int]
    ) -> list[tuple[int, int, int]]:
        """Return (start, end, edits) for a notice's non-overlapping matches near `candidate_starts`."""
        phrase = self.phrases[notice_idx]
        margin = self.notices[notice_idx].max_edits + 1
        matches = set()
        for candidate_start in candidate_starts:
            window_start = max(candidate_start - margin, 0)
            if match := self.patterns[notice_idx].search(
                normalized[window_start : candidate_start + len(phrase) + margin]
            ):
                matches.add(
                    (
                        sum(match.fuzzy_counts),
                        window_start + match.start(),
                        window_start + match.end(),
                    )
                )

        non_overlapping, covered_offsets = [], set()
        for edits, start, end in sorted(matches):
            if covered_offsets.isdisjoint(range(start, end)):
                covered_offsets.update(range(start, end))
                non_overlapping.append((start, end, edits))
        return non_overlapping


def _normalize_text(text: bytes) -> str:
    """Lowercase the words, join them with single spaces and pad both ends with a space."""
    return _decode(b" ".join([b"", *text.translate(NORMALIZATION_TABLE).split(), b""]))


def _decode(text: bytes) -> str:
    return text.decode(errors="replace")


def _join_labels(labels_col: str) -> Column:
    return array_join(sort_array(array_distinct(labels_col)), ",")
