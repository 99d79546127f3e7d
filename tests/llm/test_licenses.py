import random
import re
from collections import Counter

import pytest

from clickloom.llm.licenses import Notice, find_notices, license_labels
from tests.llm.texts import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    read_sample_rows,
    write_corpus,
)

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def expected_exact_matches(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))
    matches = {
        i: label
        for phrase, label in LICENSE_NAMES.items()
        for i in range(len(words))
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_exact_license_names_match_brute_force(spark, sample_dir, tmp_path):
    edge_cases = [
        "MIT license mit_LICENSE, mit\n\n--license",
        "submit license; mit licenses; émit license; mit license; mit mit license license",
        "a apache license a GNU Lesser General Public License s",
    ]
    rows = [
        *read_sample_rows(sample_dir, "documents"),
        *make_edge_case_documents(),
        *enumerate(edge_cases),
    ]
    actual = license_labels(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (doc_id, *expected_exact_matches(text)) for doc_id, text in rows
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_match_offsets_refer_to_original_text(spark):
    # The typos are intentional.
    text = "Été 😀 -- ALL  rihgts\nReserved! See the MIT Licence."
    (row,) = find_notices(documents(spark, [(1, text)])).collect()
    assert [(m.label, m.edits, m.word, text[m.start : m.end]) for m in row.matches] == [
        ("rights-reserved", 2, 2, "ALL  rihgts\nReserved"),
        ("mit", 1, 7, "MIT Licence"),
    ]


def test_seed_filter_finds_all_matches_within_max_edit_distance(spark):
    phrase = "mozilla public license"
    rng = random.Random(3)
    texts = []
    for _ in range(400):
        # Corrupt the notice with up to five random edits.
        chars = list(phrase)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "l", "é", " "])
        prefix = rng.choice(["", "a ", "under the "])
        suffix = rng.choice(["", " 2"])
        texts.append("".join([prefix, *chars, suffix]))

    def min_edit_distance(words):
        spans = (
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        )
        return min(4, *(edit_distance(" ".join(span), phrase) for span in spans))

    actual = find_notices(
        documents(spark, enumerate(texts)), [Notice("mpl", phrase, 3)]
    ).collect()
    min_edits = {
        row.doc_id: min((m.edits for m in row.matches), default=4) for row in actual
    }
    assert min_edits == {
        i: min_edit_distance(text.split()) for i, text in enumerate(texts)
    }


def test_handles_empty_input_and_rejects_invalid_notice(spark):
    assert find_notices(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_notices(documents(spark, []), [Notice("gpl", "gpl", 3)])
