from collections import Counter
from itertools import combinations
from string import ascii_lowercase

from clickloom.llm import line_dedup
from clickloom.llm.line_dedup import dedupe_lines, remove_duplicate_lines
from tests.llm.texts import (
    TextGenerator,
    collect_multiset,
    find_components,
    documents,
    make_edge_case_documents,
)


def shingle_set(line):
    return {line[i : i + 10] for i in range(max(len(line) - 9, 1))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def brute_force_dedup(rows):
    shingles = {
        (doc_id, line_no): shingle_set(line.strip())
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
        if line.strip()
    }
    edges = (
        pair
        for pair in combinations(shingles, 2)
        if jaccard(*map(shingles.get, pair)) >= 0.8
    )
    removed = {
        node for node, root in find_components(shingles, edges).items() if node != root
    }
    for doc_id, text in rows:
        retained = (
            line
            for i, line in enumerate(text.split("\n"))
            if (doc_id, i) not in removed
        )
        counts = (
            sum(line_doc_id == doc_id for line_doc_id, _ in keys)
            for keys in (shingles, removed)
        )
        yield doc_id, "\n".join(retained), *counts


def test_dedup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BUCKET_PART_LINES", 8)
    text_gen = TextGenerator(8)
    original = text_gen.text(60)
    chain = [text_gen.text(60)]
    for _ in range(30):
        chain.append(text_gen.edited(chain[-1], 1))

    # Variants too dissimilar to match the original, each with its own near-duplicate.
    dissimilar = [text_gen.edited(original, 5) for _ in range(40)]
    lines = [
        *[original] * 20,
        *chain,
        *dissimilar,
        *(line + "s" for line in dissimilar),
    ]
    lines += [text_gen.edited(original, 1) for _ in range(40)] + [
        text_gen.text(9) for _ in range(60)
    ]
    lines += ["Menu", " Menu\r", "menu", "Menus", "", "", " \t", "ab " * 40, "ab " * 90]

    # Repetitive lines, which have far fewer distinct shingles than characters.
    phrases = [text_gen.text(20) for _ in range(20)]
    lines += [
        f"{text_gen.edited(line, edits)} " * 5
        for line in phrases
        for edits in (0, 1, 2)
    ]
    text_gen.random.shuffle(lines)
    rows = [(50 - i, "\n".join(lines[i::40])) for i in range(40)]
    assert collect_multiset(dedupe_lines(documents(spark, rows))) == Counter(
        brute_force_dedup(rows)
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    text_gen, above, below = TextGenerator(9), [], []
    while min(len(above), len(below)) < 500:
        line = text_gen.text(text_gen.random.randrange(15, 90))
        variant = text_gen.edited(line, 1 + len(line) // 200)
        similarity = jaccard(shingle_set(line), shingle_set(variant))
        if 0.77 < similarity < 0.83:
            (above if similarity >= 0.8 else below).append(f"{line}\n{variant}")
    deduped_df = dedupe_lines(documents(spark, enumerate(above[:500] + below[:500])))
    affected_ids = {row.doc_id for row in deduped_df.filter("n_removed > 0").collect()}
    assert max(affected_ids) < 500 and len(affected_ids) >= 495


def test_high_recall_for_short_lines_just_above_threshold(spark):
    # Generate lines of random letters, each paired with a truncated copy.
    rng, pairs = TextGenerator(11).random, []
    for length, trim in [(14, 1), (19, 2), (24, 3), (30, 4)] * 1000:
        line = "".join(rng.choices(ascii_lowercase, k=length))
        assert 0.8 <= jaccard(shingle_set(line), shingle_set(line[:-trim])) < 0.81
        pairs.append(f"{line}\n{line[:-trim]}")
    deduped_df = dedupe_lines(documents(spark, enumerate(pairs)))
    misses_by_length = Counter(
        row.text.index("\n") for row in deduped_df.filter("n_removed = 0").collect()
    )
    assert max(misses_by_length.values(), default=0) <= 10, misses_by_length


def test_preserves_edge_case_columns_and_drops_emptied_documents(spark):
    edge_cases = make_edge_case_documents()
    duplicates = [
        (9500, f"\n{edge_cases[5][1]}\n"),
        (None, edge_cases[7][1]),
        (9501, f"{edge_cases[5][1]}\nOwn line"),
    ]
    deduped_df = remove_duplicate_lines(documents(spark, [*duplicates, *edge_cases]))
    assert collect_multiset(deduped_df) == collect_multiset(
        documents(spark, {*edge_cases, (9501, "Own line")})
    )


def test_handles_very_long_lines_and_high_line_counts(spark):
    text_gen = TextGenerator(10)
    long_line = text_gen.text(200_000)
    many_lines = "\n".join(map(str, range(50_000)))
    docs_df = documents(
        spark,
        enumerate(
            [
                long_line,
                text_gen.edited(long_line, 50),
                many_lines,
                f"{many_lines}\nend",
            ]
        ),
    )
    deduped_df = dedupe_lines(docs_df).selectExpr("doc_id", "length(text)", "n_removed")
    expected = [
        (0, len(long_line), 0),
        (1, 0, 1),
        (2, len(many_lines), 0),
        (3, 3, 50_000),
    ]
    assert collect_multiset(deduped_df) == Counter(expected)


def test_empty_table(spark):
    assert dedupe_lines(documents(spark, [])).isEmpty()
