from collections import Counter

from clickloom.llm.quality_rules import (
    RULES,
    Rule,
    RuleProfile,
    apply_rules,
    order_rules,
    profile_rules,
    quality_rule_verdicts,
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


def base_counts(text):
    words = tokenize_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_brute_force(spark, sample_dir, tmp_path):
    rows = [
        *read_sample_rows(sample_dir, "documents"),
        *make_edge_case_documents(),
        (1, "a a a a a a\n \n \nb\nb"),
    ]
    verdicts = quality_rule_verdicts(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert Counter(row[:-1] for row in verdicts) == Counter(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_each_rule_rejects_expected_document_regardless_of_order(spark):
    text_gen = TextGenerator(1)
    words = text_gen.rare[:60]
    line = "".join(text_gen.rare[100:130])
    texts_by_reason = {
        None: text_gen.text(60),
        "too_short": text_gen.text(9),
        "repeated_phrases": " ".join(words + words[:10]),
        "many_symbols": "# ".join(words),
        "upper_case": " ".join(words).upper(),
        "odd_word_length": " ".join(3 * word for word in words),
        "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(words)),
        "repeated_lines": "\n".join(
            f"{line}\n{' '.join(words[i::3])}" for i in range(3)
        ),
        "one_word_dominates": " buy buy ".join(words),
    }
    docs_df = documents(spark, enumerate(texts_by_reason.values()))
    expected = Counter(
        (i, reason, reason is None) for i, reason in enumerate(texts_by_reason)
    )
    assert (
        collect_multiset(apply_rules(docs_df))
        == collect_multiset(apply_rules(docs_df, RULES[::-1], sample_size=0))
        == expected
    )


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("slow", "shadowed", "idle", "cheap")]
    profile = RuleProfile(
        {"slow": 100, "shadowed": 11, "idle": 5, "cheap": 10},
        {
            frozenset(["cheap", "shadowed"]): 30,
            frozenset(["slow"]): 50,
            frozenset(): 20,
        },
    )
    ordered = [rule.name for rule in order_rules(rules, profile)]
    assert ordered == ["cheap", "slow", "idle", "shadowed"]


def test_cheaper_rule_runs_first_when_rejections_are_identical(spark):
    rules = [
        Rule("costly", lambda m: sum(range(500_000)) > 0),
        Rule("cheap", lambda m: True),
    ]
    docs_df = documents(spark, [(i, "text") for i in range(20)])
    assert profile_rules(docs_df, rules, [], 100).outcomes == {
        frozenset(["costly", "cheap"]): 20
    }
    assert {row.rejected_by for row in apply_rules(docs_df, rules).collect()} == {
        "cheap"
    }


def test_verdicts_agree_with_quality_labels(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels"))
    verdicts = (
        quality_rule_verdicts(spark, sample_dir).filter("n_words >= 10").collect()
    )
    confusion_matrix = Counter((labels.get(row.doc_id), row.kept) for row in verdicts)
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_empty_table(spark):
    assert apply_rules(documents(spark, [])).isEmpty()
