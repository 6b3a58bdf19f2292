"""Tests for the quality rule cascade: metrics, thresholds, rule ordering and short-circuiting."""

from time import sleep

import pytest

from payledger.llm import text_measures as m
from payledger.llm.quality_rules import (
    RULES,
    Rule,
    Step,
    apply_quality_rules,
    plan_cascade,
)
from payledger.llm.queries import quality_verdicts
from payledger.llm.text_measures import Text
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    numbered_words,
    make_prose,
    with_clashing_columns,
    words,
)

PASSAGE = numbered_words("word", 1, 15)

# Synthetic (accepted, rejected) texts on either side of each rule's threshold.
BOUNDARY_CASES = {
    "too_short": (make_prose(0, 20), make_prose(0, 19)),
    "repeated_passages": (
        f"{PASSAGE} {numbered_words('other', 1, 70)} {PASSAGE}",
        f"{PASSAGE} {numbered_words('other', 1, 69)} {PASSAGE}",
    ),
    "repeated_lines": ("a\nb\na\n\n\nb", "a\nb\na\nb\na"),
    "stuttering": ("a a b b", "a a a b b"),
    "many_symbols": ("a b c d |", "a b c |"),
    "short_words": ("ab cd", "ab c"),
    "long_words": ("é" * 15, "é" * 16),
    "few_letters": ("aé 12", "aé 123"),
    "shouting": ("ABcd", "ABCde"),
    "abusive": (
        "Take the trash out, said the clownfish.",
        "You IDIOT, you worthless-one!",
    ),
}


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_rule_threshold_boundaries(rule):
    assert [
        rule.rejects(Text(text.encode())) for text in BOUNDARY_CASES[rule.name]
    ] == [False, True]


def test_text_metrics_match_expected_values():
    text = Text("é\u00a0b <c>\n \nx\r\nx\nx\n \n".encode())
    assert [text[metric] for metric in (m.n_words, m.word_chars, m.n_symbols)] == [
        5,
        9,
        2,
    ]
    assert text[m.n_dup_lines] == 1
    assert [m.n_repeat_words(Text(b"a " * count)) for count in (0, 8, 9, 30)] == [
        0,
        0,
        9,
        30,
    ]


def test_rules_are_ordered_by_conditional_rejection_rate_per_cost(spark):
    def make_rule(name: str, seconds: float, rejected_lengths: range) -> Rule:
        return Rule(
            name, lambda text: sleep(seconds) or len(text.words) in rejected_lengths
        )

    rules = [
        make_rule("never", 0.002, range(0)),
        make_rule("dear", 0.1, range(12, 20)),
        make_rule("covered", 0.01, range(9)),
        make_rule("cheap", 0.002, range(10)),
    ]
    docs = make_corpus(spark, [(n, " ".join(words(n, n))) for n in range(20)])
    cascade = [(step.rule.name, step.selectivity) for step in plan_cascade(docs, rules)]
    assert cascade == [("cheap", 0.5), ("dear", 0.8), ("never", 0.0), ("covered", 0.0)]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda text: not text.words),
        Rule("x", lambda t: 1 / len(t.words) > 1),
    ]
    result = apply_quality_rules(
        make_corpus(spark, [(1, ""), (2, "word")]), [Step(r, 0, 0) for r in rules]
    )
    assert sorted(result.collect()) == [
        (1, "", "empty", False),
        (2, "word", None, True),
    ]


def test_edge_case_filtering_is_independent_of_rule_order(spark):
    docs = with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS), "kept", "trials")
    cascade = plan_cascade(docs)
    for steps in (cascade, cascade[::-1]):
        rows = apply_quality_rules(docs, steps, [m.n_words]).collect()
        assert_extra_columns_preserved(rows)
        assert len(rows) == len(EDGE_CASE_ROWS)
        assert all(row.kept == (row.n_words >= 60) for row in rows)


def test_filtering_agrees_with_sample_corpus_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = quality_verdicts(spark, str(data_dir)).join(labels, "doc_id").collect()
    assert not any(row.kept for row in rows if row.base_failed)
    clean = [
        row.kept
        for row in rows
        if row.quality and not row.toxic and not row.base_failed
    ]
    low_quality = [row.kept for row in rows if not row.quality]
    assert sum(clean) > 0.99 * len(clean) and sum(low_quality) < 0.05 * len(low_quality)


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus(spark, [])
    assert apply_quality_rules(docs, plan_cascade(docs)).count() == 0
