"""Tests for text quality metrics and for the ordering and results of the rule cascade."""

import re

from hypothesis import given
from hypothesis import strategies as st

from logwarden.llm import quality, queries
from logwarden.llm.quality import RULES, Rule, CascadeStep, TextMetrics
from tests.llm.support import collect_column, create_documents_df, generate_random_text


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [words[i : i + 8] for i in range(len(words) - 7)]
    repeated_positions = {
        i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    ]


@given(
    st.lists(
        st.sampled_from(["a a a ", "b ", "é😀", "\n", "\r", "\v", "\xa0", "\x1c", "#|"])
    )
)
def test_metrics_match_reference(fragments):
    text = "".join(fragments * 2)
    assert [
        getattr(TextMetrics(text), name) for name in quality.METRICS
    ] == reference_quality_metrics(text)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    expensive, cheap, redundant, rare, no_op = rules = [
        Rule(name, bool) for name in "abcde"
    ]
    outcome_counts = {
        (True, True, True, False, False): 30,
        (True, False, False, False, False): 20,
        (False, False, False, True, False): 5,
        (False, False, False, False, False): 45,
    }
    steps = quality.order_rules(rules, [1000, 10, 11, 20, 5], outcome_counts)
    assert [step.rule for step in steps] == [cheap, rare, expensive, no_op, redundant]
    assert [step.rejected_share for step in steps[:2]] == [30 / 100, 5 / 70]


def test_plan_cascade_measures_cost_and_selectivity(spark):
    slow_rule = Rule(
        "slow", lambda metrics: sum(range(200_000)) and metrics.n_words < 3
    )
    quick_rule = Rule("quick", lambda metrics: metrics.n_words < 2)
    docs = create_documents_df(spark, ["a", "a b", "a b c", "a b c d"] * 5)
    first, second = quality.plan_cascade(docs, [slow_rule, quick_rule])
    assert (first.rule, first.rejected_share) == (quick_rule, 1 / 4)
    assert (second.rule, second.rejected_share) == (slow_rule, 1 / 3)


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda m: not m.words),
        Rule("long", lambda m: len(m.words[0]) > 3),
    ]
    docs = create_documents_df(spark, [None, "", "abcd", "abc"])
    result_df = quality.apply_cascade(docs, [CascadeStep(rule, 0, 0) for rule in rules])
    assert collect_column(result_df, "rejected_by") == ["empty", "empty", "long", None]


def test_rules_reject_low_quality_texts_regardless_of_order(spark):
    words = generate_random_text(1, 60).split()
    low_quality_texts = {
        "few_words": "too short",
        "repeated_words": " ".join(words[:15] * 3),
        "repeated_lines": "\n".join(f"{word}\nread more" for word in words),
        "many_symbols": " ## ".join(words),
        "odd_word_length": " ".join(word * 6 for word in words),
        "many_exclamations": "! ".join(words),
        "mostly_capitals": " ".join(words).upper(),
        "few_letters": " ".join(map(str, range(1000, 1060))),
        "one_word_dominates": " buy ".join(words),
        "mostly_bullets": "\n- ".join(words),
        "many_cut_off_lines": "...\n".join(words),
    }
    assert all(
        rule.rejects(TextMetrics(low_quality_texts[rule.name])) for rule in RULES
    )
    docs = create_documents_df(spark, [" ".join(words), *low_quality_texts.values()])
    cascade = quality.plan_cascade(docs)
    for steps in (cascade, cascade[::-1]):
        assert collect_column(quality.apply_cascade(docs, steps), "kept") == [True] + [
            False
        ] * len(low_quality_texts)


def test_filter_results_agree_with_quality_labels(spark, sample):
    labels = queries.read_table(spark, sample, "labels")
    rows = queries.quality_rules(spark, sample).join(labels, "doc_id").collect()
    assert not any(row.kept and row.base_failed for row in rows)
    base_passed_rows = [row for row in rows if not row.base_failed]
    assert sum(row.kept == bool(row.quality) for row in base_passed_rows) >= 0.98 * len(
        base_passed_rows
    )
