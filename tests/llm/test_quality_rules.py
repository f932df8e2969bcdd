"""Tests for the quality rule cascade: text metrics against reference counts, and rule ordering."""

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from wearcast.llm import jobs
from wearcast.llm import text_measures as measures
from wearcast.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    order_rules,
    plan_cascade,
    run_rules,
)
from wearcast.llm.words import Words

CLEAN_TEXT = generate_text(random.Random(0), 80)
# One synthetic failing text per rule.
FAILING_TEXTS = {
    "too_short": " ".join(CLEAN_TEXT.split()[:49]),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "odd_word_length": CLEAN_TEXT.replace(" ", "abcdefghijkl "),
    "symbols": CLEAN_TEXT.replace(" ", "# ", 9),
    "repeated_lines": CLEAN_TEXT + "\nagain" * 4,
    "few_letters": CLEAN_TEXT + "".join(f" {number}" for number in range(21)),
    "shouting": CLEAN_TEXT.upper(),
    "one_word_prevails": CLEAN_TEXT.replace(" ", " buy ", 40),
}


def reference_text_stats(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_capital_words": sum(word.encode().isupper() for word in words),
        "n_letterless_words": sum(
            word.isascii() and word.upper() == word.lower() for word in words
        ),
    }


@settings(deadline=None)
@given(st.lists(st.text("aB#é😀   \n\n\r ", max_size=40), max_size=6))
def test_text_metrics_match_reference_counts(texts):
    words = Words(pa.array(["skipped", *texts])[1:])

    for name in reference_text_stats(""):
        assert getattr(measures, name)(words).tolist() == [
            reference_text_stats(text)[name] for text in texts
        ]


def test_results_are_independent_of_rule_order():
    texts = pa.array([CLEAN_TEXT, *FAILING_TEXTS.values()])

    for leading_rules in permutations(DEFAULT_RULES, 2):
        rules = [
            *leading_rules,
            *(rule for rule in DEFAULT_RULES if rule not in leading_rules),
        ]
        assert run_rules(rules, (), texts)["rejected_by"].to_pylist() == [
            None,
            *FAILING_TEXTS,
        ]


def test_rejected_texts_skip_remaining_rules():
    evaluated_texts = []

    def spy(words: Words):
        evaluated_texts.extend(words.texts.to_pylist())
        return words.counts

    run_rules(
        [DEFAULT_RULES[0], Rule("spy", spy)], (), pa.array(["short", CLEAN_TEXT, ""])
    )
    assert evaluated_texts == [CLEAN_TEXT]


def test_orders_rules_by_marginal_rejection_rate_per_cost():
    metrics = (
        measures.n_top_word,
        measures.n_symbols,
        measures.n_words,
        measures.n_words,
    )
    rules = list(
        map(Rule, ("dear", "overlapping", "cheap", "free after cheap"), metrics)
    )
    outcome_counts = {
        frozenset({0}): 50,
        frozenset({1, 2}): 20,
        frozenset({3}): 1,
        frozenset(): 29,
    }
    steps = order_rules(
        rules, (), {"n_top_word": 10, "n_symbols": 2, "n_words": 1}, outcome_counts
    )

    assert [(step.rule.name, step.rejection, step.cost) for step in steps] == [
        ("cheap", 20 / 100, 1),
        ("free after cheap", 1 / 80, 0),
        ("dear", 50 / 79, 10),
        ("overlapping", 0, 2),
    ]


def test_plan_cascade_puts_most_selective_rule_first(spark):
    docs_df = documents(spark, enumerate([CLEAN_TEXT, FAILING_TEXTS["shouting"]] * 100))
    cascade = plan_cascade(docs_df, sample_rows=80)

    assert (
        cascade.steps[0].rule.name == "shouting"
        and 0.3 < cascade.steps[0].rejection < 0.7
    )
    assert (
        cascade.select(docs_df).collect() == docs_df.filter("doc_id % 2 = 0").collect()
    )
    assert (
        tuple(step.rule for step in plan_cascade(documents(spark, [])).steps)
        == DEFAULT_RULES
    )


def test_rule_verdicts_job_handles_edge_cases(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT,
        *EDGE_CASE_TEXTS,
        *FAILING_TEXTS.values(),
        "a b c " * 300_000,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")

    for text, row in zip(
        texts, sorted(jobs.rule_verdicts(spark, str(tmp_path)).collect()), strict=True
    ):
        assert row[1:6] == tuple(reference_text_stats(text).values())[:5]
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (text == CLEAN_TEXT)
