"""Heuristic quality rules, run as a short-circuit cascade.

A document is kept if it passes every rule, so rule order affects only the cost of filtering. Each
rule's cost and rejection rate are profiled on a sample. The cascade runs the rules with the highest
rejection rate per unit cost first, and evaluates later rules only on the remaining documents.
"""

import math
import time
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm import text_measures as measures
from wearcast.llm.arrays import apply_in_slices, iter_slices
from wearcast.llm.frames import sanitize_text
from wearcast.llm.text_measures import Measure
from wearcast.llm.words import Words

SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A check that a text's ``measure`` is between ``low`` and ``high``, inclusive.

    If ``per`` is set, the bounds are percentages of that measure; texts where it is 0 always pass.
    """

    name: str
    measure: Measure
    per: Measure | None = None
    low: float = -math.inf
    high: float = math.inf

    @property
    def needs(self) -> set[Measure]:
        return {self.measure, self.per} - {None}

    def rejects(self, values: Mapping[Measure, np.ndarray]) -> np.ndarray:
        value = values[self.measure]
        if self.per is not None:
            denominator = values[self.per]
            value = np.divide(
                100 * value,
                denominator,
                out=np.full(len(denominator), np.nan),
                where=denominator != 0,
            )
        return (value < self.low) | (value > self.high)


TOO_SHORT = Rule("too_short", measures.n_words, low=50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", measures.n_repeat_words, measures.n_words, high=50
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("odd_word_length", measures.word_chars, measures.n_words, low=200, high=1200),
    Rule("symbols", measures.n_symbols, measures.n_words, high=10),
    Rule("repeated_lines", measures.n_dup_lines, measures.n_lines, high=50),
    Rule("few_letters", measures.n_letterless_words, measures.n_words, high=20),
    Rule("shouting", measures.n_capital_words, measures.n_words, high=50),
    Rule("one_word_prevails", measures.n_top_word, measures.n_words, high=30),
)


@dataclass(frozen=True)
class Step:
    """A rule and its profiling statistics on the sampled documents that passed all earlier steps.

    Attributes:
        rejection: the fraction of those documents that the rule rejects.
        cost: CPU seconds per document, excluding measures that have already been computed.
    """

    rule: Rule
    rejection: float
    cost: float


@dataclass(frozen=True)
class Cascade:
    """Rules in execution order, and the measures to report for every document."""

    steps: tuple[Step, ...]
    reported: tuple[Measure, ...] = ()

    def judge(self, text: Column | str) -> Column:
        """Evaluate the full text and return its reported measures, ``kept`` and ``rejected_by``.

        ``rejected_by`` names the first failed rule, if any, and is the only field that depends on
        rule order. A null text is treated as empty, so all its measures are 0. Identical texts get
        identical results.
        """
        evaluate_slice = partial(
            run_rules, [step.rule for step in self.steps], self.reported
        )
        fields = "".join(f"{measure.__name__} bigint, " for measure in self.reported)

        @F.arrow_udf(fields + "kept boolean, rejected_by string")
        def apply_rules(texts: pa.Array) -> pa.Array:
            return apply_in_slices(evaluate_slice, texts)

        return apply_rules(sanitize_text(text))

    def select(self, documents: DataFrame) -> DataFrame:
        """Filter to rows that pass every rule, keeping all columns."""
        return documents.filter(self.judge("text")["kept"])


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    reported: Sequence[Measure] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> Cascade:
    """Profile the rules on about ``sample_rows`` documents and order by rejection rate per cost.

    The ``reported`` measures are computed for every document anyway, so they add no cost to a rule.
    The sample never affects which documents are kept. Empty input leaves the rule order unchanged.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample = (
        documents.select("text")
        .sample(fraction=fraction, seed=0)
        .select(sanitize_text("text"))
    )
    profile = (
        sample.mapInArrow(
            partial(_try_rules, rules), "measure string, failed array<int>, n double"
        )
        .groupBy("measure", "failed")
        .sum("n")
        .collect()
    )
    outcome_counts = {
        frozenset(failed): n for measure, failed, n in profile if measure is None
    }
    n_sampled = max(sum(outcome_counts.values()), 1)
    costs = {
        measure: seconds / n_sampled
        for measure, _, seconds in profile
        if measure is not None
    }
    return Cascade(order_rules(rules, reported, costs, outcome_counts), tuple(reported))


def order_rules(
    rules: Sequence[Rule],
    computed_measures: Iterable[Measure],
    costs: Mapping[str, float],
    outcome_counts: Mapping[frozenset[int], float],
) -> tuple[Step, ...]:
    """Order the rules greedily by rejection rate per unit cost on the remaining documents.

    ``costs`` is keyed by measure name. ``outcome_counts`` holds the document count for each set of
    failed rules, which shows when an earlier rule makes a later one redundant.
    """
    computed_measures, pending_rules, steps = (
        set(computed_measures),
        dict(enumerate(rules)),
        [],
    )
    while pending_rules:
        n_remaining = max(sum(outcome_counts.values()), 1)
        candidates = {
            index: Step(
                rule,
                sum(n for failed, n in outcome_counts.items() if index in failed)
                / n_remaining,
                sum(
                    costs.get(measure.__name__, 0)
                    for measure in rule.needs - computed_measures
                ),
            )
            for index, rule in pending_rules.items()
        }
        best = max(candidates, key=lambda index: _step_priority(candidates[index]))
        steps.append(candidates[best])
        computed_measures |= pending_rules.pop(best).needs
        outcome_counts = {
            failed: n for failed, n in outcome_counts.items() if best not in failed
        }
    return tuple(steps)


def run_rules(
    rules: Sequence[Rule], reported: Sequence[Measure], texts: pa.Array
) -> dict:
    """Compute the output columns of ``Cascade.judge`` for a slice of texts."""
    words, remaining = Words(texts), np.arange(len(texts))
    values = {measure: measure(words) for measure in reported}
    columns = {measure.__name__: values[measure] for measure in reported}
    first_failed = np.full(len(texts), len(rules))
    for index, rule in enumerate(rules):
        for measure in rule.needs - values.keys():
            if len(words.texts) > len(remaining):
                words = Words(texts.take(remaining))
            values[measure] = measure(words)
        rejected = rule.rejects(values)
        first_failed[remaining[rejected]] = index
        remaining = remaining[~rejected]
        values = {measure: value[~rejected] for measure, value in values.items()}
    names = pa.array([*(rule.name for rule in rules), None], pa.string())
    return columns | {
        "kept": first_failed == len(rules),
        "rejected_by": names.take(first_failed),
    }


def _step_priority(step: Step) -> tuple[float, float]:
    return (step.rejection / step.cost if step.cost else math.inf), -step.cost


def _try_rules(
    rules: Sequence[Rule], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the CPU seconds per measure and the number of texts for each set of failed rules."""
    cpu_seconds, outcome_counts = Counter(), Counter()
    for texts in (
        batch[0][rows] for batch in batches for rows in iter_slices(batch[0])
    ):
        words, values = Words(texts), {}
        for measure in {measure for rule in rules for measure in rule.needs}:
            start_time = time.process_time()
            values[measure] = measure(words)
            cpu_seconds[measure.__name__] += time.process_time() - start_time
        failures = np.reshape(
            [rule.rejects(values) for rule in rules], (len(rules), len(texts))
        )
        outcome_counts.update(
            tuple(np.flatnonzero(failed).tolist()) for failed in failures.T
        )
    yield pa.RecordBatch.from_pylist(
        [{"measure": name, "n": total} for name, total in cpu_seconds.items()]
        + [{"failed": failed, "n": total} for failed, total in outcome_counts.items()],
        pa.schema(
            {"measure": pa.string(), "failed": pa.list_(pa.int32()), "n": pa.float64()}
        ),
    )
