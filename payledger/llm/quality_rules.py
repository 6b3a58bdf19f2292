"""Heuristic quality rules, run as a cascade that stops at a document's first rejection.

The order of the rules decides what the cascade costs, but not what it keeps. It is chosen by trying
every rule on a sample and then putting first whichever rejects the most per second.
"""

from collections.abc import Callable, Sequence
from time import perf_counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count

from payledger.llm import text_measures as m
from payledger.llm.frames import extend, sample_rows, text_or_empty
from payledger.llm.text_measures import Measure, Text, iter_texts

SAMPLE_SIZE = 2_000


class Rule(NamedTuple):
    """A named reason to reject a text."""

    name: str
    rejects: Callable[[Text], bool]


class Step(NamedTuple):
    """A rule in its place: seconds per document, and the share it rejects of what reaches it."""

    rule: Rule
    cost: float
    selectivity: float


BASE_RULES = (
    Rule("too_short", lambda text: text[m.n_words] < 20),
    Rule(
        "repeated_passages",
        lambda text: 100 * text[m.n_repeat_words] > 30 * text[m.n_words],
    ),
)
RULES = (
    *BASE_RULES,
    Rule("repeated_lines", lambda text: 2 * text[m.n_dup_lines] > text[m.n_lines]),
    Rule("stuttering", lambda text: 2 * text[m.n_echoes] > text[m.n_words]),
    Rule("many_symbols", lambda text: 5 * text[m.n_symbols] > text[m.n_words]),
    Rule("short_words", lambda text: text[m.word_chars] < 2 * text[m.n_words]),
    Rule("long_words", lambda text: text[m.word_chars] > 15 * text[m.n_words]),
    Rule("few_letters", lambda text: 2 * text[m.n_letters] < text[m.word_chars]),
    Rule("shouting", lambda text: 2 * text[m.n_capitals] > text[m.n_letters]),
    Rule("abusive", lambda text: text[m.n_insults] >= 2),
)


def n_base_failures(text: Text) -> int:
    """How many of the base rules reject the text."""
    return sum(rule.rejects(text) for rule in BASE_RULES)


def _profile_rules(rules: Sequence[Rule]) -> Column:
    """For each rule, run on its own: whether it `rejects` the text, and the `seconds` it takes."""

    def trial(rule: Rule, text: Text) -> tuple[bool, float]:
        started = perf_counter()
        return bool(rule.rejects(text)), perf_counter() - started

    @arrow_udf("array<struct<rejects: boolean, seconds: double>>")
    def try_rules(texts: pa.Array) -> pa.Array:
        outcome = pa.struct({"rejects": pa.bool_(), "seconds": pa.float64()})
        trials = [[trial(rule, Text(text.as_py())) for rule in rules] for text in texts]
        return pa.array(trials, pa.list_(outcome))

    return try_rules(text_or_empty().cast("binary"))


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> list[Step]:
    """Order rules by rejection per cost, on about `sample_size` rows from all over the corpus.

    Each place goes to the rule that does best on what the earlier ones let through, so of two that
    reject the same texts the dearer one moves to the back. Ties go to the cheaper rule.
    """
    numbers = range(len(rules))
    outcomes = (
        sample_rows(docs.select("text"), sample_size)
        .select(_profile_rules(rules).alias("trials"))
        .groupBy("trials.rejects")
        .agg(
            count("*").alias("texts"),
            array(*(F.sum(col("trials")[n]["seconds"]) for n in numbers)).alias(
                "seconds"
            ),
        )
        .collect()
    )
    sampled = max(1, sum(outcome.texts for outcome in outcomes))
    costs = {
        n: max(1e-9, sum(o.seconds[n] for o in outcomes) / sampled) for n in numbers
    }

    cascade = []
    while costs:
        reaching = max(1, sum(outcome.texts for outcome in outcomes))
        shares = {
            n: sum(o.texts for o in outcomes if o.rejects[n]) / reaching for n in costs
        }
        *_, best = min((-shares[n] / cost, cost, n) for n, cost in costs.items())
        cascade.append(Step(rules[best], costs.pop(best), shares[best]))
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best]]
    return cascade


def _evaluate_cascade(cascade: Sequence[Step], measures: Sequence[Measure]) -> Column:
    """The first rule that the text is `rejected_by`, and the measures asked for."""
    rules = [step.rule for step in cascade]
    names = [measure.__name__ for measure in measures]

    def judged(text: Text) -> tuple:
        rejected_by = next((rule.name for rule in rules if rule.rejects(text)), None)
        return rejected_by, *(text[measure] for measure in measures)

    @arrow_udf(", ".join(["rejected_by string", *(f"{name} bigint" for name in names)]))
    def run_cascade(texts: pa.Array) -> pa.Array:
        verdict = pa.struct(
            {"rejected_by": pa.string(), **dict.fromkeys(names, pa.int64())}
        )
        return pa.array([judged(text) for text in iter_texts(texts)], verdict)

    return run_cascade(text_or_empty().cast("binary"))


def apply_quality_rules(
    docs: DataFrame, cascade: Sequence[Step], measures: Sequence[Measure] = ()
) -> DataFrame:
    """Add `kept`, `rejected_by` and one column per measure to every row, without a shuffle.

    The measures are computed for every text, and the rules reuse them. Anything else is computed
    only for the texts that reach the rule that needs it.

    - A null text is judged as an empty one, which has no words and is too short.
    - A value exactly at a rule's limit passes.
    - Every row is judged by its whole text alone, whatever its id and however often it is repeated.
    - An empty table gives an empty one.
    - Other columns pass through, unless they bear the name of a result column.
    """
    names = [*(measure.__name__ for measure in measures), "rejected_by"]

    def columns(verdict: Column) -> dict[str, Column]:
        return {name: verdict[name] for name in names} | {
            "kept": verdict["rejected_by"].isNull()
        }

    return extend(docs, _evaluate_cascade(cascade, measures), columns)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows, unchanged, that `judge_quality` keeps under a cascade planned for them."""
    return docs.filter(
        _evaluate_cascade(plan_cascade(docs, rules), ())["rejected_by"].isNull()
    )
