"""Heuristic quality rules as a short-circuit cascade: the rules that reject most for their cost run first."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import measures as m
from loglens.llm.texts import (
    Fields,
    TextBlock,
    arrow_schema,
    iter_text_blocks,
    map_text_blocks,
    expand_struct,
)

SAMPLE_ROWS = 2000

Measure = Callable[[TextBlock], np.ndarray]


@dataclass(frozen=True)
class Rule:
    """Rejects a text if ``measure`` is below ``least`` or above ``most``, taken in percent of ``per`` if given."""

    name: str
    measure: Measure
    per: Measure | None = None
    least: int = 0
    most: int | None = None

    def rejects(self, texts: "_Survivors") -> np.ndarray:
        """Whether each text breaks the rule."""
        value, unit = (
            (100 * texts[self.measure], texts[self.per])
            if self.per
            else (texts[self.measure], 1)
        )
        too_low = value < self.least * unit
        return too_low if self.most is None else too_low | (value > self.most * unit)


TOO_SHORT = Rule("too_short", m.n_words, least=10)
REPEATED_PHRASES = Rule("repeated_phrases", m.n_repeat_words, m.n_words, most=20)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", m.n_dup_lines, m.n_lines, most=40),
    Rule("one_word_dominates", m.top_word_count, m.n_words, most=40),
    Rule("odd_word_length", m.word_chars, m.n_words, least=200, most=1200),
    Rule("symbols", m.n_symbols, m.n_words, most=10),
    Rule("shouting", m.n_capitals, m.word_chars, most=40),
    Rule("digits", m.n_digits, m.word_chars, most=50),
    Rule("few_real_words", m.n_letter_words, m.n_words, least=60),
)


@dataclass(frozen=True)
class Step:
    """A rule in its place: its CPU seconds per sampled text, and the share that it rejects of those reaching it."""

    rule: Rule
    cost: float
    rejection: float


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and, for every row, one column per measure of ``report``.

    A text is kept if no rule rejects it. The rules run in the order of ``plan_cascade``, each only on the texts
    that are left. The order never changes ``kept``, but ``rejected_by`` names whichever rule came first.

    A null text is empty: it has no words and all its measures are 0. Long texts are measured whole, and repeated
    rows get the same verdict. A value exactly on a limit passes. Every row stays, columns with the added names
    are replaced, and an empty table gives an empty result.
    """
    cascade = [step.rule for step in plan_cascade(docs, rules, report, sample_rows)]

    def judge(block: TextBlock) -> Fields:
        texts, rows = _Survivors(block, {}), np.arange(len(block))
        reported = {measure.__name__: texts[measure] for measure in report}
        rejected_by = np.full(len(block), None)
        for rule in cascade:
            if (rejected := rule.rejects(texts)).any():
                rejected_by[rows[rejected]] = rule.name
                texts, rows = texts.only(~rejected), rows[~rejected]
        return reported | {
            "kept": np.isin(np.arange(len(block)), rows),
            "rejected_by": rejected_by,
        }

    schema = (
        "".join(f"{measure.__name__} long, " for measure in report)
        + "kept boolean, rejected_by string"
    )
    return expand_struct(
        docs, map_text_blocks(judge, schema, F.col("text").cast("string"))
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[Step]:
    """Time every rule on about ``sample_rows`` random texts, and order the rules by rejection per cost.

    Rules overlap, so each place goes to the rule that does best on the texts that the earlier ones have left,
    and to the cheaper one on a tie. The measures of ``report`` are taken anyway and count as free.
    """
    ddl = "rejected array<boolean>, seconds array<double>"
    schema = arrow_schema(ddl)

    def try_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for _, block in iter_text_blocks(batch["text"])
        ):
            free = {measure: measure(block) for measure in (m.n_words, *report)}
            rejected = np.zeros((len(block), len(rules)), bool)
            seconds = []
            for number, rule in enumerate(rules):
                started = time.thread_time()
                rejected[:, number] = rule.rejects(_Survivors(block, free))
                seconds.append((time.thread_time() - started) / len(block))
            yield pa.record_batch(
                [rejected.tolist(), [seconds] * len(block)], schema=schema
            )

    sample = docs.select(F.col("text").cast("string")).sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    seconds = F.array(
        *(F.sum(F.col("seconds")[number]) for number in range(len(rules)))
    ).alias("seconds")
    left = (
        sample.mapInArrow(try_rules, ddl)
        .groupBy("rejected")
        .agg(F.count("*").alias("n"), seconds)
        .collect()
    )
    n_sampled = max(sum(outcome.n for outcome in left), 1)
    costs = {
        number: sum(outcome.seconds[number] for outcome in left) / n_sampled
        for number in range(len(rules))
    }

    steps = []
    while costs:
        n_left = max(sum(outcome.n for outcome in left), 1)
        shares = {
            number: sum(outcome.n for outcome in left if outcome.rejected[number])
            / n_left
            for number in costs
        }
        _, _, best = min(
            (-shares[number] / max(cost, 1e-12), cost, number)
            for number, cost in costs.items()
        )
        steps.append(Step(rules[best], costs.pop(best), shares[best]))
        left = [outcome for outcome in left if not outcome.rejected[best]]
    return steps


class _Survivors:
    """The texts that no rule has rejected yet, with the measures that have been taken of them."""

    def __init__(self, block: TextBlock, taken: dict[Measure, np.ndarray]) -> None:
        self._block, self._taken = block, dict(taken)

    def __getitem__(self, measure: Measure) -> np.ndarray:
        if measure not in self._taken:
            self._taken[measure] = measure(self._block)
        return self._taken[measure]

    def only(self, kept: np.ndarray) -> "_Survivors":
        """The same for the ``kept`` texts."""
        taken = {measure: values[kept] for measure, values in self._taken.items()}
        return _Survivors(TextBlock(self._block.texts.filter(kept)), taken)
