"""Quality rules learned as a decision list: ordered conjunctions of thresholds on text statistics.

Sequential covering: a rule grows by the condition that best separates bad
texts from good ones, is pruned on texts it has not seen, and is kept if it is
precise there. The texts it covers leave the sample and the next rule is
learned from the rest. The list becomes one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.statistics import MEASURES, labelled_sample, text_statistics, with_measures
from curbside.storage import new_run_dir, write_table

# Labelled texts that rules are learned from, at most.
MOST_LABELLED = 50_000
THRESHOLDS = 48
LEAST_PRECISION = 0.85
LEAST_COVERED = 5
MOST_CONDITIONS, MOST_RULES = 4, 24


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        return F.col(self.measure) > self.threshold if self.above else F.col(self.measure) <= self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Sequence[Condition], values: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(np.logical_and, [c.holds(values) for c in rule], np.ones(len(next(iter(values.values()))), dtype=bool))


def _precision(bad: np.ndarray) -> float:
    return (bad.sum() + 1) / (len(bad) + 2)


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, candidates: list[Condition]) -> Rule:
    """Add the condition with the largest information gain over the bad texts still covered, while there is one."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < MOST_CONDITIONS and not bad[inside].all():
        before = np.log2(_precision(bad[inside]))

        def gain(condition: Condition) -> float:
            hit = bad[inside & condition.holds(values)]
            return hit.sum() * (np.log2(_precision(hit)) - before)

        gains = [gain(c) for c in candidates]
        first = candidates[gains.index(max(gains))]
        if max(gains) <= 1e-9:
            break
        # Of thresholds that do equally well, the middle one leaves room on both sides.
        equal = [c for c, g in zip(candidates, gains) if g == max(gains) and c[:2] == first[:2]]
        best = sorted(equal)[len(equal) // 2]
        rule.append(best)
        inside &= best.holds(values)
    return tuple(rule)


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The start of ``rule`` that is most precise on unseen texts, the shortest of equals."""
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    return max(starts, key=lambda start: _precision(bad[covered(start, values)]), default=())


def thresholds(column: np.ndarray) -> np.ndarray:
    """Places to cut a measure: some split the texts evenly, others split its range evenly."""
    inner = np.linspace(0, 1, THRESHOLDS + 2)[1:-1]
    return np.unique([*np.quantile(column, inner), *(column.min() + inner * np.ptp(column))])


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rules that tell bad texts, in order, from the measures and verdicts of a labelled sample in random order."""
    rules: list[Rule] = []
    candidates = [
        Condition(name, above, float(t))
        for name, column in values.items()
        for t in thresholds(column)
        for above in (True, False)
    ] if len(bad) else []
    seen = np.arange(len(bad)) % 3 > 0  # two thirds grow rules, the rest prunes them
    left = np.ones(len(bad), dtype=bool)
    while candidates and len(rules) < MOST_RULES and bad[left & seen].any():
        grow, prune = ({k: v[left & part] for k, v in values.items()} for part in (seen, ~seen))
        rule = _prune(_grow(grow, bad[left & seen], candidates), prune, bad[left & ~seen])
        hit = covered(rule, values) & left
        if not rule or hit.sum() < LEAST_COVERED or _precision(bad[hit & ~seen]) < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: Sequence[Rule]) -> Column:
    """Whether a text is kept, as one ordered conditional expression over the measures."""
    chain = F.when(F.lit(False), False)
    for rule in rules:
        chain = chain.when(reduce(Column.__and__, [c.column() for c in rule]), False)
    return chain.otherwise(True)


def base_failed() -> Column:
    """Too few words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    most_labelled: int = MOST_LABELLED,
) -> DataFrame:
    """Per document its text statistics, ``base_failed`` and ``kept``.

    ``labels`` has the id and a label of 1 for good texts and 0 for bad ones. Texts that fail the base check
    are dropped; of the others, those that a learned rule covers. NULL and empty texts fail the base check.
    Without labels of both kinds no rule is learned and the base check decides alone. Repeated rows are judged
    alike; an empty table gives an empty result; other columns are ignored.
    """
    counts = write_table(text_statistics(docs, doc_id, text), new_run_dir(docs.sparkSession, "statistics"))
    measured = with_measures(counts).withColumn("base_failed", base_failed())
    sample = labelled_sample(measured.where(~F.col("base_failed")), labels, doc_id, label, most_labelled)
    table = sample.select(F.xxhash64(doc_id).alias("order"), "label", *MEASURES).toPandas().sort_values("order")
    rules = learn_rules({name: table[name].to_numpy() for name in MEASURES}, table["label"].to_numpy() == 0)
    return measured.withColumn("kept", ~F.col("base_failed") & verdict(rules)).drop(*MEASURES)
