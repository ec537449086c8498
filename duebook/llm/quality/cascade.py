"""Apply quality rules as a short-circuit cascade, ordered by rejections per unit of cost.

Each measure is computed once, just before the first rule that depends on it, and only for texts that no earlier rule
has rejected. Rule order affects cost but not which texts pass. Only built-in Spark functions are used.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.common.frames import unpack_row, pack_row
from duebook.llm.quality.rules import RULES, Measure


@dataclass(frozen=True)
class RuleEstimates:
    """Cost and selectivity of a set of rules, estimated from a sample."""

    # Evaluation time of each measure and rule, excluding its dependencies.
    costs: Mapping[Measure, float]
    # Number of texts rejected by each exact combination of rules.
    outcomes: Mapping[frozenset[Measure], int]

    def order(
        self, rules: Sequence[Measure], known: Sequence[Measure] = ()
    ) -> list[Measure]:
        """Order ``rules`` greedily by additional rejections per unit of marginal cost.

        Cost excludes measures that are ``known`` or already computed. Ties are broken by lower cost, then input order.
        """
        ordered: list[Measure] = []

        def priority(rule: Measure) -> tuple[float, float]:
            cost = sum(
                self.costs[measure]
                for measure in _resolve_missing_measures(
                    [rule], _resolve_missing_measures([*known, *ordered])
                )
            )
            rejected = sum(
                n
                for failed, n in self.outcomes.items()
                if rule in failed and failed.isdisjoint(ordered)
            )
            return rejected / (cost + 1), -cost

        while remaining := [rule for rule in rules if rule not in ordered]:
            ordered.append(max(remaining, key=priority))
        return ordered


def _resolve_missing_measures(
    required: Iterable[Measure], known: Iterable[Measure] = ()
) -> list[Measure]:
    """Return the ``required`` measures and their dependencies in topological order, excluding ``known`` ones."""
    resolved = list(known)
    n_known = len(resolved)
    for measure in required:
        if measure not in resolved:
            resolved += [*_resolve_missing_measures(measure.needs, resolved), measure]
    return resolved[n_known:]


def _compute_measure(measure: Measure) -> Column:
    return measure.compute(*[F.col(dependency.name) for dependency in measure.needs])


def profile_rules(
    documents: DataFrame, rules: Sequence[Measure] = RULES, sample_rows: int = 1000
) -> RuleEstimates:
    """Run all ``rules`` on about ``sample_rows`` documents, timing each measure on the executors."""
    measures = _resolve_missing_measures(rules)
    now = F.expr("array(bigint(java_method('java.lang.System', 'nanoTime')))")
    sample_df = documents.select("text").sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    timed_df = sample_df.withColumn("_times", now)
    for measure in measures:
        timed_df = timed_df.withColumn(measure.name, _compute_measure(measure))
        timed_df = timed_df.select(
            *timed_df.drop("_times").columns, F.concat("_times", now).alias("_times")
        )

    durations = [
        F.sum(F.col("_times")[i + 1] - F.col("_times")[i]) for i in range(len(measures))
    ]
    # Safe to collect: there is one row per combination of rule results, bounded by the sample size.
    outcomes = (
        timed_df.groupBy(*[rule.name for rule in rules])
        .agg(F.count("*"), F.array(*durations))
        .collect()
    )
    return RuleEstimates(
        {
            measure: sum(times[i] for *_, times in outcomes)
            for i, measure in enumerate(measures)
        },
        {
            frozenset(itertools.compress(rules, reject_flags)): count
            for *reject_flags, count, _ in outcomes
        },
    )


def _run_cascade(
    documents: DataFrame, ordered_rules: Sequence[Measure], report: Sequence[Measure]
) -> DataFrame:
    """Return each document's packed ``row`` with the ``report`` measures, ``rejected_by`` and ``kept``."""
    df = documents.select(
        pack_row(), "text", F.lit(None).cast("string").alias("rejected_by")
    )
    known = []
    not_rejected = F.col("rejected_by").isNull()
    for i, required in enumerate([*report, *ordered_rules]):
        for measure in _resolve_missing_measures([required], known):
            df = df.withColumn(
                measure.name, F.when(not_rejected, _compute_measure(measure))
            )
            known.append(measure)
        if i >= len(report):
            df = df.withColumn(
                "rejected_by",
                F.coalesce("rejected_by", F.when(F.col(required.name), required.name)),
            )
    # The generator blocks predicate pushdown, which would inline each step into a later filter and recompute it.
    results = F.struct(
        *[measure.name for measure in report], "rejected_by", not_rejected.alias("kept")
    )
    return df.select("row", F.inline(F.array(results)))


def apply_rules(
    documents: DataFrame,
    ordered_rules: Sequence[Measure],
    report: Sequence[Measure] = (),
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first rule that rejects the full text) and the ``report`` measures.

    The ``report`` measures are computed for every text. Null text is treated as empty, and a rule that evaluates to
    null does not reject. Requires no shuffle.
    """
    evaluated_df = _run_cascade(documents, ordered_rules, report)
    return unpack_row(evaluated_df, *evaluated_df.columns[1:])


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Measure] = RULES,
    report: Sequence[Measure] = (),
) -> DataFrame:
    """Run :func:`apply_rules` in profiled order. ``rejected_by`` may vary with timings; ``kept`` is deterministic."""
    return apply_rules(
        documents, profile_rules(documents, rules).order(rules, report), report
    )


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Measure] = RULES
) -> DataFrame:
    """Return the ``documents`` that pass all rules, unchanged. The default rules reject null and empty texts."""
    return unpack_row(
        _run_cascade(
            documents, profile_rules(documents, rules).order(rules), ()
        ).filter("kept")
    )
