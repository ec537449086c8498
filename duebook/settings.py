"""Run configuration: cut-off date, target definition, train/test split and model settings."""

from __future__ import annotations

import datetime
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from duebook.functions.periods import Period
from duebook.functions.sql_text import sql_in
from duebook.schema import PREDICTORS, SPECIAL_DAYS_CODE, refuse_unsafe_predictors

DEFAULT_CUTOFF = datetime.date(2026, 4, 30)
DEFAULT_SEED = 20260430

# Obligation numbers can be enumerated, so production runs must pass a secret salt instead.
DEFAULT_SALT = str(DEFAULT_SEED)


@dataclass(frozen=True)
class TargetRule:
    """A candidate definition of credit risk, as a SQL condition on trusted columns.

    The same SQL string is evaluated and shown in the audit report, so the two stay in sync.
    """

    name: str
    condition: str

    @property
    def description(self) -> str:
        return f"{self.condition}; excluye numero_dias_mora = {SPECIAL_DAYS_CODE}"


EXPERIMENTAL_RULE = TargetRule(
    "experimental", "numero_dias_mora >= 30 OR valor_mora_total > 0"
)
ANY_ARREARS_RULE = TargetRule(
    "any_arrears", "numero_dias_mora > 0 OR valor_mora_total > 0"
)
DAYS_30_RULE = TargetRule("days_30", "numero_dias_mora >= 30")


@dataclass(frozen=True)
class CombinedTarget:
    """The strictest candidate target: requires arrears, a deteriorated sub-state and a risky rating.

    The risk committee decides which codes qualify. The defaults are the overdue, in-litigation and
    written-off sub-states, and the ratings whose typical obligation is over 30 days past due.
    """

    deteriorated_sub_states: Sequence[str] = ("ATRASO", "JUICIO", "BAJA")
    risky_ratings: Sequence[str] = ("R4", "R5", "R6", "R7", "R8")

    @property
    def signals(self) -> tuple[TargetRule, ...]:
        return (
            TargetRule("in_arrears", ANY_ARREARS_RULE.condition),
            TargetRule(
                "deteriorated_sub_state",
                _in_codes_sql("sub_estado", self.deteriorated_sub_states),
            ),
            TargetRule(
                "risky_rating", _in_codes_sql("calificacion", self.risky_ratings)
            ),
        )

    @property
    def rule(self) -> TargetRule:
        return TargetRule(
            "combined", " AND ".join(f"({signal.condition})" for signal in self.signals)
        )


def _in_codes_sql(column: str, codes: Sequence[str]) -> str:
    """Build a case-insensitive ``IN`` predicate, since lowercase codes are data entry errors."""
    return sql_in(f"upper({column})", [code.upper() for code in codes])


TARGET_RULES = {
    rule.name: rule
    for rule in (
        EXPERIMENTAL_RULE,
        ANY_ARREARS_RULE,
        DAYS_30_RULE,
        CombinedTarget().rule,
    )
}


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters that control the training cost of the two classifiers."""

    lr_max_iter: int = 30
    rf_trees: int = 40
    rf_max_depth: int = 8


DEFAULT_MODEL_SETTINGS = ModelSettings()
LIGHT_MODEL_SETTINGS = ModelSettings(lr_max_iter=20, rf_trees=20, rf_max_depth=6)
MODEL_PRESETS = {"light": LIGHT_MODEL_SETTINGS, "default": DEFAULT_MODEL_SETTINGS}


@dataclass(frozen=True)
class Experiment:
    """The full configuration of a training run. All periods are used if ``periods`` is not set."""

    run_id: str = "experiment"
    target: TargetRule = EXPERIMENTAL_RULE
    salt: str = field(default=DEFAULT_SALT, repr=False)
    seed: int = DEFAULT_SEED
    test_size: float = 0.3
    sample_fraction: float = 1.0
    models: ModelSettings = DEFAULT_MODEL_SETTINGS
    predictors: Sequence[str] = PREDICTORS
    periods: Sequence[Period] | None = None

    def __post_init__(self) -> None:
        # The run id is used in output paths, so validate it to prevent path traversal.
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id, re.ASCII):
            raise ValueError(
                f"A run id is a letter or digit, then letters, digits, '_', '.' or '-': {self.run_id!r}"
            )
        if not 0 < self.test_size < 1:
            raise ValueError(f"test_size must lie between 0 and 1: {self.test_size}")
        if not 0 < self.sample_fraction <= 1:
            raise ValueError(
                f"sample_fraction must be above 0 and at most 1: {self.sample_fraction}"
            )
        refuse_unsafe_predictors(self.predictors)
        unknown_predictors = [
            name for name in self.predictors if name not in PREDICTORS
        ]
        if unknown_predictors or not self.predictors:
            raise ValueError(
                f"Choose one or more of the known predictors; these are not among them: {unknown_predictors}"
            )


DEFAULT_EXPERIMENT = Experiment()
