"""Decision lists learned by sequential covering, based on IREP and RIPPER (Cohen, 1995).

Each rule is a conjunction of thresholds. It is grown on two thirds of the examples that no earlier
rule covers, and pruned on the remaining third. The list compiles to one Spark `CASE` expression.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        """Evaluate the condition on Spark columns or a pandas DataFrame."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects matching rows."""

    conditions: tuple[Condition, ...]

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        """Return whether each row satisfies all the conditions."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Return the first matching rule as a string column, or null if no rule matches."""
    empty_case = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, empty_case
    )


def learn_rules(
    examples: pd.DataFrame,
    is_bad: pd.Series,
    min_precision: float = 0.8,
    min_support: int = 5,
) -> tuple[Rule, ...]:
    """Learn ordered rules that reject bad examples, given one numeric column per feature.

    The examples must be shuffled, because every third one per class is held out for pruning.
    Learning stops at the first rule that covers fewer than `min_support` bad examples, or whose
    overall or holdout precision is below `min_precision`. Ties favor the earlier feature and the
    shorter rule.
    """
    rules = []
    while is_bad.sum() >= min_support:
        is_holdout = is_bad.groupby(is_bad).cumcount() % 3 == 2
        if not (conditions := _grow_rule(examples[~is_holdout], is_bad[~is_holdout])):
            break
        rule = _prune_rule(conditions, examples[is_holdout], is_bad[is_holdout])
        covered = rule.holds(examples)
        label_sets = (is_bad[covered], is_bad[covered & is_holdout])
        if label_sets[0].sum() < min_support or any(
            labels.mean() < min_precision for labels in label_sets
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_bad = is_bad[~covered]
    return tuple(rules)


def _grow_rule(examples: pd.DataFrame, is_bad: pd.Series) -> list[Condition]:
    """Greedily add conditions until no good example is covered or no condition has positive gain."""
    conditions = []
    while is_bad.any() and not is_bad.all():
        candidates = (
            _find_best_condition(
                feature, above, examples[feature].to_numpy(), is_bad.to_numpy()
            )
            for feature in examples
            for above in (True, False)
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples)
        examples, is_bad = examples[covered], is_bad[covered]
    return conditions


def _find_best_condition(
    feature: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and its condition for one feature and comparison direction."""
    order = np.argsort(-values if above else values)
    values = values[order]
    splits = np.flatnonzero(np.diff(values))
    if not len(splits):
        return 0.0, None
    bad_counts = np.cumsum(is_bad[order])[splits]
    gains = bad_counts * np.log2(
        np.maximum(bad_counts, 1) / (splits + 1) / is_bad.mean()
    )
    split = splits[gains.argmax()]
    return gains.max(), Condition(
        feature, above, _rounded_midpoint(*sorted(values[split : split + 2]))
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to a few digits, falling back to `low` if it is outside [low, high)."""
    midpoint = round(float(low + high) / 2, 1 - math.floor(math.log10(high - low)))
    return midpoint if low <= midpoint < high else float(low)


def _prune_rule(
    conditions: Sequence[Condition], examples: pd.DataFrame, is_bad: pd.Series
) -> Rule:
    """Build a rule from the prefix of `conditions` with the fewest errors on the holdout set."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_bad[rule.holds(examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=score_rule,
    )
