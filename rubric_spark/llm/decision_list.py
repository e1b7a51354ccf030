"""Learn a decision list of threshold rules by sequential covering and compile it to a Spark expression.

Each rule is grown one condition at a time on two thirds of the labelled rows (the growing set), then pruned to the
length that performs best on the remaining third (the pruning set; Cohen, "Fast effective rule induction", 1995). Rows
covered by the rule are removed before the next rule is learned. Each step runs a single aggregation of the remaining
rows into bounded-size histograms.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.operators.columns import (
    named,
    quoted,
    require_columns,
    unpivot_columns,
)

# Histogram bins are log-scaled (about 6% wide), and linear below _VALUE_RESOLUTION. A feature has at most 23,000 bins.
_BINS_PER_LOG_UNIT = 16
_VALUE_RESOLUTION = 1e-4


@dataclass(frozen=True)
class CoveringConfig:
    """Minimum support and precision required to accept a rule. There is no fixed limit on rule count or length.

    ``significance`` is the maximum p-value for a rule's performance on the pruning set. A rule stops growing after
    ``patience`` consecutive conditions fail to improve its precision on that set.
    """

    min_support: int = 3
    min_precision: float = 0.75
    significance: float = 0.05
    patience: int = 2
    seed: int = 42


@dataclass(frozen=True)
class Condition:
    """A test of ``feature > threshold`` if ``above``, else ``feature <= threshold``. Null and NaN satisfy neither."""

    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        """Return the condition as a Spark SQL expression."""
        return f"nanvl({quoted(self.feature)}, NULL) {'>' if self.above else '<='} {self.threshold!r}D"

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with its true positive (``hits``) and false positive (``misses``) counts."""

    conditions: tuple[Condition, ...]
    hits: int = 0
    misses: int = 0

    def sql(self) -> str:
        """Return the rule as a Spark SQL expression that never evaluates to null."""
        return f"coalesce({' AND '.join(condition.sql() for condition in self.conditions)}, false)"

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return a ``CASE`` expression giving the description of the first matching rule, or null if none matches."""
        case_expr = F.when(F.lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(F.expr(rule.sql()), str(rule))
        return case_expr

    @classmethod
    def restore(cls, serialized: dict) -> DecisionList:
        """Deserialize a decision list from the output of ``dataclasses.asdict``."""
        return cls(
            tuple(
                Rule(
                    tuple(Condition(**condition) for condition in rule["conditions"]),
                    rule["hits"],
                    rule["misses"],
                )
                for rule in serialized["rules"]
            )
        )


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    config: CoveringConfig = CoveringConfig(),
) -> DecisionList:
    """Learn rules over numeric ``features`` that cover the rows where ``target`` is true.

    Rows with a null target are ignored, and the list is empty if there are no positive rows. The grow/prune split
    hashes the feature values, so duplicate rows cannot leak from the growing set into the pruning set.
    """
    require_columns(examples, *features)
    feature_values = F.struct(
        *(
            F.nanvl(named(name).cast("double"), F.lit(None)).alias(name)
            for name in features
        )
    )
    in_prune_set = F.pmod(F.xxhash64(F.lit(config.seed), "values"), F.lit(3)) == 0
    labelled_df = examples.select(
        feature_values.alias("values"), target.alias("positive")
    ).filter("positive is not null")
    rules = []
    with runtime.cached(labelled_df.withColumn("prunes", in_prune_set)) as uncovered_df:
        while rule := _learn_next_rule(uncovered_df, features, config):
            rules.append(rule)
            uncovered_df = uncovered_df.filter(~_build_rule_predicate(rule.conditions))
    return DecisionList(tuple(rules))


def _build_rule_predicate(conditions: Sequence[Condition]) -> Column:
    predicates = (
        (F.col("values")[cond.feature] > cond.threshold).eqNullSafe(cond.above)
        for cond in conditions
    )
    return reduce(operator.and_, predicates, F.lit(True))


def _learn_next_rule(
    df: DataFrame, features: Sequence[str], config: CoveringConfig
) -> Rule | None:
    """Return the shortest qualifying rule within one standard error of the best pruning-set precision, or None."""
    candidates, precision_cutoff, precisions = [], 0.0, []
    for conditions, bins in _grow_rule(df, features):
        hits, misses, prune_hits, prune_misses = (
            sum(bin_row[name] for bin_row in bins if bin_row.feature == features[0])
            for name in ("hits", "misses", "prune_hits", "prune_misses")
        )
        rule = Rule(
            _drop_redundant_conditions(conditions),
            hits + prune_hits,
            misses + prune_misses,
        )
        outcome_counts = ((rule.hits, rule.misses), (prune_hits, prune_misses))
        meets_precision = all(
            tp >= config.min_precision * (tp + fp) for tp, fp in outcome_counts
        )
        smoothed_total = prune_hits + prune_misses + 2
        precisions.append(precision := (prune_hits + 1) / smoothed_total)
        is_significant = (
            _chernoff_bound(prune_hits, prune_misses, precisions[0])
            <= config.significance
        )
        if (
            conditions
            and meets_precision
            and is_significant
            and rule.hits >= config.min_support
        ):
            candidates.append((rule, precision))
            precision_cutoff = max(
                precision_cutoff,
                precision - math.sqrt(precision * (1 - precision) / smoothed_total),
            )
        if len(conditions) - precisions.index(max(precisions)) >= config.patience:
            break
    return next(
        (rule for rule, precision in candidates if precision >= precision_cutoff), None
    )


def _chernoff_bound(hits: int, misses: int, base_rate: float) -> float:
    """Return the Chernoff bound on the probability of at least ``hits`` positives by chance, given ``base_rate``."""
    if hits <= base_rate * (hits + misses):
        return 1.0
    outcomes = ((hits, base_rate), (misses, 1 - base_rate))
    return math.exp(
        sum(
            observed * math.log(prob * (hits + misses) / observed)
            for observed, prob in outcomes
            if observed
        )
    )


def _grow_rule(
    df: DataFrame, features: Sequence[str]
) -> Iterator[tuple[tuple[Condition, ...], list[Row]]]:
    """Greedily extend an empty conjunction, yielding each prefix with the histograms of the rows it covers."""
    conditions = ()
    while True:
        bins = _compute_histograms(
            df.filter(_build_rule_predicate(conditions)), features
        )
        yield conditions, bins
        gain, best_condition = max(
            _candidate_conditions(bins), key=operator.itemgetter(0), default=(0, None)
        )
        if gain <= 0:
            return
        conditions += (best_condition,)


def _compute_histograms(df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return the class counts and growing-set value range of each bin, sorted by feature order and then by bin."""
    value = F.col("value")
    is_positive = F.col("positive")
    in_prune_set = F.col("prunes")
    bins_df = (
        df.select(
            "positive",
            "prunes",
            unpivot_columns(
                "feature", "value", {name: F.col("values")[name] for name in features}
            ),
        )
        .groupBy(
            "feature",
            F.floor(F.asinh(value / _VALUE_RESOLUTION) * _BINS_PER_LOG_UNIT).alias(
                "bin"
            ),
        )
        .agg(
            F.count_if(~in_prune_set & is_positive).alias("hits"),
            F.count_if(~in_prune_set & ~is_positive).alias("misses"),
            F.count_if(in_prune_set & is_positive).alias("prune_hits"),
            F.count_if(in_prune_set & ~is_positive).alias("prune_misses"),
            F.min(F.when(~in_prune_set, value)).alias("low"),
            F.max(F.when(~in_prune_set, value)).alias("high"),
        )
    )
    return sorted(
        bins_df.collect(),
        key=lambda bin_row: (features.index(bin_row.feature), bin_row.bin or 0),
    )


def _candidate_conditions(bins: list[Row]) -> Iterator[tuple[float, Condition]]:
    """Yield ``(information gain, condition)`` for both directions of each split between adjacent bins."""
    for feature, group in groupby(bins, operator.attrgetter("feature")):
        feature_bins = list(group)
        hits = sum(bin_row.hits for bin_row in feature_bins)
        misses = sum(bin_row.misses for bin_row in feature_bins)
        non_empty_bins = [
            bin_row for bin_row in feature_bins if bin_row.low is not None
        ]
        for above, ordered_bins in (
            (True, non_empty_bins[::-1]),
            (False, non_empty_bins),
        ):
            covered_hits = covered_misses = 0
            for current_bin, next_bin in pairwise(ordered_bins):
                covered_hits += current_bin.hits
                covered_misses += current_bin.misses
                threshold = _pick_round_threshold(
                    min(current_bin.high, next_bin.high),
                    max(current_bin.low, next_bin.low),
                )
                if covered_hits and math.isfinite(threshold):
                    lift = (
                        covered_hits
                        * (hits + misses)
                        / ((covered_hits + covered_misses) * hits)
                    )
                    yield covered_hits * math.log2(lift), Condition(
                        feature, above, threshold
                    )


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of ``[low, high]``."""
    midpoint = low / 2 + high / 2
    for digits in count():
        rounded = float(f"{midpoint:.{digits}e}")
        if not abs(rounded - midpoint) > (high - low) / 4:
            return rounded


def _drop_redundant_conditions(
    conditions: Sequence[Condition],
) -> tuple[Condition, ...]:
    """Drop conditions implied by a later condition with the same feature and direction."""
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in conditions
        }.values()
    )
