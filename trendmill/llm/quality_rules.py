"""Learn a decision list of quality rules by sequential covering.

The learner follows Cohen, "Fast Effective Rule Induction" (1995). It grows a conjunction of
thresholds on two thirds of the labelled rows, prunes it on the other third, removes the covered
rows, and repeats. The list is compiled to a single human-readable CASE expression.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.llm.frames import temp_column_name
from trendmill.llm.text_statistics import (
    FEATURES,
    MAX_TRAINING_ROWS,
    Condition,
    Rule,
    labelled_sample,
    rule_column,
    rule_mask,
    format_rule,
    with_statistics,
)

# Always applied first: reject texts with fewer than 10 words or over 20% in repeated n-grams.
BASE_RULES: tuple[Rule, ...] = (
    (Condition("words", above=False, threshold=9),),
    (Condition("repeat_share", above=True, threshold=0.2),),
)


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn an ordered list of rules that reject bad documents missed by the base rules.

    Trains on a `labelled_sample` of at most `max_rows` documents. Stops at the first rule that
    covers fewer than `min_support` bad rows, or falls below `min_precision` on either the remaining
    rows or the pruning set. Returns an empty list if there are no bad rows.
    """
    remaining = labelled_sample(docs, labels, max_rows)
    for rule in BASE_RULES:
        remaining = remaining[~rule_mask(rule, remaining)]
    rules = []
    while True:
        is_holdout = remaining.groupby("good").cumcount() % 3 == 2
        pruning_set = remaining[is_holdout]
        rule = _prune_rule(_grown(remaining[~is_holdout]), pruning_set)
        coverage = _count_rule_coverage(rule, remaining), _count_rule_coverage(
            rule, pruning_set
        )
        is_precise = all(
            n_bad >= min_precision * (n_bad + n_good) for n_bad, n_good in coverage
        )
        if not rule or not is_precise or coverage[0][0] < min_support:
            return rules
        rules.append(rule)
        remaining = remaining[~rule_mask(rule, remaining)]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the description of the first matching rule, or null. `rules` must not be empty."""
    first, *rest = rules
    case_expr = F.when(rule_column(first), format_rule(first))
    for rule in rest:
        case_expr = case_expr.when(rule_column(rule), format_rule(rule))
    return case_expr


def with_quality_verdicts(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics, `base_failed`, `kept`, and `rejected_by` (null if no rule matches).

    Null and empty texts fail the base rules because they have too few words.
    """
    verdicts = with_statistics(docs).withColumns(
        {
            "base_failed": first_matching_rule(BASE_RULES).isNotNull(),
            "rejected_by": first_matching_rule([*BASE_RULES, *rules]),
        }
    )
    return verdicts.withColumn("kept", F.col("rejected_by").isNull())


def drop_rejected(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter out documents rejected by any rule, returning only the input columns."""
    struct_col = temp_column_name()
    verdicts = with_quality_verdicts(
        docs.select(F.struct("*").alias(struct_col), "text"), rules
    )
    return verdicts.where("kept").select(f"{struct_col}.*")


def _count_rule_coverage(rule: Rule, sample: pd.DataFrame) -> tuple[int, int]:
    """Return the (bad, good) counts of rows that match the rule."""
    is_good = sample["good"].to_numpy(bool)[rule_mask(rule, sample)]
    return int((~is_good).sum()), int(is_good.sum())


def _grown(sample: pd.DataFrame) -> Rule:
    """Grow a rule greedily until it covers no good rows or no condition has positive gain."""
    rule = []
    while sample["good"].nunique() == 2:
        candidates = [
            best for name in FEATURES for best in _find_best_conditions(sample, name)
        ]
        gain, _, condition = max(candidates, default=(0, 0, None))
        if gain <= 0:
            break
        rule.append(condition)
        sample = sample[rule_mask([condition], sample)]
    return tuple(rule)


def _find_best_conditions(
    sample: pd.DataFrame, feature: str
) -> list[tuple[float, float, Condition]]:
    """Return (FOIL gain, margin, condition) for the feature's best threshold in each direction.

    The margin is the gap around the threshold in standard deviations. It breaks ties in gain.
    """
    values, bin_ids = np.unique(sample[feature].to_numpy(), return_inverse=True)
    if len(values) < 2:
        return []
    is_bad = ~sample["good"].to_numpy(bool)
    rows_below = np.cumsum(np.bincount(bin_ids))[:-1]
    bad_below = np.cumsum(np.bincount(bin_ids, is_bad))[:-1]
    counts_by_direction = {
        False: (bad_below, rows_below),
        True: (is_bad.sum() - bad_below, len(sample) - rows_below),
    }
    candidates = []
    for above, (n_bad, n_rows) in counts_by_direction.items():
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_rows / is_bad.mean())
        best = gains.argmax()
        low, high = values[best : best + 2].tolist()
        margin = (high - low) / sample[feature].std()
        candidates.append(
            (gains[best], margin, Condition(feature, above, (low + high) / 2))
        )
    return candidates


def _prune_rule(rule: Rule, pruning_set: pd.DataFrame) -> Rule:
    """Return the rule prefix that scores best on held-out rows, preferring the shortest on ties."""

    def score_prefix(prefix: Rule) -> float:
        n_bad, n_good = _count_rule_coverage(prefix, pruning_set)
        return (n_bad - n_good) / (n_bad + n_good + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
