"""Tests for rule learning, tree splits and line dedup against brute force on synthetic data."""

import math
import random
import statistics
from itertools import combinations, pairwise, product

import numpy as np
import pandas as pd
import pytest

from tests.llm.support import collect_column_by_id, documents, generate_text
from trendmill.llm import quality_classifier, quality_rules
from trendmill.llm.line_chunks import without_repeated_chunks
from trendmill.llm.text_statistics import FEATURES, Condition


def make_noisy_sample(seed):
    """Generate rows that pass the base rules, with two bad feature regions and 3% label noise."""
    rng, rows = random.Random(seed), []
    for _ in range(150):
        row = {name: rng.randrange(12) / 64 for name in FEATURES} | {
            "words": rng.randint(10, 20)
        }
        is_bad = (
            row["symbol_share"] > 0.15 or row["digit_share"] > 0.1 and row["words"] < 14
        )
        rows.append(row | {"good": is_bad == (rng.random() < 0.03)})
    return rows


def holds(rule, row):
    return all(condition.test(row[condition.feature]) for condition in rule)


def count_covered_labels(rule, rows):
    labels = [row["good"] for row in rows if holds(rule, row)]
    return labels.count(False), labels.count(True)


def reference_grow_rule(rows):
    """Grow a rule by picking the highest-gain condition and recursing on the rows it covers."""
    bad_before, good_before = count_covered_labels((), rows)
    candidates = []
    for name, above in product(
        FEATURES, [False, True] if bad_before and good_before else []
    ):
        values = [row[name] for row in rows]
        feature_candidates = []
        for low, high in pairwise(sorted(set(values))):
            condition = Condition(name, above, (low + high) / 2)
            bad, good = count_covered_labels([condition], rows)
            gain = bad and bad * math.log2(
                bad / (bad + good) / (bad_before / len(rows))
            )
            feature_candidates.append(
                (gain, (high - low) / statistics.stdev(values), condition)
            )
        candidates += sorted(feature_candidates, key=lambda candidate: -candidate[0])[
            :1
        ]
    gain, _, best = max(candidates, default=(0, 0, None))
    return (
        (best, *reference_grow_rule([row for row in rows if holds([best], row)]))
        if gain > 0
        else ()
    )


def reference_decision_list(rows):
    pruning_set = [
        row for label in (0, 1) for row in [r for r in rows if r["good"] == label][2::3]
    ]
    grown_rule = reference_grow_rule([row for row in rows if row not in pruning_set])

    def score_prefix(prefix):
        bad, good = count_covered_labels(prefix, pruning_set)
        return (bad - good) / (bad + good + 2)

    rule = max(
        (grown_rule[: last + 1] for last in range(len(grown_rule))),
        key=score_prefix,
        default=(),
    )
    coverage = count_covered_labels(rule, rows), count_covered_labels(rule, pruning_set)
    if not rule or coverage[0][0] < 2 or any(bad < 4 * good for bad, good in coverage):
        return []
    return [
        rule,
        *reference_decision_list([row for row in rows if not holds(rule, row)]),
    ]


@pytest.mark.parametrize("seed", range(8))
def test_decision_list_matches_exhaustive_threshold_search(monkeypatch, seed):
    rows = make_noisy_sample(seed)
    monkeypatch.setattr(quality_rules, "labelled_sample", lambda *_: pd.DataFrame(rows))
    assert quality_rules.learn_rules(None, None) == reference_decision_list(rows) != []


@pytest.mark.parametrize("size", [0, 5, 6, 9, 30, 80])
def test_tree_node_selects_highest_gain_split(size):
    rng = np.random.default_rng(size)
    feature = rng.integers(0, 15, 80)
    gradient = rng.normal(size=80)
    hessian = rng.random(80) / 4
    rows = rng.permutation(80)[:size]

    def score_node(indices):
        return gradient[indices].sum() ** 2 / (hessian[indices].sum() + 1)

    splits = []
    for low, high in pairwise(sorted(set(feature[rows]))):
        children = rows[feature[rows] <= low], rows[feature[rows] > low]
        if min(map(len, children)) >= 3:
            splits.append(
                (sum(map(score_node, children)) - score_node(rows), (low + high) / 2)
            )
    levels = np.unique(feature, return_inverse=True)
    actual = quality_classifier._find_best_split(
        "words", *levels, rows, gradient, hessian
    )
    assert list(actual) == [
        (pytest.approx(gain), "words", threshold)
        for gain, threshold in sorted(splits)[-1:]
    ]


def test_line_dedup_agrees_with_exhaustive_chunk_comparison(spark):
    rng = random.Random(9)

    def generate_lines(seed, count):
        line_ids = (f"{seed}/{i}" for i in range(count))
        return [
            f"{generate_text(line_id, rng.choice([1, 2, 8, 30]))} {line_id}"
            for line_id in line_ids
        ]

    passages = [generate_lines(i, 12) for i in range(150)]
    texts = []
    for i in range(300):
        texts.append([])
        for pos, passage in enumerate(rng.sample(passages, 3)):
            start, end = sorted(rng.sample(range(13), 2))
            texts[-1] += passage[start:end] + generate_lines(
                f"{i}.{pos}", rng.randrange(3)
            )
    docs = documents(spark, ["\n".join(text) for text in texts])

    seen, n_removed = set(), 0
    for text, result in zip(
        texts, collect_column_by_id(without_repeated_chunks(docs), "text"), strict=True
    ):
        chunks = {
            tuple(text[start:end])
            for start, end in combinations(range(len(text) + 1), 2)
        }
        may_remove = [
            chunk
            for chunk in chunks & seen
            if len(chunk) > 1 and len("".join(chunk).encode()) >= 40
        ]
        must_remove = [
            chunk
            for chunk in may_remove
            if len(chunk) >= 5 or len(" ".join(chunk).split()) > 50
        ]
        removed_lines = set(text) - set(result.split("\n"))
        assert set().union(*must_remove) <= removed_lines <= set().union(*may_remove)
        assert result == "\n".join(line for line in text if line not in removed_lines)
        seen, n_removed = seen | chunks, n_removed + len(removed_lines)
    assert n_removed > 1000
