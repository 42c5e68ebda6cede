"""Tests comparing row pattern matching with Python regexes and the built-in detectors."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import bars, day, get_physical_plan, collect_sorted_tuples
from trendmill.functions.patterns import RowPattern
from trendmill.operators.averages import with_ma20
from trendmill.operators.row_patterns import SIDE_CONDITIONS, match_patterns
from trendmill.operators.signals import false_break_signals, false_breakdown_buys
from trendmill.sources.tables import read_table

# Overlapping conditions on close prices from 0 to 3, and the equivalent regex character classes.
CONDITIONS = {
    "A": "close_price < 2",
    "B": "close_price IN (1, 2)",
    "C": "close_price = 3",
}
REGEX_CHAR_CLASSES = str.maketrans({"A": "[01]", "B": "[12]", "C": "3"})


def random_pattern(rng, depth=2):
    if not depth:
        return rng.choice("ABC") + rng.choice(["", "", "", "?", "{1,2}"])
    subpatterns = (
        random_pattern(rng, rng.randrange(depth)) for _ in range(rng.randint(1, 3))
    )
    quantifier = rng.choice(["", "", "*", "+", "?", "{2}", "{2,}", "{0,2}", "{1,3}"])
    return f"({rng.choice(['', '', '|']).join(subpatterns)}){quantifier}"


def test_longest_match_per_day_agrees_with_brute_force(spark):
    rng = random.Random(7)
    candidates = (
        "".join(random_pattern(rng) for _ in range(rng.randint(1, 2)))
        for _ in range(90)
    )
    patterns = {
        pattern: pattern
        for pattern in candidates
        if not re.fullmatch(pattern.translate(REGEX_CHAR_CLASSES), "")
    }
    closes_by_symbol = {
        f"S{n}": rng.choices([0, 1, 2, 3, None], [5, 5, 5, 5, 1], k=12)
        for n in range(12)
    }
    expected = []
    for pattern in patterns:
        fullmatch = re.compile(pattern.translate(REGEX_CHAR_CLASSES)).fullmatch
        for code, closes in closes_by_symbol.items():
            encoded_closes = "".join(
                "-" if close is None else str(close) for close in closes
            )
            for end in range(len(encoded_closes)):
                if starts := [
                    n for n in range(end + 1) if fullmatch(encoded_closes, n, end + 1)
                ]:
                    match_span = day(end), day(starts[0]), end - starts[0] + 1
                    expected.append(
                        (pattern, code, *match_span, closes[starts[0]], closes[end])
                    )
    matches_df = match_patterns(bars(spark, **closes_by_symbol), CONDITIONS, patterns)
    assert (
        collect_sorted_tuples(matches_df) == sorted(expected) and len(expected) > 1000
    )


def test_supports_full_history_matches_and_named_conditions(spark):
    prices_df = bars(spark, X=[3, *[0] * 3000, 3], Y=[0, 3])
    close = F.col("close_price")
    conditions = {"low": close < 1, "lower": close < 0, "top": close > 2}
    matches_df = match_patterns(
        prices_df, conditions, {"valley": "top (low+ | lower)+ top"}
    )
    assert re.findall("Exchange|Python|Arrow|Join", get_physical_plan(matches_df)) == [
        "Exchange"
    ]
    assert collect_sorted_tuples(matches_df, "stock_code", "row_count") == [("X", 3002)]


def test_patterns_reproduce_both_false_break_detectors(spark, sample_dir):
    prices_df = with_ma20(read_table(spark, sample_dir, "daily_price")).filter(
        "ma20 IS NOT NULL"
    )
    rules = {"Buy_Granville2": "AB{1,5}AU", "Sell_Granville6": "BA{1,5}BD"}

    def match_signals(df):
        matches_df = match_patterns(df, SIDE_CONDITIONS, rules)
        return matches_df.selectExpr(
            "stock_code", "end_date", "row_count - 3 AS days", "pattern_name"
        )

    buys_df = (
        match_signals(prices_df).filter("pattern_name LIKE 'Buy%'").drop("pattern_name")
    )
    expected_df = false_breakdown_buys(prices_df)
    assert (
        collect_sorted_tuples(buys_df)
        == collect_sorted_tuples(
            expected_df, "stock_code", "buy_date", "tolerance_days"
        )
        != []
    )
    columns = "stock_code", "signal_date", "tolerance_days", "buy_or_sell"
    buy_sell_df = match_signals(prices_df.filter("trend IS NOT NULL"))
    assert collect_sorted_tuples(buy_sell_df) == collect_sorted_tuples(
        false_break_signals(prices_df), *columns
    )


@pytest.mark.parametrize(
    ("patterns", "complaint"),
    [
        (
            ["", "(A", "A)", "A|", "()", "*A", "A+*", "A{2,1}", "A{0}", "A{,2}", "A{2"],
            "malformed",
        ),
        (["AX", "A above"], "unknown condition"),
        (["A*", "A?B?", "A|B{0,3}", "(A*)+"], "zero rows"),
        (["(A{40}){40}", "A{999999999999}"], "spells out"),
    ],
)
def test_rejects_invalid_patterns(patterns, complaint):
    for pattern in patterns:
        with pytest.raises(ValueError, match=complaint):
            RowPattern(pattern, list(CONDITIONS))
