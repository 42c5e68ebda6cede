"""Tests for the four signal detectors.

Test cases encode one row per character. The close is above (A), below (B) or equal to (E) a moving
average of 100, or null (N); M marks a row with no moving average. Trends are up (U), down (D),
flat (F), null (-) or an empty string (?).
"""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import TREND_LABELS, day, make_df, to_price, collect_sorted_tuples
from trendmill.operators import signals
from trendmill.operators.averages import with_ma20
from trendmill.operators.sql_functions import register_detectors
from trendmill.schemas import STORED_PRICES
from trendmill.sources.tables import read_table

CLOSES = {"A": 101, "B": 99, "E": 100, "N": None, "M": 99}

# Each case is (sides, trends, buy-only result, buy/sell result). Results apply to the last row.
BREAKOUT_CASES = {
    "down to flat": ("BBBBBBBBA", "DDDDDDDDF", True, "Buy"),
    "flat to up, 6 of 8": ("BBAABBBBA", "FFFFFFFFU", True, "Buy"),
    "only 5 of 8": ("BBAAABBBA", "DDDDDDDDF", False, None),
    "six rows suffice": ("BBBBBBA", "DDDDDDF", True, "Buy"),
    "already above": ("BBBBBBAAA", "DDDDDDDDF", True, "Buy"),
    "ninth row is too old": ("BBBBBBAAAA", "DDDDDDDDDF", False, None),
    "direct reversal": ("BBBBBBBBA", "DDDDDDDDU", False, None),
    "close on the average": ("BBBBBBBBE", "DDDDDDDDF", False, None),
    "null trend": ("BBBBBBBBA", "DDDDDDD-F", False, "Buy"),
    "empty trend": ("BBBBBBBBA", "DDDDDDD?F", False, None),
    "null average takes no row": ("BBBBBBMMMA", "DDDDDDDDDF", True, "Buy"),
    "null close takes a row": ("BBBBBBNNNA", "DDDDDDDDDF", False, None),
    "up to flat": ("AAAAAAAAB", "UUUUUUUUF", False, "Sell"),
    "flat to down": ("AAAAAAAAB", "FFFFFFFFD", False, "Sell"),
}

# Each case is (sides, trends, buy-only result, buy/sell result). Results are (row, break length).
FALSE_BREAK_CASES = {
    "one day": ("ABAA", "UUUU", (4, 1), (4, 1)),
    "two days": ("ABBAA", "UUUUU", (5, 2), (5, 2)),
    "five days": ("ABBBBBAA", "UUUUUUUU", (8, 5), (8, 5)),
    "six days": ("ABBBBBBAA", "UUUUUUUUU", None, None),
    "fires once": ("ABAAA", "UUUUU", (4, 1), (4, 1)),
    "only the last trend counts": ("ABAA", "DDDU", (4, 1), (4, 1)),
    "flat today": ("ABAA", "UUUF", None, None),
    "a touch is no dip": ("AEAA", "UUUU", None, None),
    "nothing before the dip": ("BAA", "UUU", None, None),
    "null trend": ("ABBAA", "U-UUU", (5, 2), (5, 1)),
    "spike": ("BAAABB", "DDDDDD", None, (6, 3)),
}


def make_prices_df(spark, cases):
    rows = [
        {
            "stock_code": name,
            "trade_date": day(row_number),
            "close_price": to_price(CLOSES[side]),
            "ma20": None if side == "M" else to_price(100),
            "trend": TREND_LABELS[trend],
        }
        for name, (sides, trends, *_) in cases.items()
        for row_number, (side, trend) in enumerate(zip(sides, trends, strict=True), 1)
    ]
    return make_df(spark, rows, STORED_PRICES)


@pytest.fixture
def sample_prices(spark, sample_dir):
    return with_ma20(read_table(spark, sample_dir, "daily_price"))


def test_breakout_buys(spark):
    actual_df = signals.breakout_buys(make_prices_df(spark, BREAKOUT_CASES))
    expected = [
        (name, day(len(sides)))
        for name, (sides, _, expects_buy, _) in BREAKOUT_CASES.items()
        if expects_buy
    ]
    assert collect_sorted_tuples(actual_df, "stock_code", "buy_date") == sorted(
        expected
    )


def test_breakout_signals(spark):
    actual_df = signals.breakout_signals(make_prices_df(spark, BREAKOUT_CASES))
    labels = {"Buy": "Buy_Granville1", "Sell": "Sell_Granville5"}
    expected = [
        (name, day(len(sides)), labels[signal_type])
        for name, (sides, *_, signal_type) in BREAKOUT_CASES.items()
        if signal_type
    ]
    assert collect_sorted_tuples(
        actual_df, "stock_code", "signal_date", "buy_or_sell"
    ) == sorted(expected)


@pytest.mark.parametrize("tolerance", [None, 1, 2, 5])
def test_tolerance_matches_exact_break_length(spark, tolerance):
    prices_df = make_prices_df(spark, FALSE_BREAK_CASES)
    buy_only_df = signals.false_breakdown_buys(prices_df, tolerance)
    buy_sell_df = signals.false_break_signals(prices_df, tolerance)
    for result_index, actual_df in [(2, buy_only_df), (3, buy_sell_df)]:
        matches = {
            name: case[result_index]
            for name, case in FALSE_BREAK_CASES.items()
            if case[result_index]
        }
        expected = [
            (name, day(row_number), days)
            for name, (row_number, days) in matches.items()
            if tolerance in (None, days)
        ]
        assert collect_sorted_tuples(
            actual_df, *actual_df.columns[:2], "tolerance_days"
        ) == sorted(expected)


def test_only_buy_detector_accepts_six_day_tolerance_and_returns_empty(spark):
    prices_df = make_prices_df(spark, FALSE_BREAK_CASES)
    assert signals.false_breakdown_buys(prices_df, 6).isEmpty()
    for detector, tolerance in [
        (signals.RULE2, 0),
        (signals.RULE2, 7),
        (signals.RULE2_6, 6),
    ]:
        with pytest.raises(ValueError, match="tolerance"):
            signals.run_detector(prices_df, detector, tolerance)


@pytest.mark.parametrize(
    "detector", signals.DETECTORS, ids=lambda detector: detector.job_name
)
def test_symbol_filter_returns_matching_signals_newest_first(sample_prices, detector):
    all_signals = signals.run_detector(sample_prices, detector).collect()
    code = all_signals[0].stock_code
    symbol_signals = signals.run_detector(
        sample_prices, detector, code=f" {code}\t"
    ).collect()
    assert symbol_signals == [row for row in all_signals if row.stock_code == code]
    assert symbol_signals == sorted(symbol_signals, reverse=True)
    with pytest.raises(ValueError, match="empty"):
        signals.run_detector(sample_prices, detector, code=" ")


def test_signals_are_independent_of_future_rows_and_row_order(spark, sample_dir):
    history_df = read_table(spark, sample_dir, "daily_price")
    shuffled_past_df = history_df.filter(F.col("trade_date") < day(0)).repartition(
        5, "close_price"
    )
    expected_df = signals.compute_signals_from_bars(history_df).filter(
        F.col("signal_date") < day(0)
    )
    assert (
        collect_sorted_tuples(signals.compute_signals_from_bars(shuffled_past_df))
        == collect_sorted_tuples(expected_df)
        != []
    )


@pytest.mark.parametrize("precompute", [False, True])
def test_sql_functions_match_python_api(spark, precompute):
    prices_df = make_prices_df(spark, FALSE_BREAK_CASES)
    register_detectors(prices_df, precompute)
    query = "SELECT * FROM false_break_signals(:code, :days)"
    for code, days in [
        (None, 1),
        (" spike ", 3),
        ("one day", None),
        ("' OR true --", 1),
    ]:
        sql_df = spark.sql(query, args={"code": code, "days": days})
        assert collect_sorted_tuples(sql_df) == collect_sorted_tuples(
            signals.false_break_signals(prices_df, days, code)
        )
    assert spark.sql("SELECT * FROM false_breakdown_buys(tolerance => 6)").isEmpty()


@pytest.mark.parametrize(
    "call",
    [
        "false_break_signals('none', 6)",
        "false_breakdown_buys(NULL, 0)",
        "breakout_buys(' ')",
    ],
)
def test_sql_functions_reject_invalid_arguments_on_empty_input(spark, call):
    register_detectors(make_prices_df(spark, {}))
    with pytest.raises(PySparkException, match="must"):
        spark.sql(f"SELECT * FROM {call}").collect()
