"""Tests for signals before and after adjusting for splits and dividends."""

from decimal import Decimal

import pytest

from tests.support import bars, day, make_df, get_physical_plan, collect_sorted_tuples
from trendmill.operators.adjustments import (
    build_adjusted_history,
    compare_adjusted_signals,
)
from trendmill.operators.signals import compute_signals_from_bars
from trendmill.schemas import CORPORATE_ACTIONS, SIGNAL_KEY
from trendmill.sources.tables import read_table


def test_sell_signal_is_removed_for_split_and_confirmed_for_crash(spark):
    # The price halves on day 40, and the second drop in the average changes the trend from up to flat.
    closes = [100] * 30 + [101] * 10 + [50.5] * 2
    history = bars(spark, SPLIT=closes, CRASH=closes)
    split = {"stock_code": "SPLIT", "ex_date": day(40), "split_ratio": Decimal(2)}
    corporate_actions = make_df(spark, [split], CORPORATE_ACTIONS)
    signals = compare_adjusted_signals(history, corporate_actions)
    assert collect_sorted_tuples(
        signals, "stock_code", "signal_date", "adjusted_close", "adjustment"
    ) == [
        ("CRASH", day(41), Decimal("50.50"), "confirmed"),
        ("SPLIT", day(41), None, "removed"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_comparison_matches_separate_runs_and_shuffles_bars_once(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    history = read_table(spark, data_dir, "daily_price")
    corporate_actions = read_table(spark, data_dir, "corporate_actions")
    comparison = compare_adjusted_signals(history, corporate_actions)
    for prices, excluded_status, price_col in [
        (history, "added", "close_price"),
        (
            build_adjusted_history(history, corporate_actions),
            "removed",
            "adjusted_close",
        ),
    ]:
        actual = collect_sorted_tuples(
            comparison.filter(comparison.adjustment != excluded_status),
            *SIGNAL_KEY,
            price_col
        )
        assert actual == collect_sorted_tuples(
            compute_signals_from_bars(prices), *SIGNAL_KEY, "close_price"
        )
    # One exchange shuffles the bars; the other selects the corporate actions still in effect.
    assert get_physical_plan(comparison).count("Exchange") == 2
