"""Tests for simple and exponential moving averages."""

import pytest

from tests.support import bars, column, to_price, collect_sorted_tuples
from trendmill.operators.averages import with_moving_averages
from trendmill.queries.averages import exponential_averages
from trendmill.schemas import SPANS
from trendmill.sources.tables import read_table

WARM_UP = [None] * 4


@pytest.mark.parametrize(
    ("span", "closes", "expected"),
    [
        (5, [10, 11, 12, 13, 14, 15], [*WARM_UP, 12, 13]),
        (5, [*[10] * 5, None, *[20] * 5], [*WARM_UP, 10, None, *WARM_UP, 20]),
        (5, [None, 10, 10, 10, 10, 10.03], [None, *WARM_UP, 10.01]),
        (2, [10, 10.01, 10.02, -10.03, -10], [None, 10, 10.02, 0, -10.02]),
        (2, [99_999_999.99, 99_999_999.98], [None, 99_999_999.98]),
    ],
)
def test_moving_averages_require_full_window_and_round_half_even(
    spark, span, closes, expected
):
    averages_df = with_moving_averages(bars(spark, A=closes), [span])
    assert column(averages_df, f"ma{span}") == [to_price(value) for value in expected]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_exponential_averages_follow_the_recurrence(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history = read_table(spark, data_dir, "daily_price")
    closes = collect_sorted_tuples(history, "stock_code", "trade_date", "close_price")
    expected_emas = {}
    actual_rows = collect_sorted_tuples(exponential_averages(spark, data_dir))
    for (code, day, close), row in zip(closes, actual_rows, strict=True):
        assert row[:2] == (code, day)
        if close is None or close <= 0:
            assert set(row[2:]) == {None}
            continue
        previous = expected_emas.get(code, [float(close)] * len(SPANS))
        expected_emas[code] = [
            ema + 2 / (n + 1) * (float(close) - ema) for n, ema in zip(SPANS, previous)
        ]
        assert row[2:] == pytest.approx(expected_emas[code], rel=1e-12)
