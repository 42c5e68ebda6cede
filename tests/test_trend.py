"""Tests for trend labels and summaries."""

import pytest

from tests.support import TREND_LABELS, bars, column, collect_sorted_tuples
from trendmill.arguments import TrendSettings
from trendmill.operators.trend import trend_summary, with_trend


@pytest.mark.parametrize(
    ("averages", "lookback", "decision", "labels", "counts"),
    [
        ([10, 10.1, 10.2, 10.3, 10.3, 10.2, 10.1, 10], 5, 3, "FFFUUFFD", (5, 0, 3, 1)),
        ([10, 11, 12, 11, 10], 5, 2, "FFUUU", (5, 2, 2, 0)),
        ([10, 11, 12, 13], 3, 3, "FFFF", (3, 2, 0, 0)),
        ([10, 11, 12], 1, 1, "FFF", (1, 0, 0, 0)),
        ([None, 10, None, 11, 12], 3, 2, "-F-FU", (3, 2, 0, 0)),
        ([12, 11, 10], 5000, 2, "FFD", (3, 0, 2, 0)),
    ],
)
def test_trend_labels_and_latest_window_counts(
    spark, averages, lookback, decision, labels, counts
):
    prices_df = bars(spark, A=averages).withColumnRenamed("close_price", "ma20")
    settings = TrendSettings("MA20", lookback, decision)
    assert column(with_trend(prices_df, settings), "trend") == [
        TREND_LABELS[key] for key in labels
    ]

    summary_df = trend_summary(prices_df, settings)
    columns = ("total_days", "up_days", "down_days", "no_change_days", "trend")
    assert collect_sorted_tuples(summary_df, *columns) == [
        (*counts, TREND_LABELS[labels[-1]])
    ]


def test_moving_average_name_ignores_case_and_surrounding_whitespace():
    settings = TrendSettings(" ma60\t")
    assert (settings.average, settings.column, settings.span) == ("MA60", "ma60", 60)


@pytest.mark.parametrize(
    "arguments",
    [("MA30", 5, 3), ("MA5", 5, 0), ("MA5", 2, 3), ("MA5", -1, -2), ("MA5", 5.5, 3)],
)
def test_invalid_settings_are_rejected(arguments):
    with pytest.raises(ValueError):
        TrendSettings(*arguments)
