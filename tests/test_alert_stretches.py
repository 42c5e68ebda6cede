"""Tests for which windows of closes the load-day replay passes to the signal detectors."""

import random

import numpy as np
import pyarrow as pa

from tests.support import FIRST_DAY, bars, collect_sorted_tuples
from trendmill.functions.series import DATE_WINDOW_SQL
from trendmill.operators import alert_history
from trendmill.operators.averages import with_ma20
from trendmill.operators.signals import with_price_patterns


def test_replay_skips_load_days_without_moving_average_crossover():
    days = list(range(100))
    closes = {
        "day": days,
        "load_day": days,
        "cents": [1000 + day for day in days[:-1]] + [1],
    }
    table = pa.table(closes | {"stock_code": ["A"] * 100, "is_wanted": [True] * 100})
    assert alert_history._build_replay_windows(table, 20, 13)[
        "load_day"
    ].to_pylist() == [99]


def test_prefilter_keeps_every_row_with_a_price_pattern(spark):
    closes = random.Random(1).choices(
        [0.98, 0.99, 1, 1.01, 1.02, None], [40] * 5 + [1], k=3000
    )
    prices = with_ma20(bars(spark, A=closes)).selectExpr("*", "0 AS _direction")
    matches = with_price_patterns(prices, "true", DATE_WINDOW_SQL).filter(
        "_broke_through OR _break_days > 0"
    )
    indices = [
        (day - FIRST_DAY).days
        for (day,) in collect_sorted_tuples(matches, "trade_date")
    ]
    cents = np.array(
        [round(100 * close) if close else alert_history._NO_CLOSE for close in closes]
    )
    assert len(indices) > 50
    assert all(
        alert_history._may_signal(cents[: index + 1], index) for index in indices
    )
