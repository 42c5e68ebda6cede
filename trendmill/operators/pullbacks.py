"""Buy and sell signals for Granville's rules 3, 4, 7 and 8, based on reversals in the close.

* Pullback (rules 3 and 7): the close nears the average, then resumes the trend without touching it.
* Overextension (rules 4 and 8): the close moves far from the average with the trend, then reverses.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.series import date_window
from trendmill.labels import (
    DOWN,
    PULLBACK_BUY,
    PULLBACK_SELL,
    STRETCH_BUY,
    STRETCH_SELL,
    UP,
)
from trendmill.operators.signals import SIDE

PULLBACK_THRESHOLD = Decimal("0.02")
OVEREXTENSION_THRESHOLD = Decimal("0.10")


def detect_pullbacks_and_overextensions(
    prices: DataFrame,
    pullback_threshold: Decimal = PULLBACK_THRESHOLD,
    overextension_threshold: Decimal = OVEREXTENSION_THRESHOLD,
) -> DataFrame:
    """Return a signal on the day after each pullback or overextension reversal.

    The pivot close must be within `pullback_threshold` of `ma20` or beyond
    `overextension_threshold`, both given as fractions of `ma20`. Like the paired detectors, this
    only considers rows with non-null `ma20` and `trend`.
    """
    close = F.col("close_price")
    side = F.expr(SIDE)
    trend = F.col("trend")
    pivot, pre_pivot = (F.lag(close, offset).over(date_window()) for offset in (1, 2))
    pivot_ma = F.lag("ma20").over(date_window())
    side_sum = (
        side + F.lag(side, 1).over(date_window()) + F.lag(side, 2).over(date_window())
    )
    trough = (pivot < pre_pivot) & (pivot < close)
    peak = (pivot > pre_pivot) & (pivot > close)
    uptrend, downtrend = trend == UP, trend == DOWN
    label = (
        F.when(
            uptrend
            & (side_sum == 3)
            & trough
            & (pivot <= pivot_ma * (1 + pullback_threshold)),
            PULLBACK_BUY,
        )
        .when(
            downtrend
            & (side_sum == -3)
            & peak
            & (pivot >= pivot_ma * (1 - pullback_threshold)),
            PULLBACK_SELL,
        )
        .when(
            downtrend & trough & (pivot < pivot_ma * (1 - overextension_threshold)),
            STRETCH_BUY,
        )
        .when(
            uptrend & peak & (pivot > pivot_ma * (1 + overextension_threshold)),
            STRETCH_SELL,
        )
    )
    return (
        prices.dropna(subset=["ma20", "trend"])
        .withColumns({"signal_date": F.col("trade_date"), "buy_or_sell": label})
        .filter("buy_or_sell IS NOT NULL")
        .select(
            "stock_code", "signal_date", "buy_or_sell", "close_price", "ma20", "trend"
        )
    )
