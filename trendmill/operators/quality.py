"""Data quality checks for errors in the stored history that would cause false signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.series import before, date_window
from trendmill.operators.calendar import with_calendar
from trendmill.schemas import BAR_KEY


def audit_bars(bars: DataFrame) -> DataFrame:
    """Check each bar against its own values and the previous close, returning one row per failure.

    `least` and `greatest` skip nulls, so a missing value neither triggers nor masks a finding.
    """
    close = F.col("close_price")
    high = F.col("high_price")
    low = F.col("low_price")
    checks = {
        "missing_close": close.isNull(),
        "nonpositive_price": F.least("open_price", high, low, close) <= 0,
        "high_below_low": high < low,
        "outside_range": (
            (F.greatest("open_price", close) > high)
            | (F.least("open_price", close) < low)
        ),
        "negative_amount": (
            (F.col("capacity") < 0) | (F.col("volume") < 0) | (F.col("trade_count") < 0)
        ),
        "change_mismatch": close - F.col("previous_close") != F.col("price_change"),
    }
    findings = [F.when(failed, finding) for finding, failed in checks.items()]
    return (
        bars.withColumn(
            "previous_close",
            F.last(close, ignorenulls=True).over(before(date_window())),
        )
        .filter(F.coalesce(*findings).isNotNull())
        .select(
            *BAR_KEY,
            F.explode(F.array_compact(F.array(*findings))).alias("finding"),
            "close_price",
            "previous_close",
        )
    )


def trading_gaps(bars: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing within each symbol's history."""
    window = date_window()
    return (
        with_calendar(bars, "trade_date")
        .select(
            "stock_code",
            F.lag("next_day").over(window).alias("gap_start"),
            F.col("previous_day").alias("gap_end"),
            (F.col("day_no") - F.lag("day_no").over(window) - 1).alias("missing_days"),
            F.lag("close_price").over(window).alias("close_before"),
            F.col("close_price").alias("close_after"),
        )
        .filter("missing_days > 0")
    )
