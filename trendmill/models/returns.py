"""Daily returns, as rows and as one series per symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.numbers import to_cents
from trendmill.functions.series import date_window, relative_change
from trendmill.schemas import BAR_KEY


def with_daily_returns(bars: DataFrame) -> DataFrame:
    """Return each bar's key and `daily_return`.

    The return is null unless both the current and previous close are positive. Dividing integer
    cents gives identical doubles for equal ratios, so constant series stay exactly constant.
    """
    return (
        bars.withColumn("_cents", to_cents("close_price"))
        .withColumn("_previous", F.lag("_cents").over(date_window()))
        .select(*BAR_KEY, relative_change("_cents", "_previous").alias("daily_return"))
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns, dropping rows where `daily_return` is null."""
    return with_daily_returns(bars).filter("daily_return IS NOT NULL")


def collect_series(df: DataFrame, column: str) -> DataFrame:
    """Aggregate to one row per symbol with arrays `days` (epoch days) and `values`, oldest first.

    `df` must have one row per symbol and day, so that the date range bounds the array size.
    """
    point = F.struct(
        F.unix_date("trade_date").alias("day"), F.col(column).alias("value")
    )
    return (
        df.groupBy("stock_code")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .selectExpr("stock_code", "points.day AS days", "points.value AS values")
    )
