"""Market-wide aggregates and rankings. Inputs are bars with `ma20`."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.arguments import REPORT_ROWS
from trendmill.functions.numbers import divide_half_even, to_cents
from trendmill.functions.series import date_window, relative_change, cumulative_frame
from trendmill.labels import DOWN, FLAT, UP
from trendmill.operators.constituents import latest_name
from trendmill.operators.keyed import top_n_per_key
from trendmill.operators.signals import SIDE, with_primary_signal

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def market_breadth(prices: DataFrame) -> DataFrame:
    """Count symbols per day by price direction, position relative to `ma20`, and trend.

    The advance-decline line uses an unpartitioned window over daily totals, at most 366 per year.
    """
    change = F.col("price_change")
    trend = F.col("trend")
    advancers = F.count_if(change > 0)
    decliners = F.count_if(change < 0)
    above_count = F.count_if(F.expr(SIDE) > 0)
    cumulative_window = cumulative_frame(Window.orderBy("trade_date"))
    return prices.groupBy("trade_date").agg(
        F.count("*").alias("symbol_count"),
        advancers.alias("advancers"),
        decliners.alias("decliners"),
        F.sum(advancers - decliners).over(cumulative_window).alias("advance_line"),
        F.count("ma20").alias("with_ma20"),
        above_count.alias("above_ma20"),
        F.count_if(F.expr(SIDE) < 0).alias("below_ma20"),
        F.try_divide(above_count, F.count("ma20")).alias("above_share"),
        F.count_if(trend == UP).alias("up_count"),
        F.count_if(trend == DOWN).alias("down_count"),
        F.count_if(trend == FLAT).alias("flat_count"),
    )


def deviation_leaders(prices: DataFrame, n: int = REPORT_ROWS) -> DataFrame:
    """Return each day's top `n` symbols on either side of `ma20`, by percentage deviation."""
    deviation_ppm = divide_half_even(
        to_cents("abs(close_price - ma20)") * 1_000_000, to_cents("ma20")
    )
    deviations = prices.filter(
        "close_price > 0 AND ma20 > 0 AND close_price <> ma20"
    ).withColumns({"_side": F.expr(SIDE), "_millionths": deviation_ppm})
    order_by = [F.desc("_millionths"), "stock_code"]
    deviation_pct = F.col("_side") * F.col("_millionths") * Decimal("0.0001")
    return top_n_per_key(
        deviations, ["trade_date", "_side"], order_by, n, "place"
    ).select(
        "trade_date",
        F.when(F.col("_side") > 0, "above").otherwise("below").alias("side"),
        "place",
        "stock_code",
        "close_price",
        "ma20",
        deviation_pct.cast("decimal(18,4)").alias("deviation_pct"),
    )


def compute_deviation_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate quantiles of the close's relative deviation from `ma20`, per month and overall."""
    deviations = prices.select(
        F.trunc("trade_date", "month").alias("month"),
        relative_change("close_price", "ma20").alias("deviation"),
    ).filter("deviation IS NOT NULL")
    quantiles = F.percentile_approx(
        "deviation", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        deviations.rollup("month")
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .select(
            F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias(
                "time_span"
            ),
            "row_count",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def build_screener(prices: DataFrame, constituents: DataFrame) -> DataFrame:
    """Return one row per symbol with its latest name, close, `ma20`, trend label and signal."""
    row_no = F.col("_row_no")
    signal_row_no = F.when(F.col("buy_or_sell").isNotNull(), row_no)
    snapshot = (
        with_primary_signal(prices)
        .withColumn("_row_no", F.row_number().over(date_window()))
        .groupBy("stock_code")
        .agg(
            F.max("trade_date").alias("last_date"),
            F.max_by("close_price", row_no).alias("close_price"),
            F.max_by("ma20", row_no).alias("ma20"),
            F.max_by("trend", F.when(F.col("trend") != "", row_no)).alias("trend"),
            F.max_by("trade_date", signal_row_no).alias("signal_date"),
            F.max_by("buy_or_sell", signal_row_no).alias("buy_or_sell"),
            (F.max(row_no) - F.max(signal_row_no)).alias("rows_since"),
        )
    )
    names = constituents.groupBy("stock_code").agg(latest_name())
    return names.join(snapshot, "stock_code", "right")
