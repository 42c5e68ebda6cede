"""Backtest signals against forward returns, without price adjustments or transaction costs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.series import DATE_WINDOW_SQL, date_window, relative_change
from trendmill.labels import BUYS
from trendmill.operators.signals import detect_all_signals, with_primary_signal
from trendmill.operators.skew import with_running_total

HORIZONS = (5, 20, 60)


def is_buy() -> Column:
    """Return whether the row has a buy signal."""
    return F.col("buy_or_sell").isin(*BUYS)


def _with_exit_prices(prices: DataFrame, horizons: Sequence[int]) -> DataFrame:
    exits_sql = ", ".join(
        f"""struct({days} AS horizon_days,
            lead(trade_date, {days}) OVER ({DATE_WINDOW_SQL}) AS exit_date,
            lead(close_price, {days}) OVER ({DATE_WINDOW_SQL}) AS exit_close)"""
        for days in horizons
    )
    return prices.selectExpr("*", f"array({exits_sql}) AS _exits")


def _explode_exits(df: DataFrame) -> DataFrame:
    return (
        df.select("*", F.inline("_exits"))
        .drop("_exits")
        .withColumn("forward_return", relative_change("exit_close", "close_price"))
    )


def compute_daily_forward_returns(
    prices: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute the exit price and `forward_return` for each bar and horizon (measured in rows)."""
    return _explode_exits(_with_exit_prices(prices, horizons))


def compute_signal_forward_returns(
    prices: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute each signal's forward returns, flagging moves in the predicted direction as `hit`."""
    forward_return = F.col("forward_return")
    return _explode_exits(
        detect_all_signals(_with_exit_prices(prices, horizons))
    ).withColumn(
        "hit", F.when(is_buy(), forward_return > 0).otherwise(forward_return < 0)
    )


def build_scorecard(prices: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Compute hit rate and returns per rule, year and horizon, plus the base rate over all days."""
    group_cols = ["buy_or_sell", "signal_year", "horizon_days"]
    distribution = (
        compute_signal_forward_returns(prices, horizons)
        .withColumn("signal_year", F.year("signal_date"))
        .groupBy(*group_cols, "forward_return")
        .agg(
            F.count("*").alias("signals"),
            F.count("forward_return").alias("scored"),
            F.count_if("hit").alias("hits"),
        )
    )
    # Derive the median from ranks, since Spark's exact median holds a whole group in memory.
    ranked = with_running_total(distribution, "scored", ["forward_return"], group_cols)
    last_rank = F.col("running_total")
    group_size = F.col("group_total")
    first_rank = last_rank - F.col("scored") + 1
    is_median_row = (2 * last_rank >= group_size) & (2 * first_rank <= group_size + 2)
    scores = ranked.groupBy(*group_cols).agg(
        F.sum("signals").alias("signal_count"),
        F.sum("scored").alias("scored_count"),
        F.sum("hits").alias("hit_count"),
        F.try_divide(F.sum("hits"), F.sum("scored")).alias("hit_rate"),
        F.try_divide(
            F.sum(F.col("forward_return") * F.col("scored")), F.sum("scored")
        ).alias("mean_return"),
        F.avg(F.when(is_median_row, F.col("forward_return"))).alias("median_return"),
    )
    return scores.join(
        _compute_base_rates(prices, horizons), group_cols[1:], "left"
    ).select(
        *scores.columns,
        F.when(is_buy(), F.col("rise_rate"))
        .otherwise(F.col("fall_rate"))
        .alias("base_rate"),
    )


def _compute_base_rates(prices: DataFrame, horizons: Sequence[int]) -> DataFrame:
    forward_return = F.col("forward_return")
    return (
        compute_daily_forward_returns(prices, horizons)
        .groupBy(F.year("trade_date").alias("signal_year"), "horizon_days")
        .agg(
            F.avg((forward_return > 0).cast("int")).alias("rise_rate"),
            F.avg((forward_return < 0).cast("int")).alias("fall_rate"),
        )
    )


def match_round_trips(prices: DataFrame) -> DataFrame:
    """Match each buy that opens a position to the sell that closes it, if any.

    A position is open after any buy and closed after any sell, so only signals that change the
    position count as entries or exits.
    """
    position_changes = (
        with_primary_signal(prices)
        .filter("buy_or_sell IS NOT NULL")
        .withColumn("_was_open", F.lag(is_buy(), 1, False).over(date_window()))
        .filter(is_buy() != F.col("_was_open"))
    )
    return (
        position_changes.select(
            "stock_code",
            F.col("trade_date").alias("entry_date"),
            F.col("buy_or_sell").alias("entry_signal"),
            F.col("close_price").alias("entry_close"),
            F.lead("trade_date").over(date_window()).alias("exit_date"),
            F.lead("buy_or_sell").over(date_window()).alias("exit_signal"),
            F.lead("close_price").over(date_window()).alias("exit_close"),
        )
        .filter(F.col("entry_signal").isin(*BUYS))
        .withColumn("held_days", F.datediff("exit_date", "entry_date"))
        .withColumn("trip_return", relative_change("exit_close", "entry_close"))
    )
