"""Back-adjustment of closes for splits and dividends, and backtesting of signals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.arguments import DEFAULT_TREND, TrendSettings
from trendmill.functions.columns import make_struct
from trendmill.functions.series import (
    before,
    date_window,
    series_window_sql,
    cumulative_frame,
    unbounded_frame,
)
from trendmill.operators.averages import with_ma20
from trendmill.operators.keyed import first_row_per_key
from trendmill.operators.outcomes import is_buy
from trendmill.operators.signals import detect_all_signals, with_primary_signal
from trendmill.operators.trend import with_indicators
from trendmill.schemas import BAR_KEY, PRICE, SIGNAL_KEY


def get_latest_actions(notices: DataFrame) -> DataFrame:
    """Return the latest corporate action notice per symbol and ex-date, including withdrawals."""
    key = ["stock_code", "ex_date"]
    return first_row_per_key(
        notices.dropna(subset=key), key, [F.desc("announced_at"), F.desc("action_id")]
    )


def with_adjusted_closes(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Add `adjust_factor`, the product of the factors of all later actions, and `adjusted_close`.

    An action's factor is `(P - dividend) / (P * ratio)`, where P is the last positive close before
    the ex-date. An action is ignored if there is no such close, if its ratio or dividend is
    invalid, or if it falls after the symbol's latest bar. Actions and bars are unioned and sorted
    per symbol to avoid a join.
    """
    actions = get_latest_actions(notices).selectExpr(
        "stock_code",
        "ex_date AS trade_date",
        "coalesce(split_ratio, 1) AS _ratio",
        "zeroifnull(cash_dividend) AS _dividend",
    )
    is_bar = F.col("_ratio").isNull()
    symbol_window = Window.partitionBy("stock_code")
    past_window = cumulative_frame(symbol_window.orderBy("trade_date", is_bar))
    future_window = cumulative_frame(
        symbol_window.orderBy(F.desc("trade_date"), is_bar.desc())
    )
    positive_close = F.when(F.col("close_price") > 0, F.col("close_price"))
    factor = F.expr("""CASE
        WHEN _has_later_bar AND _ratio > 0 AND _dividend >= 0 AND _dividend < _price
        THEN double(_price - _dividend) / double(_price * _ratio) ELSE 1 END""")
    return (
        bars.unionByName(actions, allowMissingColumns=True)
        .withColumn(
            "_price", F.last(positive_close, ignorenulls=True).over(past_window)
        )
        .withColumn("_has_later_bar", F.max(is_bar).over(future_window))
        .withColumn("adjust_factor", F.product(factor).over(future_window))
        .filter(is_bar)
        .withColumn("adjusted_close", F.col("close_price") * F.col("adjust_factor"))
        .drop("_ratio", "_dividend", "_price", "_has_later_bar")
    )


def build_adjusted_history(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Replace closes with adjusted closes, rounded to cents, for averages, trends and detectors."""
    adjusted = with_adjusted_closes(bars, notices)
    return adjusted.withColumn("close_price", _adjusted_price()).select(*bars.columns)


def _adjusted_price() -> Column:
    return F.bround("adjusted_close", 2).try_cast(PRICE)


def compare_adjusted_signals(
    bars: DataFrame, notices: DataFrame, settings: TrendSettings = DEFAULT_TREND
) -> DataFrame:
    """Return signals from the stored and adjusted series, with each series' triggering close.

    `adjustment` says whether adjusting `confirmed`, `removed` or `added` the signal. Averages and
    trends are computed for both series, reusing the shuffle by symbol that adjusts the closes.
    """
    versions = F.array(
        make_struct(is_adjusted=False, close_price=F.col("close_price")),
        make_struct(is_adjusted=True, close_price=_adjusted_price()),
    )
    closes = with_adjusted_closes(bars, notices).select(*BAR_KEY, F.inline(versions))
    window_sql = series_window_sql("is_adjusted")
    is_adjusted = F.col("is_adjusted")
    signals = detect_all_signals(
        with_indicators(closes, settings, [20], window_sql), window_sql
    )
    adjustment = F.when(F.every(is_adjusted), "added").when(
        F.every(~is_adjusted), "removed"
    )
    return signals.groupBy(*SIGNAL_KEY).agg(
        F.max(F.when(~is_adjusted, F.col("close_price"))).alias("close_price"),
        F.max(F.when(is_adjusted, F.col("close_price"))).alias("adjusted_close"),
        adjustment.otherwise("confirmed").alias("adjustment"),
    )


def backtest(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute daily mean equity across symbols for the signal strategy and for buy-and-hold.

    Each symbol's equity starts at 1 and compounds with the adjusted close. The strategy is invested
    only from the day after a buy through the day of the next sell. Signals come from the stored
    closes and trends. `peak_share` is the strategy's value divided by its running maximum.

    Per-bar deltas are summed by day, and only those daily totals pass through a single-partition
    window. Accumulating deltas means that a symbol needs no row for days on which it did not
    trade.
    """
    running_window = cumulative_frame(date_window())
    price = F.when(F.col("close_price") > 0, F.col("adjusted_close"))
    growth = F.try_divide(
        price, F.last(price, ignorenulls=True).over(before(date_window()))
    )
    is_open = F.zeroifnull(
        F.last(is_buy().cast("int"), ignorenulls=True).over(running_window)
    )

    def compound(factor: Column) -> Column:
        return F.product(F.coalesce(factor, F.lit(1.0))).over(running_window)

    def daily_delta(name: str, start: float) -> Column:
        return (F.col(name) - F.lag(name, 1, start).over(date_window())).alias(name)

    deltas = (
        with_primary_signal(with_ma20(with_adjusted_closes(bars, notices)))
        .withColumns({"growth": growth, "open": is_open, "listed": F.lit(1)})
        .withColumn(
            "held", F.when(F.lag("open").over(date_window()) == 1, F.col("growth"))
        )
        .withColumns(
            {"strategy": compound(F.col("held")), "holding": compound(F.col("growth"))}
        )
        .select(
            "trade_date",
            *(daily_delta(count_col, start=0) for count_col in ("listed", "open")),
            *(
                daily_delta(equity_col, start=1)
                for equity_col in ("strategy", "holding")
            ),
        )
    )
    daily_totals = deltas.groupBy("trade_date").agg(
        *(F.sum(name).alias(name) for name in deltas.columns[1:])
    )
    calendar_window = Window.orderBy("trade_date")
    symbol_count = F.sum("listed").over(unbounded_frame(calendar_window))
    equity_curves = daily_totals.select(
        "trade_date",
        F.sum("open").over(cumulative_frame(calendar_window)).alias("open_positions"),
        (
            1 + F.sum("strategy").over(cumulative_frame(calendar_window)) / symbol_count
        ).alias("strategy_value"),
        (
            1 + F.sum("holding").over(cumulative_frame(calendar_window)) / symbol_count
        ).alias("holding_value"),
    )
    peak = F.max("strategy_value").over(cumulative_frame(calendar_window))
    return equity_curves.withColumn("peak_share", F.col("strategy_value") / peak)
