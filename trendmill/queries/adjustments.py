"""Queries that adjust for splits and dividends."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators import adjustments
from trendmill.queries import sql_parts as sql
from trendmill.queries.outcomes import SIGNAL_ROUND_TRIPS_SQL
from trendmill.schemas import BAR_KEY
from trendmill.sources.tables import read_table


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust close prices for splits and dividends to prevent false signals."""
    closes = read_table(spark, data_dir, "daily_price").select(*BAR_KEY, "close_price")
    corporate_actions = read_table(spark, data_dir, "corporate_actions")
    return adjustments.with_adjusted_closes(closes, corporate_actions)


SPLIT_ADJUSTED_PRICES_SQL = """
WITH actions AS (
    SELECT DISTINCT ON (stock_code, ex_date) stock_code AS code, ex_date,
        coalesce(split_ratio, 1) AS ratio, coalesce(cash_dividend, 0) AS dividend
    FROM corporate_actions ORDER BY announced_at DESC, action_id DESC),
priced AS (
    SELECT actions.*, max(trade_date) AS newest,
        arg_max(close_price, trade_date)
            FILTER (WHERE close_price > 0 AND trade_date < ex_date) AS p
    FROM actions JOIN daily_price ON stock_code = code GROUP BY ALL)
SELECT stock_code, trade_date, close_price,
    coalesce(product((p - dividend) / (p::DOUBLE * ratio)), 1) AS adjust_factor,
    close_price * adjust_factor AS adjusted_close
FROM daily_price LEFT JOIN priced ON code = stock_code AND ex_date > trade_date
    AND ex_date <= newest AND ratio > 0 AND dividend >= 0 AND dividend < p
GROUP BY stock_code, trade_date, close_price
"""


def adjusted_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which signals are retained, added or removed by split and dividend adjustment."""
    closes = read_table(spark, data_dir, "daily_price").select(*BAR_KEY, "close_price")
    return adjustments.compare_adjusted_signals(
        closes, read_table(spark, data_dir, "corporate_actions")
    )


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily performance of trading all signals against buy-and-hold on all symbols."""
    bars = read_table(spark, data_dir, "daily_price").select(
        *BAR_KEY, "close_price", "trend"
    )
    return adjustments.backtest(bars, read_table(spark, data_dir, "corporate_actions"))


PORTFOLIO_BACKTEST_SQL = f"""
WITH trips AS ({SIGNAL_ROUND_TRIPS_SQL}),
growths AS (
    SELECT stock_code, trade_date,
        adjusted_close / lag(adjusted_close) OVER ({sql.SYMBOL_WINDOW}) AS growth,
        EXISTS (
            FROM trips WHERE trips.stock_code = bars.stock_code AND entry_date < trade_date
                AND trade_date <= coalesce(exit_date, trade_date)) AS held
    FROM ({SPLIT_ADJUSTED_PRICES_SQL}) bars WHERE close_price > 0),
accounts AS (
    SELECT trade_date, product(coalesce(growth, 1)) OVER ({sql.SYMBOL_WINDOW}) AS holding,
        product(if(held, coalesce(growth, 1), 1)) OVER ({sql.SYMBOL_WINDOW}) AS strategy
    FROM (SELECT DISTINCT stock_code FROM daily_price)
    CROSS JOIN (SELECT DISTINCT trade_date FROM daily_price)
    LEFT JOIN growths USING (stock_code, trade_date))
SELECT trade_date,
    (SELECT count(*) FROM trips WHERE entry_date <= trade_date
        AND coalesce(exit_date > trade_date, true)) AS open_positions,
    avg(strategy) AS strategy_value, avg(holding) AS holding_value,
    strategy_value / max(strategy_value) OVER (ORDER BY trade_date) AS peak_share
FROM accounts GROUP BY trade_date
"""
