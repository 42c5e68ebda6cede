"""Queries that detect, explain and export buy and sell signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.operators import pullbacks, signals
from trendmill.operators.averages import with_ma20
from trendmill.operators.sql_functions import register_detectors
from trendmill.plans import signals as jobs
from trendmill.queries import sql_parts as sql
from trendmill.schemas import SIGNALS
from trendmill.session import new_scratch_path
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table
from trendmill.sources.text_files import read_signal_json


def _read_prices_with_ma20(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_ma20(read_table(spark, data_dir, "daily_price"))


def breakout_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rule 1 buys: a close above MA20 after a period below it, as the trend turns up."""
    return signals.breakout_buys(_read_prices_with_ma20(spark, data_dir))


BREAKOUT_BUYS_SQL = f"""
SELECT stock_code, signal_date AS buy_date, close_price, ma20, previous_trend,
    trend AS current_trend
FROM {sql.DETECTED_SIGNALS} WHERE detector = 'rule1'
"""


def breakout_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rule 1 buys and rule 5 sells: MA20 breakouts confirmed by the trend."""
    return signals.breakout_signals(_read_prices_with_ma20(spark, data_dir))


BREAKOUT_SIGNALS_SQL = f"""
SELECT stock_code, signal_date, close_price, ma20, previous_trend, trend AS current_trend,
    buy_or_sell
FROM {sql.DETECTED_SIGNALS} WHERE detector = 'rule1_5'
"""


def false_breakdown_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rule 2 buys: dips of 1 to 5 days below MA20 in an uptrend."""
    return signals.false_breakdown_buys(_read_prices_with_ma20(spark, data_dir))


FALSE_BREAKDOWN_BUYS_SQL = f"""
SELECT stock_code, signal_date AS buy_date, close_price, ma20, trend, tolerance_days
FROM {sql.DETECTED_SIGNALS} WHERE detector = 'rule2'
"""


def false_break_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rule 2 buys and rule 6 sells: countertrend breaks that fail after 1 to 5 days."""
    return signals.false_break_signals(_read_prices_with_ma20(spark, data_dir))


FALSE_BREAK_SIGNALS_SQL = f"""
SELECT stock_code, signal_date, close_price, ma20, trend, tolerance_days, buy_or_sell
FROM {sql.DETECTED_SIGNALS} WHERE detector = 'rule2_6'
"""


def sql_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four detectors as SQL table functions, with a false-break tolerance of 2 days."""
    register_detectors(_read_prices_with_ma20(spark, data_dir), precompute=True)
    return spark.sql(
        """
        SELECT 'rule1' AS detector, stock_code, buy_date AS signal_date, close_price, ma20,
            current_trend AS trend, 'Buy_Granville1' AS buy_or_sell
        FROM breakout_buys(NULL)
        UNION ALL
        SELECT 'rule1_5', stock_code, signal_date, close_price, ma20, current_trend, buy_or_sell
        FROM breakout_signals(NULL)
        UNION ALL
        SELECT 'rule2', stock_code, buy_date, close_price, ma20, trend, 'Buy_Granville2'
        FROM false_breakdown_buys(NULL, :tolerance)
        UNION ALL
        SELECT 'rule2_6', stock_code, signal_date, close_price, ma20, trend, buy_or_sell
        FROM false_break_signals(NULL, :tolerance)
        """,
        args={"tolerance": 2},
    )


SQL_SIGNALS_SQL = f"""
SELECT detector, stock_code, signal_date, close_price, ma20, trend, buy_or_sell
FROM {sql.DETECTED_SIGNALS} WHERE coalesce(tolerance_days, 2) = 2
"""


def recompute_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute moving averages and trends, then store and return all four signal types."""
    history = read_table(spark, data_dir, "daily_price")
    return jobs.recompute_signals(
        PriceStore(spark, new_scratch_path(spark, "signals"), history)
    )


RECOMPUTE_SIGNALS_SQL = f"SELECT * FROM {sql.compute_signals_from_bars('daily_price')}"


def signal_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily flags, counts and lagged prices that explain a signal or its absence."""
    return signals.signal_evidence(_read_prices_with_ma20(spark, data_dir))


_LAG_COLUMNS = ", ".join(f"""lag(close_price, {k}) OVER series AS prev_close_{k},
    lag(ma20, {k}) OVER series AS prev_ma20_{k}""" for k in range(1, 8))
SIGNAL_EVIDENCE_SQL = f"""
SELECT stock_code, trade_date, close_price, ma20,
    (close_price < ma20)::INT AS below_flag, (close_price > ma20)::INT AS above_flag,
    (sum(below_flag) OVER recent)::INT AS prev8_below,
    (sum(above_flag) OVER recent)::INT AS prev8_above, {_LAG_COLUMNS}
FROM {sql.PRICES} WHERE ma20 IS NOT NULL
WINDOW series AS ({sql.SYMBOL_WINDOW}), recent AS ({sql.SYMBOL_WINDOW} ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
"""

_LATEST_SIGNALS = f"""(
    SELECT *,
        (row_number() OVER (PARTITION BY detector, stock_code ORDER BY signal_date DESC))::INT
            AS recency
    FROM {sql.DETECTED_SIGNALS} WHERE coalesce(tolerance_days, 1) = 1 QUALIFY recency <= 10)"""


def recent_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest signals per symbol and detector, with a 1-day false-break tolerance."""
    latest_signals = jobs.get_latest_signals(read_table(spark, data_dir, "daily_price"))
    return latest_signals.select(
        "detector", "stock_code", "recency", *SIGNALS.names[1:]
    )


RECENT_SIGNALS_SQL = f"""
SELECT detector, stock_code, recency, signal_date, buy_or_sell, close_price, ma20, trend,
    tolerance_days
FROM {_LATEST_SIGNALS}
"""


def export_signals_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten latest signals per symbol and detector as JSON and read them back."""
    history = read_table(spark, data_dir, "daily_price")
    path = jobs.export_signals(history, new_scratch_path(spark, "export_signals_json"))
    exported = read_signal_json(spark, path).select(
        "detector",
        F.col("StockCode").alias("stock_code"),
        F.coalesce("BuyDate", "SignalDate").alias("signal_date"),
        F.col("Close").alias("close_price"),
        F.col("MA20").alias("ma20"),
        "json_text",
    )
    return signals.recent_signals(exported, "detector").select(
        "detector",
        "stock_code",
        "recency",
        "signal_date",
        "close_price",
        "ma20",
        "json_text",
    )


EXPORT_SIGNALS_JSON_SQL = f"""
SELECT detector, stock_code, recency, signal_date::VARCHAR AS signal_date,
    close_price::DOUBLE AS close_price, ma20::DOUBLE AS ma20,
    concat('{{"StockCode":', to_json(stock_code),
        if(contains(detector, '_'), ',"SignalDate":"', ',"BuyDate":"'), signal_date,
        '","Close":', close_price::DOUBLE, ',"MA20":', ma20::DOUBLE,
        if(detector LIKE 'rule1%',
            concat(',"PreviousTrend":"', previous_trend, '","CurrentTrend":"', trend, '"'),
            concat(',"Trend":"', trend, '","ToleranceDays":1')),
        if(contains(detector, '_'), concat(',"buy_or_sell":"', buy_or_sell, '"'), ''), '}}')
        AS json_text
FROM {_LATEST_SIGNALS}
"""


def signal_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten latest signals per symbol and detector as text and return the lines."""
    history = read_table(spark, data_dir, "daily_price")
    return jobs.write_signal_lines(
        history, new_scratch_path(spark, "signal_report_lines")
    )


SIGNAL_REPORT_LINES_SQL = f"""
SELECT detector, stock_code, recency,
    concat('日期: ', signal_date, ', 股票: ', stock_code, ', 收盤: ', close_price::DOUBLE,
        if(close_price > ma20, ' > ', ' < '), 'MA20: ', ma20::DOUBLE, ' | 趨勢: ',
        previous_trend || ' → ', trend,
        CASE detector WHEN 'rule2' THEN ' | 容忍跌破天數: 1' WHEN 'rule2_6' THEN ' | 容忍天數: 1' END,
        if(contains(detector, '_'), ' | 訊號: ' || buy_or_sell, '')) AS report_line
FROM {_LATEST_SIGNALS}
"""


def pullback_stretch_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reversals after MA20 pullbacks (rules 3 and 7) and overextensions (rules 4 and 8)."""
    return pullbacks.detect_pullbacks_and_overextensions(
        _read_prices_with_ma20(spark, data_dir)
    )


PULLBACK_STRETCH_SIGNALS_SQL = f"""
SELECT stock_code, trade_date AS signal_date,
    CASE
        WHEN trend = {sql.UP} AND trough AND c[2] <= 1.02 * m[2]
            AND c[1] > m[1] AND c[2] > m[2] AND c[3] > m[3] THEN 'Buy_Granville3'
        WHEN trend = {sql.DOWN} AND peak AND c[2] >= 0.98 * m[2]
            AND c[1] < m[1] AND c[2] < m[2] AND c[3] < m[3] THEN 'Sell_Granville7'
        WHEN trend = {sql.DOWN} AND trough AND c[2] < 0.90 * m[2] THEN 'Buy_Granville4'
        WHEN trend = {sql.UP} AND peak AND c[2] > 1.10 * m[2] THEN 'Sell_Granville8'
    END AS buy_or_sell, close_price, ma20, trend
FROM (
    SELECT *, list(close_price) OVER three AS c, list(ma20) OVER three AS m,
        c[2] < least(c[1], c[3]) AS trough, c[2] > greatest(c[1], c[3]) AS peak
    FROM {sql.PRICES} WHERE ma20 IS NOT NULL AND trend IS NOT NULL
    WINDOW three AS ({sql.SYMBOL_WINDOW} ROWS 2 PRECEDING))
WHERE len(c) = 3 AND buy_or_sell IS NOT NULL
"""
