"""Queries that run data quality checks on the stored price history."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators import quality
from trendmill.queries import sql_parts as sql
from trendmill.sources.tables import read_table


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that are invalid or inconsistent with the previous close, e.g. unadjusted splits."""
    return quality.audit_bars(read_table(spark, data_dir, "daily_price"))


BAR_QUALITY_AUDIT_SQL = f"""
WITH tested AS (
    SELECT stock_code, trade_date, close_price,
        lag(close_price IGNORE NULLS) OVER ({sql.SYMBOL_WINDOW}) AS previous_close,
        close_price IS NULL AS missing_close,
        open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
            AS nonpositive_price,
        high_price < low_price AS high_below_low,
        open_price NOT BETWEEN low_price AND high_price
            OR close_price NOT BETWEEN low_price AND high_price AS outside_range,
        capacity < 0 OR volume < 0 OR trade_count < 0 AS negative_amount,
        close_price - previous_close <> price_change AS change_mismatch
    FROM daily_price)
SELECT stock_code, trade_date, finding, close_price, previous_close
FROM (
    UNPIVOT tested
    ON missing_close, nonpositive_price, high_below_low, outside_range, negative_amount,
        change_mismatch
    INTO NAME finding VALUE failed)
WHERE failed
"""


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's missing trading days; row-based moving averages span these gaps."""
    return quality.trading_gaps(read_table(spark, data_dir, "daily_price"))


TRADING_GAPS_SQL = f"""
SELECT stock_code, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days,
    close_price AS close_before, close_after
FROM (
    SELECT *, lead(trade_date) OVER series AS resumed, lead(close_price) OVER series AS close_after
    FROM daily_price WINDOW series AS ({sql.SYMBOL_WINDOW}))
JOIN (SELECT DISTINCT trade_date AS day FROM daily_price) ON day > trade_date AND day < resumed
GROUP BY stock_code, trade_date, close_price, close_after
"""
