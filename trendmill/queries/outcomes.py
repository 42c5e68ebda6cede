"""Queries that evaluate signal performance."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators import outcomes
from trendmill.operators.averages import with_ma20
from trendmill.queries import sql_parts as sql
from trendmill.schemas import SIGNAL_KEY
from trendmill.sources.tables import read_table


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns 5, 20 and 60 trading days after each signal."""
    returns = outcomes.compute_signal_forward_returns(
        with_ma20(read_table(spark, data_dir, "daily_price"))
    )
    outcome_columns = ["exit_date", "exit_close", "forward_return", "hit"]
    return returns.select(*SIGNAL_KEY, "horizon_days", "close_price", *outcome_columns)


SIGNAL_FORWARD_RETURNS_SQL = f"""
SELECT stock_code, signal_date, buy_or_sell, horizon_days, close_price, exit_date, exit_close,
    forward_return, hit
FROM {sql.SIGNAL_OUTCOMES}
"""


def signal_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's hit rate and returns by year, with a baseline hit rate over all days."""
    return outcomes.build_scorecard(
        with_ma20(read_table(spark, data_dir, "daily_price"))
    )


SIGNAL_SCORECARD_SQL = f"""
WITH scores AS (
    SELECT buy_or_sell, year(signal_date)::INT AS signal_year, horizon_days,
        count(*) AS signal_count, count(forward_return) AS scored_count,
        {sql.count_where("hit")} AS hit_count, avg(hit::INT) AS hit_rate,
        avg(forward_return) AS mean_return, median(forward_return) AS median_return
    FROM {sql.SIGNAL_OUTCOMES} GROUP BY ALL),
any_day AS (
    SELECT year(signal_date)::INT AS signal_year, horizon_days,
        avg((forward_return > 0)::INT) AS rose, avg((forward_return < 0)::INT) AS fell
    FROM {sql.FORWARD_RETURNS} GROUP BY ALL)
SELECT scores.*, if(buy_or_sell LIKE 'Buy%', rose, fell) AS base_rate
FROM scores JOIN any_day USING (signal_year, horizon_days)
"""


def signal_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each opening buy to its closing sell and compute the holding period and return."""
    return outcomes.match_round_trips(
        with_ma20(read_table(spark, data_dir, "daily_price"))
    )


SIGNAL_ROUND_TRIPS_SQL = f"""
WITH daily AS (
    SELECT DISTINCT ON (stock_code, signal_date) *, buy_or_sell LIKE 'Buy%' AS buys
    FROM {sql.STORED_SIGNALS} ORDER BY right(buy_or_sell, 1)),
numbered AS (
    SELECT *, {sql.count_where("NOT buys")}
        OVER ({sql.SYMBOL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sells_before
    FROM daily),
entries AS (
    SELECT DISTINCT ON (stock_code, sells_before) * FROM numbered WHERE buys ORDER BY signal_date)
SELECT stock_code, entries.signal_date AS entry_date, entries.buy_or_sell AS entry_signal,
    entries.close_price AS entry_close, exits.signal_date AS exit_date,
    exits.buy_or_sell AS exit_signal, exits.close_price AS exit_close,
    (exit_date - entry_date)::INT AS held_days,
    {sql.change("exit_close", "entry_close")} AS trip_return
FROM entries
LEFT JOIN (SELECT * FROM numbered WHERE NOT buys) exits USING (stock_code, sells_before)
"""
