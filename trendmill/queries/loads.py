"""Queries that load raw responses or preview a load as a dry run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.operators import payloads
from trendmill.plans import loads, replay
from trendmill.queries import sql_parts as sql
from trendmill.queries.defaults import LOAD_MONTHS, SNAPSHOT_DATE
from trendmill.schemas import AVERAGES, BAR_KEY, BAR_VALUE_COLUMNS
from trendmill.session import new_scratch_path
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table

_IN_LOAD_MONTHS = "request_date BETWEEN '20220101' AND '20260301'"
_LOADED_BARS = sql.winning(_IN_LOAD_MONTHS)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses and watchlist into an empty store and return the stored prices."""
    store = PriceStore(spark, new_scratch_path(spark, "load_history"))
    responses = read_table(spark, data_dir, "raw_payload")
    watchlist = read_table(spark, data_dir, "watchlist")
    loads.load_history(store, responses, watchlist, LOAD_MONTHS, SNAPSHOT_DATE)
    return store.prices.read().select(*BAR_KEY, *BAR_VALUE_COLUMNS, *AVERAGES)


LOAD_HISTORY_SQL = f"""
SELECT stock_code, trade_date, {sql.VALUE_COLUMNS}, {sql.MA_COLUMNS} FROM {sql.averaged(_LOADED_BARS)}
"""


def reload_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert responses into the history, preserving trend labels, and return the stored prices."""
    history = read_table(spark, data_dir, "daily_price")
    store = PriceStore(spark, new_scratch_path(spark, "reload_history"), history)
    loads.reload_history(store, read_table(spark, data_dir, "raw_payload"), LOAD_MONTHS)
    return store.prices.read().select(*BAR_KEY, *BAR_VALUE_COLUMNS, *AVERAGES, "trend")


RELOAD_HISTORY_SQL = f"""
SELECT stock_code, trade_date, {sql.VALUE_COLUMNS}, {sql.MA_COLUMNS}, trend
FROM {sql.averaged(sql.merged(_LOADED_BARS))}
"""


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid bars and unanswered months that a load would quarantine, with reasons."""
    candidates = payloads.parse_load_candidates(
        read_table(spark, data_dir, "raw_payload"), LOAD_MONTHS
    )
    return payloads.faults(candidates).withColumn(
        "cells", F.array_join("cells", " | ", "")
    )


LOAD_QUARANTINE_SQL = f"""
SELECT load_id, stock_code, request_date, response_id, row_pos,
    array_to_string([coalesce(cell, '') FOR cell IN cells], ' | ') AS cells, fault AS reason
FROM {sql.parse_bars(sql.SELECTED_RESPONSES)} WHERE fault IS NOT NULL AND {_IN_LOAD_MONTHS}
UNION ALL
SELECT load_id, {sql.strip("stock_code")}, request_date,
    first(response_id ORDER BY endpoint_rank, response_id), NULL, NULL, 'unanswered'
FROM {sql.RESPONSES} WHERE {_IN_LOAD_MONTHS}
GROUP BY load_id, stock_code, request_date HAVING NOT bool_or(usable)
"""


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's record counts and whether it passes all-or-nothing validation."""
    return payloads.validate_loads(read_table(spark, data_dir, "raw_payload"))


LOAD_COUNTS_SQL = f"""
WITH months AS (
    SELECT load_id, stock_code, request_date, bool_or(usable) AS answered
    FROM {sql.RESPONSES} GROUP BY ALL),
asked AS (
    SELECT load_id, count(DISTINCT stock_code) AS symbol_count, count(*) AS month_count,
        {sql.count_where("NOT answered")} AS failed_months
    FROM months GROUP BY ALL),
got AS (
    SELECT load_id, count(fault) AS faults,
        count(DISTINCT (stock_code, trade_date)) FILTER (WHERE fault IS NULL) AS bars
    FROM {sql.parse_bars(sql.SELECTED_RESPONSES)} GROUP BY ALL)
SELECT asked.*, coalesce(faults, 0) AS faulty_bars, coalesce(bars, 0) AS bar_count,
    CASE WHEN failed_months > 0 THEN 'unreachable' WHEN faulty_bars > 0 THEN 'bad_rows'
        WHEN bar_count = 0 THEN 'empty' ELSE 'accepted' END AS verdict
FROM asked LEFT JOIN got USING (load_id)
"""


def replay_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each load atomically and return each stored bar with the `load_id` that wrote it."""
    store = PriceStore(spark, new_scratch_path(spark, "replay_loads"))
    prices = replay.replay_loads(store, read_table(spark, data_dir, "raw_payload"))
    return prices.select(*BAR_KEY, "load_id", *BAR_VALUE_COLUMNS)


_IN_ACCEPTED_LOADS = (
    f"load_id IN (SELECT load_id FROM ({LOAD_COUNTS_SQL}) WHERE verdict = 'accepted')"
)
REPLAY_LOADS_SQL = (
    f"SELECT * EXCLUDE (response_id) FROM {sql.winning(_IN_ACCEPTED_LOADS)}"
)


def payloads_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive prices, moving averages and trends from responses, and return the stored signals."""
    store = PriceStore(spark, new_scratch_path(spark, "payloads_to_signals"))
    responses = read_table(spark, data_dir, "raw_payload")
    return loads.payloads_to_signals(store, responses, "first", LOAD_MONTHS)


PAYLOADS_TO_SIGNALS_SQL = f"SELECT * FROM {sql.compute_signals_from_bars(_LOADED_BARS)}"


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a reload would insert or update in the stored history, by symbol and month."""
    candidates = payloads.parse_load_candidates(
        read_table(spark, data_dir, "raw_payload"), LOAD_MONTHS
    )
    history = read_table(spark, data_dir, "daily_price")
    return payloads.reconcile(payloads.deduplicate_bars(candidates), history)


RECONCILE_STORE_SQL = f"""
SELECT stock_code, date_trunc('month', trade_date)::DATE AS month_start,
    {sql.count_where("fed = held")} AS same_bars,
    {sql.count_where("fed <> held")} AS changed_bars,
    {sql.count_where("fed <> held AND fed_close IS DISTINCT FROM held_close")} AS changed_closes,
    {sql.count_where("held IS NULL")} AS feed_only,
    {sql.count_where("fed IS NULL")} AS store_only
FROM (SELECT *, [{sql.VALUE_COLUMNS}]::VARCHAR AS fed, close_price AS fed_close FROM {_LOADED_BARS})
FULL JOIN (SELECT *, [{sql.VALUE_COLUMNS}]::VARCHAR AS held, close_price AS held_close FROM daily_price)
    USING (stock_code, trade_date)
GROUP BY ALL
"""
