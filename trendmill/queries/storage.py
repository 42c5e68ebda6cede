"""Queries that create, upsert into and cluster the stored tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from trendmill.plans import upserts
from trendmill.queries import sql_parts as sql
from trendmill.queries.defaults import SNAPSHOT_DATE
from trendmill.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from trendmill.session import new_scratch_path
from trendmill.sources.clustered import with_positions, write_clustered
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table


def create_price_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the store; return row counts and date ranges per table and symbol."""
    store = PriceStore(spark, new_scratch_path(spark, "create_price_store"))
    store.create()
    upserts.fill_table(store.prices, read_table(spark, data_dir, "daily_price"))
    upserts.fill_table(store.constituents, read_table(spark, data_dir, "constituents"))
    return upserts.store_account(store)


CREATE_PRICE_STORE_SQL = """
SELECT 'daily_price' AS table_name, stock_code, count(*) AS row_count,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM daily_price GROUP BY stock_code
UNION ALL
SELECT 'constituents', stock_code, count(*), min(snapshot_date), max(snapshot_date)
FROM constituents GROUP BY stock_code
"""


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert price updates into the stored history and return each row with its merge action."""
    history = read_table(spark, data_dir, "daily_price")
    store = PriceStore(spark, new_scratch_path(spark, "upsert_prices"), history)
    merge_result = upserts.upsert_prices(
        store, read_table(spark, data_dir, "price_updates")
    )
    return merge_result.rows.select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, "trend", "merge_action"
    )


UPSERT_PRICES_SQL = f"""
SELECT stock_code, trade_date, {sql.VALUE_COLUMNS}, trend, merge_action FROM {sql.CORRECTED_PRICES}
"""


def upsert_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the watchlist as a dated snapshot and return each stored row with its merge action."""
    snapshots = read_table(spark, data_dir, "constituents")
    store = PriceStore(
        spark, new_scratch_path(spark, "upsert_constituents"), constituents=snapshots
    )
    watchlist = read_table(spark, data_dir, "watchlist")
    return upserts.upsert_constituents(store, watchlist, SNAPSHOT_DATE).rows


UPSERT_CONSTITUENTS_SQL = f"""
WITH fresh AS (
    SELECT DISTINCT ON (code) DATE '2026-03-31' AS snapshot_date, code AS stock_code, stock_name,
        'watchlist' AS source_note
    FROM (SELECT *, {sql.strip("stock_code")} AS code FROM watchlist)
    WHERE length(code) BETWEEN 1 AND 10 AND coalesce(length(stock_name), 0) <= 100
    ORDER BY entry_id DESC)
SELECT *, 'updated' AS merge_action
FROM fresh SEMI JOIN constituents USING (snapshot_date, stock_code)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN constituents USING (snapshot_date, stock_code)
UNION ALL
SELECT *, 'kept' FROM constituents ANTI JOIN fresh USING (snapshot_date, stock_code)
"""


def write_clustered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history clustered for fast single-symbol reads and return it with row numbers."""
    table_name = f"clustered_history_{uuid.uuid4().hex}"
    history = read_table(spark, data_dir, "daily_price")
    write_clustered(history, table_name, new_scratch_path(spark, "clustered_history"))
    numbered = with_positions(spark.table(table_name))
    return numbered.select(
        *BAR_KEY, "symbol_pos", "overall_pos", *BAR_VALUE_COLUMNS, "trend"
    )


WRITE_CLUSTERED_HISTORY_SQL = f"""
SELECT stock_code, trade_date, row_number() OVER ({sql.SYMBOL_WINDOW}) AS symbol_pos,
    row_number() OVER (ORDER BY stock_code, trade_date) AS overall_pos, {sql.VALUE_COLUMNS}, trend
FROM daily_price
"""
