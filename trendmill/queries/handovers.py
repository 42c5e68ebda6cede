"""Queries that audit ingestion into the store and export its changes downstream."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.plans import upserts
from trendmill.plans.ledger import record_deliveries
from trendmill.plans.legacy_export import export_changes, read_export
from trendmill.plans.merges import publish_history
from trendmill.queries import sql_parts as sql
from trendmill.session import new_scratch_path
from trendmill.sources.legacy import EXPORT_COLUMN_MAPS
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table


def quarantine_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined load, batch and feed records, with any delivery that resolved them."""
    store = PriceStore(spark, new_scratch_path(spark, "quarantine_ledger"))
    input_tables = "raw_payload", "staged_bars", "price_updates"
    report = record_deliveries(
        store, *(read_table(spark, data_dir, name) for name in input_tables)
    )
    report.write.json(store.path("reports/quarantine"))
    return store.quarantine_ledger.read().drop("request_date", "cells", "subject")


QUARANTINE_LEDGER_SQL = f"""
WITH bars AS {sql.parse_bars(sql.SELECTED_RESPONSES)},
sound_months AS (
    SELECT load_id, stock_code, request_date FROM bars
    GROUP BY load_id, stock_code, request_date, response_id HAVING count(fault) = 0),
lost AS (
    SELECT 'month' AS item_kind, min(response_id) AS source_id, 0 AS row_pos, load_id, stock_code,
        request_date, 'unanswered' AS reason
    FROM {sql.RESPONSES} GROUP BY load_id, stock_code, request_date HAVING NOT bool_or(usable)
    UNION
    SELECT 'bar', response_id, row_pos, bars.load_id, asked.stock_code, bars.request_date, fault
    FROM bars JOIN raw_payload asked USING (response_id) WHERE fault IS NOT NULL),
staged AS (
    SELECT *, CASE WHEN trade_date IS NULL THEN 'bad_date' WHEN overflows THEN 'overflow'
        WHEN coalesce(length(stock_code), 0) NOT BETWEEN 1 AND 10 THEN 'bad_code' END AS fault
    FROM {sql.STAGED})
SELECT item_kind, source_id, row_pos, load_id AS delivery_id, stock_code, reason,
    (SELECT min(later.load_id) FROM sound_months later
     WHERE later.load_id > lost.load_id AND later.request_date = lost.request_date
        AND later.stock_code = {sql.strip("lost.stock_code")}) AS settled_by
FROM lost
UNION ALL
SELECT 'staged', row_id, 0, own.batch_id, given.stock_code, fault,
    (SELECT min(later.batch_id) FROM staged later
     WHERE later.batch_id > own.batch_id AND later.fault IS NULL
        AND later.stock_code = own.stock_code AND later.trade_date = own.trade_date)
FROM staged own JOIN staged_bars given USING (row_id) WHERE fault IS NOT NULL
UNION ALL
SELECT DISTINCT 'update', update_id, 0, NULL, stock_code, 'missing_key', NULL
FROM price_updates WHERE stock_code IS NULL OR trade_date IS NULL
"""


def export_legacy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export in the legacy schema before and after an upsert, and return the incremental export."""
    store = PriceStore(spark, new_scratch_path(spark, "export_legacy_changes"))
    export_path = new_scratch_path(spark, "legacy_copy")
    publish_history(store.prices, read_table(spark, data_dir, "daily_price"))
    upserts.fill_table(store.constituents, read_table(spark, data_dir, "constituents"))
    export_changes(spark, store.location, export_path)
    upserts.upsert_prices(store, read_table(spark, data_dir, "price_updates"))
    export_changes(spark, store.location, export_path)
    return read_export(spark, export_path, "prices").toDF(
        *EXPORT_COLUMN_MAPS["prices"], "sync_action"
    )


_LEGACY_COLUMNS = f"trade_date, stock_code, {sql.VALUE_COLUMNS}, {sql.MA_COLUMNS}"

EXPORT_LEGACY_CHANGES_SQL = f"""
WITH changes AS (
    SELECT {_LEGACY_COLUMNS} FROM {sql.averaged(sql.CORRECTED_PRICES)} WHERE length(stock_code) <= 10
    EXCEPT
    SELECT {_LEGACY_COLUMNS} FROM {sql.averaged("daily_price")})
SELECT *, 'update' AS sync_action FROM changes SEMI JOIN daily_price USING (stock_code, trade_date)
UNION ALL
SELECT *, 'insert' FROM changes ANTI JOIN daily_price USING (stock_code, trade_date)
"""
