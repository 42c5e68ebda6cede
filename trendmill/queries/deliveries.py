"""Queries on the typed price update feed and the downstream effects of its corrections."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators import corrections, deliveries
from trendmill.plans import upserts
from trendmill.queries import sql_parts as sql
from trendmill.session import new_scratch_path
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars, returning the first delivery of each with its delivery count."""
    return deliveries.get_first_deliveries(read_table(spark, data_dir, "price_updates"))


DEDUPE_BARS_SQL = f"""
SELECT DISTINCT ON (stock_code, trade_date) stock_code, trade_date, update_id, {sql.VALUE_COLUMNS},
    count(*) OVER (PARTITION BY stock_code, trade_date) AS deliveries
FROM {sql.DELIVERIES} ORDER BY loaded_at, update_id
"""


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each delivered bar with its validity interval (SCD Type 2)."""
    return deliveries.build_revision_history(
        read_table(spark, data_dir, "price_updates")
    )


BAR_REVISION_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, [{sql.VALUE_COLUMNS}] IS DISTINCT FROM lag([{sql.VALUE_COLUMNS}]) OVER in_order AS is_new,
        row_number() OVER in_order AS n
    FROM {sql.DELIVERIES}
    WINDOW in_order AS (PARTITION BY stock_code, trade_date ORDER BY loaded_at, update_id)),
numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY stock_code, trade_date ORDER BY n))::INT
        AS version_no
    FROM marked)
SELECT *,
    lead(valid_from) OVER (PARTITION BY stock_code, trade_date ORDER BY version_no) AS valid_to
FROM (
    SELECT stock_code, trade_date, version_no, {sql.VALUE_COLUMNS}, count(*) AS deliveries,
        min(loaded_at) AS valid_from
    FROM numbered GROUP BY ALL)
"""


def update_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars delivered per day, per month and overall."""
    return deliveries.estimate_distinct_counts(
        read_table(spark, data_dir, "price_updates")
    )


def most_resent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 0.1% of feed rows, a sign of excessive reloads."""
    return deliveries.find_heavy_hitters(read_table(spark, data_dir, "price_updates"))


MOST_RESENT_SYMBOLS_SQL = """
SELECT stock_code, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM price_updates WHERE stock_code IS NOT NULL GROUP BY stock_code
QUALIFY row_estimate * 1000 >= total_rows
"""


def refresh_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert price updates, refresh stored moving averages and trends, and return changed rows."""
    history = read_table(spark, data_dir, "daily_price")
    store = PriceStore(spark, new_scratch_path(spark, "refresh_indicators"), history)
    return upserts.refresh_indicators(
        store, read_table(spark, data_dir, "price_updates")
    )


_INDICATOR_COLUMNS = f"stock_code, trade_date, {sql.MA_COLUMNS}, fresh_trend AS trend"
REFRESH_INDICATORS_SQL = f"""
SELECT differing.*, if(held.stock_code IS NULL, 'new', 'revised') AS change_kind
FROM (
    SELECT {_INDICATOR_COLUMNS} FROM {sql.with_trend(sql.averaged(sql.CORRECTED_PRICES))}
    EXCEPT
    SELECT {_INDICATOR_COLUMNS} FROM {sql.with_trend(sql.averaged("daily_price"))}) differing
LEFT JOIN daily_price held
    ON held.stock_code = differing.stock_code AND held.trade_date = differing.trade_date
"""


def signal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals added, withdrawn or changed by applying the price updates."""
    history = read_table(spark, data_dir, "daily_price")
    updates = read_table(spark, data_dir, "price_updates")
    return corrections.signal_revisions(corrections.apply_corrections(history, updates))


SIGNAL_REVISIONS_SQL = f"""
SELECT stock_code, signal_date, buy_or_sell,
    CASE WHEN was.ma20 IS NULL THEN 'added' WHEN now.ma20 IS NULL THEN 'withdrawn'
        ELSE 'changed' END AS revision,
    was.close_price AS old_close, now.close_price AS new_close,
    was.ma20 AS old_ma20, now.ma20 AS new_ma20,
    was.tolerance_days AS old_tolerance, now.tolerance_days AS new_tolerance
FROM {sql.compute_signals_from_bars("daily_price")} was
FULL JOIN {sql.compute_signals_from_bars(sql.CORRECTED_PRICES)} now USING (stock_code, signal_date, buy_or_sell)
WHERE (old_close, old_ma20, old_tolerance) IS DISTINCT FROM (new_close, new_ma20, new_tolerance)
"""
