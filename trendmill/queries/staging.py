"""Queries that clean and validate manual input: backfill batches and the watchlist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.operators import constituents, staging
from trendmill.plans import upserts
from trendmill.queries import sql_parts as sql
from trendmill.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from trendmill.session import new_scratch_path
from trendmill.sources.staged_files import write_staged_files
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table

_VALID_STAGED_ROWS = f"""(
    SELECT * FROM {sql.STAGED}
    WHERE trade_date IS NOT NULL AND length(stock_code) BETWEEN 1 AND 10 AND NOT overflows)"""


def conform_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staged rows, cast to the price table's column types."""
    validated = staging.validate_staged_rows(read_table(spark, data_dir, "staged_bars"))
    return staging.filter_valid_rows(validated).select(
        "row_id", *BAR_KEY, *BAR_VALUE_COLUMNS
    )


CONFORM_PRICES_SQL = f"SELECT row_id, stock_code, trade_date, {sql.VALUE_COLUMNS} FROM {_VALID_STAGED_ROWS}"


def import_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged batches as CSV files, import them and return the stored bars."""
    store = PriceStore(spark, new_scratch_path(spark, "import_staged_files"))
    write_staged_files(
        read_table(spark, data_dir, "staged_bars"), store.path("handover")
    )
    merge_result = upserts.import_staged_files(store, store.path("handover"))
    return merge_result.rows.select(*BAR_KEY, "row_id", "batch_id", *BAR_VALUE_COLUMNS)


IMPORT_STAGED_FILES_SQL = f"""
SELECT DISTINCT ON (stock_code, trade_date) stock_code, trade_date, row_id, batch_id, {sql.VALUE_COLUMNS}
FROM {_VALID_STAGED_ROWS} ORDER BY batch_id DESC, row_id
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all target table constraint violations in the staged bars and the watchlist."""
    bar_violations = staging.find_staged_violations(
        read_table(spark, data_dir, "staged_bars")
    )
    watchlist_violations = constituents.find_watchlist_violations(
        read_table(spark, data_dir, "watchlist")
    )
    return bar_violations.select(F.lit("staged_bars").alias("table_name"), "*").union(
        watchlist_violations.select(F.lit("watchlist"), "*")
    )


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH bars AS (SELECT 'staged_bars' AS table_name, row_id AS source_id, * FROM {sql.STAGED}),
entries AS (
    SELECT 'watchlist' AS table_name, entry_id AS source_id,
        {sql.strip("stock_code")} AS stock_code,
        stock_name
    FROM watchlist),
everything AS (SELECT * FROM bars UNION ALL BY NAME SELECT * FROM entries)
SELECT table_name, source_id, 'stock_code' AS column_name, 'missing_code' AS violation
FROM everything WHERE coalesce(stock_code, '') = ''
UNION ALL
SELECT table_name, source_id, 'stock_code', 'too_long' FROM everything WHERE length(stock_code) > 10
UNION ALL
SELECT table_name, source_id, 'stock_name', 'too_long' FROM entries WHERE length(stock_name) > 100
UNION ALL
SELECT table_name, source_id, 'trade_date', 'bad_date' FROM bars WHERE trade_date IS NULL
UNION ALL
SELECT table_name, source_id, replace(name, '_overflows', ''), 'overflow'
FROM (UNPIVOT bars ON COLUMNS('_overflows$') INTO NAME name VALUE broken) WHERE broken
UNION ALL
SELECT table_name, source_id, 'stock_code', 'repeated_key' FROM everything
WHERE stock_code <> '' AND (table_name = 'watchlist' OR trade_date IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY table_name, stock_code, trade_date) > 1
"""


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip whitespace and market suffixes from watchlist codes; flag those with stored prices."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return constituents.normalize_codes(
        watchlist, read_table(spark, data_dir, "daily_price")
    )


NORMALIZE_CODES_SQL = f"""
SELECT *, coalesce(stock_code IN (SELECT stock_code FROM daily_price), false) AS has_prices
FROM (
    SELECT entry_id, stock_code AS raw_code,
        replace({sql.strip("stock_code")}, '.TW', '') AS stock_code
    FROM watchlist)
"""
