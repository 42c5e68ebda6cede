"""Queries for market-wide statistics and constituent membership."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators import constituents, market
from trendmill.operators.averages import with_ma20
from trendmill.operators.signals import detect_all_signals
from trendmill.queries import sql_parts as sql
from trendmill.schemas import SIGNAL_KEY
from trendmill.sources.tables import read_table


def _read_prices_with_ma20(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_ma20(read_table(spark, data_dir, "daily_price"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trading day's symbols by price direction, position relative to MA20, and trend."""
    return market.market_breadth(_read_prices_with_ma20(spark, data_dir))


MARKET_BREADTH_SQL = f"""
SELECT trade_date, count(*) AS symbol_count,
    {sql.count_where("price_change > 0")} AS advancers,
    {sql.count_where("price_change < 0")} AS decliners,
    (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT AS advance_line,
    count(ma20) AS with_ma20,
    {sql.count_where("close_price > ma20")} AS above_ma20,
    {sql.count_where("close_price < ma20")} AS below_ma20,
    above_ma20 / nullif(with_ma20, 0) AS above_share,
    {sql.count_where(f"trend = {sql.UP}")} AS up_count,
    {sql.count_where(f"trend = {sql.DOWN}")} AS down_count,
    {sql.count_where(f"trend = {sql.FLAT}")} AS flat_count
FROM {sql.PRICES} GROUP BY trade_date
"""


def deviation_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten symbols furthest above, and ten furthest below, their MA20."""
    return market.deviation_leaders(_read_prices_with_ma20(spark, data_dir))


_DEVIATION_PPM = sql.divide_half_even(
    "((close_price - ma20) * 100)::BIGINT * 1000000", "(ma20 * 100)::BIGINT"
)
DEVIATION_LEADERS_SQL = f"""
SELECT trade_date, side,
    (row_number() OVER (
        PARTITION BY trade_date, side ORDER BY abs(deviation_pct) DESC, stock_code))::INT AS place,
    stock_code, close_price, ma20, deviation_pct
FROM (
    SELECT *, if(close_price > ma20, 'above', 'below') AS side,
        ({_DEVIATION_PPM}::BIGINT * 0.0001)::DECIMAL(18, 4) AS deviation_pct
    FROM {sql.PRICES} WHERE close_price > 0 AND ma20 > 0 AND close_price <> ma20)
QUALIFY place <= 10
"""


def deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of close price deviation from MA20, by month and overall."""
    return market.compute_deviation_quantiles(_read_prices_with_ma20(spark, data_dir))


def symbol_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol with its latest name, close price, MA20, trend and signal."""
    return market.build_screener(
        _read_prices_with_ma20(spark, data_dir),
        read_table(spark, data_dir, "constituents"),
    )


SYMBOL_SCREENER_SQL = f"""
SELECT stock_code,
    (SELECT arg_max(stock_name, snapshot_date) FROM constituents
        WHERE stock_code = newest.stock_code) AS stock_name,
    trade_date AS last_date, close_price, ma20,
    (SELECT arg_max(trend, trade_date) FROM daily_price
        WHERE stock_code = newest.stock_code AND trend <> '') AS trend,
    signal_date, buy_or_sell,
    if(signal_date IS NULL, NULL, (SELECT count(*)::INT FROM daily_price
        WHERE stock_code = newest.stock_code AND trade_date > signal_date)) AS rows_since
FROM (SELECT DISTINCT ON (stock_code) * FROM {sql.PRICES} ORDER BY trade_date DESC) newest
LEFT JOIN (
    SELECT DISTINCT ON (stock_code) stock_code, signal_date, buy_or_sell FROM {sql.STORED_SIGNALS}
    ORDER BY signal_date DESC, right(buy_or_sell, 1)) USING (stock_code)
"""


def constituent_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signals for constituents, using membership and names as of the signal date."""
    signals = detect_all_signals(_read_prices_with_ma20(spark, data_dir)).select(
        *SIGNAL_KEY, "close_price", "ma20"
    )
    return constituents.filter_signals_by_membership(
        signals, read_table(spark, data_dir, "constituents")
    )


CONSTITUENT_SIGNALS_SQL = f"""
SELECT stock_code, signal_date, buy_or_sell, close_price, ma20, snapshot_date, stock_name
FROM (
    SELECT *, (SELECT max(held.snapshot_date) FROM constituents held
        WHERE held.snapshot_date <= signal_date) AS snapshot_date
    FROM {sql.STORED_SIGNALS})
JOIN constituents USING (stock_code, snapshot_date)
"""


def constituent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's constituent membership intervals."""
    return constituents.build_membership_intervals(
        read_table(spark, data_dir, "constituents")
    )


CONSTITUENT_SPELLS_SQL = """
WITH spells AS (
    SELECT stock_code, min(snapshot_date) AS joined_on, max(snapshot_date) AS last_seen,
        count(*)::INT AS snapshot_count, arg_max(stock_name, snapshot_date) AS stock_name
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY stock_code ORDER BY snapshot_date) AS island
        FROM constituents)
    GROUP BY stock_code, island)
SELECT stock_code, joined_on,
    (SELECT min(snapshot_date) FROM constituents WHERE snapshot_date > last_seen) AS left_on,
    snapshot_count, stock_name
FROM spells
"""
