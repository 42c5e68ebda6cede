"""Queries for moving averages and momentum indicators."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators import averages, exponential, momentum
from trendmill.queries import sql_parts as sql
from trendmill.schemas import BAR_KEY
from trendmill.sources.tables import read_table


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5, 10, 20, 60, 120 and 240-day moving averages of each symbol's close price."""
    closes = read_table(spark, data_dir, "daily_price").select(*BAR_KEY, "close_price")
    return averages.with_moving_averages(closes)


MOVING_AVERAGES_SQL = f"""
SELECT stock_code, trade_date, close_price, {sql.MA_COLUMNS} FROM {sql.averaged("daily_price")}
"""


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find golden and death crosses between each moving average and the next longer one."""
    history = read_table(spark, data_dir, "daily_price")
    return averages.find_crossovers(averages.with_moving_averages(history))


MA_CROSSOVERS_SQL = f"""
SELECT *, if(fast_ma > slow_ma, 'golden', 'death') AS cross_kind
FROM (
    SELECT stock_code, trade_date,
        unnest([5, 10, 20, 60, 120]) AS fast_days, unnest([10, 20, 60, 120, 240]) AS slow_days,
        unnest([ma5, ma10, ma20, ma60, ma120]) AS fast_ma,
        unnest([ma10, ma20, ma60, ma120, ma240]) AS slow_ma
    FROM {sql.averaged("daily_price")})
WHERE fast_ma <> slow_ma
QUALIFY cross_kind <> lag(cross_kind) OVER (PARTITION BY stock_code, fast_days ORDER BY trade_date)
"""


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly bars with 5, 10 and 20-week moving averages."""
    return averages.weekly_bars(read_table(spark, data_dir, "daily_price"))


_WEEKLY_AGGREGATES = """(
    SELECT stock_code, date_trunc('week', trade_date)::DATE AS week_start,
        count(*)::INT AS day_count,
        arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price,
        min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
        sum(capacity)::DECIMAL(30, 0) AS capacity, sum(volume)::DECIMAL(30, 2) AS volume,
        sum(trade_count)::DECIMAL(30, 0) AS trade_count
    FROM daily_price GROUP BY ALL)"""
WEEKLY_BARS_SQL = (
    f"SELECT * FROM {sql.averaged(_WEEKLY_AGGREGATES, (5, 10, 20), 'week_start')}"
)


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs, which react faster than simple moving averages, over the same six spans."""
    return exponential.compute_exponential_averages(
        read_table(spark, data_dir, "daily_price")
    )


def momentum_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, the stochastic oscillator and volatility bands for signal confirmation."""
    return momentum.momentum_indicators(read_table(spark, data_dir, "daily_price"))
