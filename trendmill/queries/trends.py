"""Queries that compute, store and summarise trend labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.arguments import DEFAULT_TREND, TrendSettings
from trendmill.operators import trend
from trendmill.operators.averages import with_ma20, with_moving_averages
from trendmill.operators.constituents import get_current_symbols
from trendmill.plans import trends
from trendmill.queries import sql_parts as sql
from trendmill.schemas import BAR_KEY
from trendmill.session import new_scratch_path
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table


def classify_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day by whether MA20 moved in the same direction at least 3 times in 5 rows."""
    labelled = trend.with_trend(with_ma20(read_table(spark, data_dir, "daily_price")))
    return labelled.select(*BAR_KEY, "ma20", "ma_step", "up_days", "down_days", "trend")


CLASSIFY_TREND_SQL = f"""
SELECT stock_code, trade_date, ma20, ma_step, up_days, down_days, fresh_trend AS trend
FROM {sql.with_trend(sql.PRICES)}
"""


def _latest_rows_sql(span: int, row_count: int) -> str:
    return f"""(
        SELECT *, ma{span} AS ma_value, (row_number() OVER ({sql.SYMBOL_WINDOW} DESC))::INT AS recency
        FROM {sql.averaged("daily_price", (span,))} WHERE ma{span} IS NOT NULL
        QUALIFY recency <= {row_count})"""


def latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest MA20 values that determine each symbol's trend, oldest first."""
    prices = with_ma20(read_table(spark, data_dir, "daily_price"))
    latest_rows = trend.get_latest_window(
        prices, DEFAULT_TREND.column, DEFAULT_TREND.lookback
    )
    return latest_rows.select(
        *BAR_KEY, "recency", "ma20", "trend"
    ).sortWithinPartitions(*BAR_KEY)


LATEST_WINDOW_SQL = f"""
SELECT stock_code, trade_date, recency, ma20, trend FROM {_latest_rows_sql(20, 5)}
"""


def _summary_sql(span: int, lookback: int, decision: int, preferred_label: str) -> str:
    return f"""
    SELECT stock_code, 'MA{span}' AS moving_average, max(trade_date) AS selected_date,
        {lookback} AS lookback_period, {decision} AS decision_days, min(trade_date) AS start_date,
        count(*)::INT AS total_days, ({sql.count_where("step > 0")})::INT AS up_days,
        ({sql.count_where("step < 0")})::INT AS down_days,
        ({sql.count_where("step = 0")})::INT AS no_change_days,
        coalesce({preferred_label}, {sql.label("up_days", "down_days", decision)}) AS trend
    FROM (
        SELECT *, ma_value - lag(ma_value) OVER ({sql.SYMBOL_WINDOW}) AS step
        FROM {_latest_rows_sql(span, lookback)})
    GROUP BY stock_code
    """


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's ten latest MA5 values alongside its stored trend."""
    settings = TrendSettings("MA5", lookback=10, decision=4)
    prices = with_moving_averages(
        read_table(spark, data_dir, "daily_price"), [settings.span]
    )
    return trend.trend_summary(prices, settings)


TREND_SUMMARY_SQL = _summary_sql(
    5, 10, 4, "nullif(max(trend) FILTER (WHERE recency = 1), '')"
)


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the stored history, write its reports and summarise each symbol's latest window."""
    history = read_table(spark, data_dir, "daily_price")
    return trends.trend_report(
        PriceStore(spark, new_scratch_path(spark, "trend_report"), history)
    )


TREND_REPORT_SQL = _summary_sql(20, 5, 3, "NULL")


def update_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the current constituents using MA60 and return all stored labels."""
    settings = TrendSettings("MA60", lookback=10, decision=4)
    history = read_table(spark, data_dir, "daily_price")
    store = PriceStore(spark, new_scratch_path(spark, "update_trend"), history)
    current_symbols = get_current_symbols(read_table(spark, data_dir, "constituents"))
    stored = trends.update_trend(store, settings, current_symbols)
    return stored.select(
        *BAR_KEY, F.col("ma_value").alias(settings.column), "trend", "relabelled"
    )


UPDATE_TREND_SQL = f"""
SELECT stock_code, trade_date, ma60, if(relabelled, fresh_trend, trend) AS trend, relabelled
FROM (
    SELECT *, stock_code IN (
        SELECT stock_code FROM constituents QUALIFY snapshot_date = max(snapshot_date) OVER ())
        AS relabelled
    FROM {sql.with_trend(sql.averaged("daily_price", (60,)), "ma60", 10, 4)})
"""


def trend_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return report lines for each symbol's ten latest MA10 values and stored trends."""
    history = read_table(spark, data_dir, "daily_price")
    return trends.write_trend_lines(
        history, "MA10", new_scratch_path(spark, "trend_report_lines")
    )


TREND_REPORT_LINES_SQL = f"""
SELECT stock_code, recency, trade_date, ma_value,
    concat('日期: ', trade_date, ', 股票: ', stock_code, ', MA10: ', ma_value, ', 趨勢: ',
        coalesce(nullif(trend, ''), 'NULL')) AS report_line
FROM {_latest_rows_sql(10, 10)}
"""


def trend_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a stored trend changed, flagging bullish and bearish turns."""
    return trend.trend_transitions(
        with_ma20(read_table(spark, data_dir, "daily_price"))
    )


TREND_TRANSITIONS_SQL = f"""
SELECT *, CASE list_position([{sql.DOWN}, {sql.FLAT}, {sql.UP}], trend)
        - list_position([{sql.DOWN}, {sql.FLAT}, {sql.UP}], previous_trend)
    WHEN 1 THEN 'bullish' WHEN -1 THEN 'bearish' END AS turn
FROM (
    SELECT stock_code, trade_date, lag(trend) OVER ({sql.SYMBOL_WINDOW}) AS previous_trend, trend
    FROM {sql.PRICES} WHERE ma20 IS NOT NULL AND trend IS NOT NULL)
WHERE trend <> previous_trend
"""


def trend_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend of all six moving averages, along with their alignment."""
    return trend.trend_board(
        with_moving_averages(read_table(spark, data_dir, "daily_price"))
    )


_TREND_PER_AVERAGE = " ".join(
    f"""JOIN (
        SELECT stock_code, trade_date, fresh_trend AS trend_ma{span}
        FROM {sql.with_trend("prices", f"ma{span}")}) USING (stock_code, trade_date)"""
    for span in sql.SPANS
)
TREND_BOARD_SQL = f"""
WITH prices AS {sql.averaged("daily_price")}
SELECT stock_code, trade_date, COLUMNS('^trend_ma'),
    CASE WHEN list_count([{sql.MA_COLUMNS}]) < 6 THEN NULL
        WHEN ma5 > ma10 AND ma10 > ma20 AND ma20 > ma60 AND ma60 > ma120 AND ma120 > ma240
            THEN 'bullish'
        WHEN ma5 < ma10 AND ma10 < ma20 AND ma20 < ma60 AND ma60 < ma120 AND ma120 < ma240
            THEN 'bearish'
        ELSE 'mixed' END AS alignment
FROM prices {_TREND_PER_AVERAGE}
"""


def trend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consecutive run of the same stored trend, with its length and price range."""
    return trend.trend_spells(read_table(spark, data_dir, "daily_price"))


TREND_SPELLS_SQL = f"""
SELECT stock_code, min(trade_date) AS start_date, max(trade_date) AS end_date, trend,
    count(*)::INT AS day_count, arg_min(close_price, trade_date) AS first_close,
    arg_max(close_price, trade_date) AS last_close, min(close_price) AS low_close,
    max(close_price) AS high_close,
    lead(trend) OVER (PARTITION BY stock_code ORDER BY min(trade_date)) AS next_trend
FROM (
    SELECT *, row_number() OVER ({sql.SYMBOL_WINDOW})
        - row_number() OVER (PARTITION BY stock_code, trend ORDER BY trade_date) AS island
    FROM daily_price WHERE trend IN {sql.TREND_LABELS})
GROUP BY stock_code, trend, island
"""
