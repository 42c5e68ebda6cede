"""Queries that incrementally update and read a live store; cost scales with the data accessed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.arguments import DEFAULT_TREND, REPORT_ROWS
from trendmill.operators.averages import average_sql
from trendmill.operators.deliveries import has_key, get_latest_deliveries
from trendmill.operators.keyed import upsert
from trendmill.operators.requests import (
    parse_and_validate_requests,
    get_latest_trend_settings,
)
from trendmill.plans import end_of_day, trends, upserts
from trendmill.plans.merges import publish_history
from trendmill.plans.newest import newest_rows
from trendmill.queries import sql_parts as sql
from trendmill.queries.defaults import CLOSED_DAYS
from trendmill.schemas import BAR_KEY
from trendmill.session import (
    new_scratch_path,
    get_shuffle_partitions,
    temporary_tables,
    written,
)
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import empty_table, read_table


def run_end_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end-of-day for the last three trading days in order and return their closing sheets."""
    location = new_scratch_path(spark, "run_end_of_day")
    table = PriceStore(spark, location).prices
    history = read_table(spark, data_dir, "daily_price")
    updates = read_table(spark, data_dir, "price_updates")
    dates = history.select("trade_date").union(
        updates.filter(has_key()).select("trade_date")
    )
    dates_desc = dates.distinct().orderBy(F.desc("trade_date"))
    run_days = sorted(day for (day,) in dates_desc.take(CLOSED_DAYS))
    is_run_day = F.col("trade_date").isin(run_days)
    # Use the same partitioning for the upsert and the write to avoid a second shuffle.
    num_tasks = table.tasks_to_fill(dates) or get_shuffle_partitions(spark)

    def merge_updates(condition: Column) -> DataFrame:
        inputs = history.filter(condition), get_latest_deliveries(
            updates.filter(condition)
        )
        return upsert(
            *(df.repartition(num_tasks, "stock_code") for df in inputs), BAR_KEY
        )

    publish_history(table, merge_updates(~is_run_day), DEFAULT_TREND)
    sheets = empty_table(spark, end_of_day.CLOSING_SHEET)
    with temporary_tables(spark):
        bars = written(merge_updates(is_run_day))
        for day in run_days:
            sheet = end_of_day.run_end_of_day(
                spark, location, bars.filter(bars.trade_date == day)
            )
            sheets = sheets.union(sheet)
    return sheets


RUN_END_OF_DAY_SQL = f"""
WITH prices AS {sql.with_indicators(sql.CORRECTED_PRICES)},
runs AS (SELECT DISTINCT trade_date AS run_date FROM prices ORDER BY 1 DESC LIMIT {CLOSED_DAYS}),
extents AS (
    SELECT run_date, stock_code, min(trade_date) AS first_date, max(trade_date) AS trade_date,
        count(*) AS bar_count
    FROM runs JOIN prices ON trade_date <= run_date GROUP BY run_date, stock_code),
found AS (
    SELECT stock_code, signal_date AS run_date,
        max(buy_or_sell) FILTER (WHERE tolerance_days IS NULL) AS breakout_signal,
        max(buy_or_sell) FILTER (WHERE tolerance_days > 0) AS false_break_signal
    FROM {sql.signals("prices")} GROUP BY ALL)
SELECT run_date, stock_code, first_date, trade_date AS last_date, bar_count, close_price,
    {sql.MA_COLUMNS}, trend, breakout_signal, false_break_signal
FROM extents JOIN prices USING (stock_code, trade_date) LEFT JOIN found USING (stock_code, run_date)
"""


def maintain_symbol_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-symbol settings, upsert prices and refresh trends; return old and new labels."""
    store = PriceStore(spark, new_scratch_path(spark, "maintain_symbol_trends"))
    publish_history(store.prices, read_table(spark, data_dir, "daily_price"))
    requests = parse_and_validate_requests(
        read_table(spark, data_dir, "analysis_requests")
    )
    trends.choose_trends(store, get_latest_trend_settings(requests))
    upserts.upsert_prices(store, read_table(spark, data_dir, "price_updates"))
    stale_trends = store.prices.read().selectExpr(*BAR_KEY, "trend AS stale_trend")
    trends.refresh_trends(spark, store.location)
    return (
        upsert(stale_trends, store.prices.read(), BAR_KEY)
        .join(trends.get_symbol_settings(store), "stock_code")
        .selectExpr(
            *BAR_KEY,
            "'MA' || settings.span AS moving_average",
            "settings.lookback AS lookback_period",
            "settings.decision AS decision_days",
            f"{average_sql('settings.span')} AS ma_value",
            "stale_trend",
            "trend",
        )
    )


MAINTAIN_SYMBOL_TRENDS_SQL = f"""
WITH settings AS (
    SELECT DISTINCT ON (stock_code) * FROM {sql.TREND_REQUESTS}
    ORDER BY requested_at DESC, request_id DESC),
history AS (SELECT * FROM {sql.averaged("daily_price")} JOIN settings USING (stock_code)),
prices AS (SELECT * FROM {sql.averaged(sql.CORRECTED_PRICES)} LEFT JOIN settings USING (stock_code)),
first_labels AS (
    SELECT stock_code, trade_date, fresh_trend AS first_trend
    FROM {sql.with_per_request_trend("history")})
SELECT stock_code, trade_date, moving_average, lookback_period, decision_days, ma_value,
    if(moving_average IS NULL, trend, first_trend) AS stale_trend,
    if(moving_average IS NULL, trend, fresh_trend) AS trend
FROM {sql.with_per_request_trend("prices")} LEFT JOIN first_labels USING (stock_code, trade_date)
"""


def newest_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's ten latest MA60 values and labels, scanning only its latest months."""
    store = PriceStore(spark, new_scratch_path(spark, "newest_stored_rows"))
    publish_history(store.prices, read_table(spark, data_dir, "daily_price"))
    return newest_rows(store.prices, "MA60", REPORT_ROWS)


NEWEST_STORED_ROWS_SQL = f"""
SELECT stock_code, trade_date, close_price, ma60, trend,
    (row_number() OVER ({sql.SYMBOL_WINDOW} DESC))::INT AS recency
FROM {sql.averaged("daily_price", (60,))} WHERE ma60 IS NOT NULL QUALIFY recency <= 10
"""
