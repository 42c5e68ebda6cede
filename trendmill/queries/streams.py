"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.queries import sql_parts as sql
from trendmill.schemas import AVERAGES, BAR_KEY, BAR_VALUE_COLUMNS
from trendmill.session import new_scratch_path
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table, table_path
from trendmill.streaming.prices import (
    AlertEvents,
    MovingAverages,
    PriceUpsert,
    SignalAlerts,
    TrendSummary,
)
from trendmill.streaming.responses import FallbackMatches, FetchHealth, PayloadLoad


def stream_payload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load raw responses into the price table."""
    job = PayloadLoad(spark, new_scratch_path(spark, "stream_payload_load"))
    return job.catch_up(table_path(data_dir, "raw_payload"))


STREAM_PAYLOAD_LOAD_SQL = f"SELECT * FROM {sql.winning()}"


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outages, errors, refusals and successful responses per endpoint and hour."""
    job = FetchHealth(spark, new_scratch_path(spark, "stream_fetch_health"))
    return job.catch_up(table_path(data_dir, "raw_payload"))


STREAM_FETCH_HEALTH_SQL = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, endpoint_rank, count(*) AS response_count,
    {sql.count_where("http_status IS NULL")} AS no_answer,
    {sql.count_where("http_status >= 400")} AS http_errors,
    {sql.count_where("http_status < 400 AND NOT usable")} AS bad_bodies,
    {sql.count_where("usable AND NOT ok")} AS refused,
    {sql.count_where("ok")} AS ok_count
FROM {sql.RESPONSES} GROUP BY ALL
"""


def stream_fallback_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed fetch to the first usable fallback response within a minute, if any."""
    job = FallbackMatches(spark, new_scratch_path(spark, "stream_fallback_matches"))
    return job.catch_up(table_path(data_dir, "raw_payload"))


STREAM_FALLBACK_MATCHES_SQL = f"""
WITH responses AS {sql.RESPONSES}
SELECT DISTINCT ON (failure.response_id) failure.response_id, failure.load_id, failure.stock_code,
    failure.request_date, rescue.response_id AS fallback_id,
    epoch_us(rescue.fetched_at) - epoch_us(failure.fetched_at) AS wait_micros
FROM responses failure
LEFT JOIN (SELECT * FROM responses WHERE usable AND endpoint_rank = 1) rescue
    ON rescue.load_id = failure.load_id AND rescue.stock_code = failure.stock_code
    AND rescue.request_date = failure.request_date
    AND rescue.fetched_at BETWEEN failure.fetched_at AND failure.fetched_at + INTERVAL 60 SECOND
WHERE NOT failure.usable AND failure.endpoint_rank = 0
ORDER BY wait_micros, fallback_id
"""


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars and corrections from the live feed into the stored price history."""
    location = new_scratch_path(spark, "stream_price_upsert")
    store = PriceStore(spark, location, read_table(spark, data_dir, "daily_price"))
    job = PriceUpsert(spark, store.path("feed"), store)
    prices = job.catch_up(table_path(data_dir, "price_updates"))
    return prices.select(*BAR_KEY, "update_id", *BAR_VALUE_COLUMNS, "trend")


STREAM_PRICE_UPSERT_SQL = f"""
SELECT stock_code, trade_date, update_id, {sql.VALUE_COLUMNS}, trend FROM {sql.CORRECTED_PRICES}
"""


def stream_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the live feed's six moving averages, recomputing on late or corrected bars."""
    job = MovingAverages(spark, new_scratch_path(spark, "stream_moving_averages"))
    prices = job.catch_up(table_path(data_dir, "price_updates"))
    return prices.select(*BAR_KEY, "close_price", *AVERAGES)


STREAM_MOVING_AVERAGES_SQL = f"""
SELECT stock_code, trade_date, close_price, {sql.MA_COLUMNS}
FROM {sql.averaged(sql.LATEST_DELIVERIES)}
"""


def stream_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's current trend from the live feed."""
    job = TrendSummary(spark, new_scratch_path(spark, "stream_trend_summary"))
    return job.catch_up(table_path(data_dir, "price_updates"))


STREAM_TREND_SUMMARY_SQL = f"""
SELECT DISTINCT ON (stock_code) stock_code, trade_date AS selected_date, ma20,
    least(count(*) OVER (PARTITION BY stock_code), 5)::INT AS total_days, up_days, down_days,
    fresh_trend AS trend
FROM {sql.with_trend(sql.averaged(sql.LATEST_DELIVERIES, (20,)))}
WHERE ma20 IS NOT NULL ORDER BY trade_date DESC
"""


def stream_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain active alerts: raise them as bars arrive and withdraw any a correction undoes."""
    location = new_scratch_path(spark, "stream_signal_alerts")
    job = SignalAlerts(spark, location, table_path(data_dir, "daily_price"))
    return job.catch_up(table_path(data_dir, "price_updates"))


STREAM_SIGNAL_ALERTS_SQL = (
    f"SELECT * FROM {sql.compute_signals_from_bars(sql.CORRECTED_PRICES)}"
)


def stream_alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of alerts raised, changed or withdrawn on each load day."""
    location = new_scratch_path(spark, "stream_alert_events")
    job = AlertEvents(spark, location, table_path(data_dir, "daily_price"))
    return job.catch_up(table_path(data_dir, "price_updates"))


# Snapshots of a symbol's history before and after each load day, each keyed as a separate symbol.
_HISTORIES_AROUND_LOAD_DAYS = f"""(
    WITH sent AS (
        SELECT *, loaded_at::DATE AS sent_on FROM {sql.DELIVERIES}
        UNION ALL BY NAME SELECT *, DATE '-infinity' AS sent_on FROM daily_price),
    moments AS (
        SELECT DISTINCT stock_code AS code, sent_on AS load_day, unnest([0, 1]) AS is_after
        FROM sent WHERE update_id IS NOT NULL)
    SELECT struct_pack(code, load_day, is_after) AS stock_code, trade_date,
        first(close_price ORDER BY loaded_at DESC NULLS LAST, update_id DESC) AS close_price
    FROM moments JOIN sent ON sent.stock_code = code AND sent_on < load_day + is_after
    GROUP BY code, load_day, is_after, trade_date)"""

STREAM_ALERT_EVENTS_SQL = f"""
SELECT load_day, code AS stock_code, signal_date, buy_or_sell,
    CASE WHEN earlier IS NULL THEN 'raised' WHEN later IS NULL THEN 'withdrawn' ELSE 'changed' END
        AS alert_event,
    unnest(coalesce(later, earlier))
FROM (
    SELECT code, load_day, signal_date, buy_or_sell,
        first(alert) FILTER (WHERE is_after = 0) AS earlier,
        first(alert) FILTER (WHERE is_after = 1) AS later
    FROM (
        SELECT unnest(stock_code), signal_date, buy_or_sell,
            struct_pack(close_price, ma20, trend, tolerance_days) AS alert
        FROM {sql.compute_signals_from_bars(_HISTORIES_AROUND_LOAD_DAYS)})
    GROUP BY ALL)
WHERE earlier IS DISTINCT FROM later
"""
