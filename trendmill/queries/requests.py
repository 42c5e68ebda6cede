"""Queries that validate and process queued analysis requests."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from trendmill.arguments import REPORT_ROWS
from trendmill.operators.requests import TREND_JOB, VALID, parse_and_validate_requests
from trendmill.operators.signals import DETECTORS
from trendmill.plans import requests
from trendmill.plans.merges import publish_history
from trendmill.queries import sql_parts as sql
from trendmill.session import new_scratch_path, written
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table


def _build_store(spark: SparkSession, data_dir: str) -> PriceStore:
    history = read_table(spark, data_dir, "daily_price")
    return PriceStore(spark, new_scratch_path(spark, "requests"), history)


def _build_persisted_store(spark: SparkSession, data_dir: str) -> PriceStore:
    store = PriceStore(spark, new_scratch_path(spark, "requests"))
    publish_history(store.prices, read_table(spark, data_dir, "daily_price"))
    return store


def _materialize_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests.register_store_in_sql(
        _build_persisted_store(spark, data_dir), f"prices_{uuid.uuid4().hex}"
    )
    validated = parse_and_validate_requests(
        read_table(spark, data_dir, "analysis_requests")
    )
    return written(validated.filter(validated.verdict == VALID))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its verdict: 'ok' or the first validation rule it fails."""
    validated = parse_and_validate_requests(
        read_table(spark, data_dir, "analysis_requests")
    )
    return validated.select("request_id", "job_name", "stock_code", "verdict")


VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, job_name, stock_code, verdict FROM {sql.VALIDATED_REQUESTS}
"""


def answer_signal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest signals for each detector request, using its symbol and tolerance."""
    raw_requests = read_table(spark, data_dir, "analysis_requests")
    return requests.answer_signal_requests(_build_store(spark, data_dir), raw_requests)


ANSWER_SIGNAL_REQUESTS_SQL = f"""
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY signal_date DESC))::INT AS recency,
    stock_code, signal_date, close_price, ma20, trend, buy_or_sell
FROM {sql.VALIDATED_REQUESTS} JOIN {sql.DETECTED_SIGNALS} USING (stock_code)
WHERE verdict = 'ok' AND job_name = detector AND coalesce(tolerance_days, tolerance) = tolerance
QUALIFY recency <= 10
"""


def answer_trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary for each trend request, using its symbol, moving average and day counts."""
    raw_requests = read_table(spark, data_dir, "analysis_requests")
    return requests.answer_trend_requests(_build_store(spark, data_dir), raw_requests)


ANSWER_TREND_REQUESTS_SQL = f"""
WITH steps AS (
    SELECT stock_code, moving_average, trade_date, row_number() OVER newest AS recency,
        ma_value - lead(ma_value) OVER newest AS step
    FROM {sql.UNPIVOTED_AVERAGES}
    WINDOW newest AS (PARTITION BY stock_code, span ORDER BY trade_date DESC))
SELECT request_id, stock_code, moving_average, max(trade_date) AS selected_date, lookback_period,
    decision_days, min(trade_date) AS start_date, count(*)::INT AS total_days,
    ({sql.count_where("step > 0 AND recency < lookback_period")})::INT AS up_days,
    ({sql.count_where("step < 0 AND recency < lookback_period")})::INT AS down_days,
    ({sql.count_where("step = 0 AND recency < lookback_period")})::INT AS no_change_days,
    {sql.label("up_days", "down_days", "decision_days")} AS trend
FROM {sql.VALIDATED_REQUESTS} JOIN steps USING (stock_code, moving_average)
WHERE verdict = 'ok' AND job_name = 'trend' AND recency <= lookback_period
GROUP BY request_id, stock_code, moving_average, lookback_period, decision_days
"""


def replay_analysis_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests chronologically; detectors use labels from the preceding trend request."""
    raw_requests = read_table(spark, data_dir, "analysis_requests")
    return requests.replay_calls(
        spark, _build_persisted_store(spark, data_dir).location, raw_requests
    )


_REQUEST_WINDOW = "PARTITION BY request_id ORDER BY trade_date"

REPLAY_ANALYSIS_CALLS_SQL = f"""
WITH calls AS (
    SELECT request_id, job_name, stock_code, tolerance,
        last_value(if(job_name = 'trend', request_id, NULL) IGNORE NULLS)
            OVER (PARTITION BY stock_code ORDER BY requested_at, request_id) AS labels_from
    FROM {sql.VALID_REQUESTS}),
histories AS (
    SELECT calls.*, moving_average, lookback_period, decision_days, prices.* EXCLUDE (stock_code)
    FROM calls JOIN {sql.averaged("daily_price")} prices USING (stock_code)
    LEFT JOIN {sql.TREND_REQUESTS} labeller ON labeller.request_id = labels_from),
seen AS (
    SELECT * FROM (
        SELECT * REPLACE (if(labels_from IS NULL, trend, fresh_trend) AS trend)
        FROM {sql.with_per_request_trend("histories", "request_id")})
    WHERE trend IS NOT NULL OR job_name IN ('rule1', 'rule2')),
results AS (
    SELECT request_id, trade_date, trend AS label FROM seen WHERE job_name = 'trend'
    UNION ALL
    SELECT request_id, trade_date, buy_or_sell FROM {sql.detect_breakouts("seen", _REQUEST_WINDOW)}
    WHERE job_name = 'rule1_5' OR (job_name = 'rule1' AND buy_or_sell LIKE 'Buy%')
    UNION ALL
    SELECT request_id, trade_date, buy_or_sell FROM {sql.detect_false_breaks("seen", _REQUEST_WINDOW)}
    WHERE (job_name = 'rule2_6' OR (job_name = 'rule2' AND buy_or_sell LIKE 'Buy%'))
        AND tolerance_days = tolerance)
SELECT request_id, job_name, stock_code, labels_from, count(label) AS result_count,
    max(trade_date) AS newest_date, arg_max(label, trade_date) AS newest_label
FROM calls LEFT JOIN results USING (request_id) GROUP BY ALL
"""


def sql_trend_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call `calculate_trend` on the live store for every trend request in one SQL statement."""
    return spark.sql(
        f"""SELECT request_id, answer.*
        FROM (SELECT * FROM {{calls}} WHERE job_name = '{TREND_JOB}') calls, LATERAL
            calculate_trend(calls.stock_code, 'MA' || span, lookback_days, decision_days) answer""",
        calls=_materialize_valid_requests(spark, data_dir),
    )


_REQUESTED_HISTORIES = f"""(
    SELECT * FROM {sql.TREND_REQUESTS} JOIN {sql.averaged("daily_price")} USING (stock_code))"""

SQL_TREND_CALLS_SQL = f"""
SELECT request_id, (row_number() OVER ({_REQUEST_WINDOW} DESC))::INT AS recency, stock_code,
    moving_average, trade_date, ma_value, up_days, down_days, fresh_trend AS trend
FROM {sql.with_per_request_trend(_REQUESTED_HISTORIES, "request_id")} WHERE ma_value IS NOT NULL
QUALIFY recency <= 10
"""


def sql_signal_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detectors on the live store in one SQL query; return each request's ten latest signals."""
    union_sql = " UNION ALL ".join(
        f"""SELECT request_id, job_name, answer.stock_code, close_price, ma20,
            {"signal_date" if detector.paired else "buy_date"} AS signal_date
        FROM (SELECT * FROM {{calls}} WHERE job_name = '{detector.job_name}') calls,
            LATERAL {detector.function_name}(
                calls.stock_code{", calls.tolerance_days" * detector.takes_tolerance}) answer"""
        for detector in DETECTORS
    )
    return spark.sql(
        f"""SELECT request_id, recency, job_name, stock_code, signal_date, close_price, ma20 FROM (
            SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY signal_date DESC) recency
            FROM ({union_sql}))
        WHERE recency <= {REPORT_ROWS}""",
        calls=_materialize_valid_requests(spark, data_dir),
    )


SQL_SIGNAL_CALLS_SQL = f"""
SELECT request_id, recency, job_name, stock_code, signal_date, close_price, ma20
FROM ({ANSWER_SIGNAL_REQUESTS_SQL}) JOIN {sql.VALID_REQUESTS} USING (request_id, stock_code)
"""
