"""Queries that select, parse and profile raw API responses."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators import payloads
from trendmill.queries import sql_parts as sql
from trendmill.queries.defaults import LOAD_MONTHS
from trendmill.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from trendmill.sources.tables import read_table


def first_usable_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first usable response and the outcome for each load, symbol and month."""
    return payloads.summarize_month_outcomes(read_table(spark, data_dir, "raw_payload"))


FIRST_USABLE_RESPONSE_SQL = f"""
SELECT load_id, stock_code, request_date, response_id, endpoint_rank, attempts,
    CASE WHEN response_id IS NULL THEN 'failed' WHEN NOT ok THEN 'refused'
        WHEN json_array_length(answer, 'data') > 0 THEN 'data' ELSE 'empty' END AS outcome
FROM (
    SELECT load_id, stock_code, request_date, count(DISTINCT response_id) AS attempts
    FROM raw_payload GROUP BY ALL)
LEFT JOIN {sql.SELECTED_RESPONSES} USING (load_id, stock_code, request_date)
"""


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each expected month for each watchlist symbol as answered, failed or missing."""
    request_grid = payloads.build_request_grid(
        read_table(spark, data_dir, "watchlist"), LOAD_MONTHS
    )
    responses = payloads.filter_by_months(
        read_table(spark, data_dir, "raw_payload"), LOAD_MONTHS
    )
    return payloads.month_coverage(request_grid, responses)


MONTH_COVERAGE_SQL = f"""
WITH symbols AS (SELECT DISTINCT {sql.strip("stock_code")} AS code FROM watchlist),
grid AS (
    SELECT code, strftime(
        unnest(generate_series(DATE '2022-01-01', DATE '2026-03-01', INTERVAL 1 MONTH)), '%Y%m01')
        AS request_date
    FROM symbols WHERE code <> '')
SELECT code AS stock_code, request_date, count(response_id) AS attempts,
    CASE WHEN attempts = 0 THEN 'missing' WHEN bool_or(usable) THEN 'answered' ELSE 'failed' END
        AS coverage
FROM grid
LEFT JOIN (SELECT *, {sql.strip("stock_code")} AS code FROM {sql.RESPONSES})
    USING (code, request_date)
GROUP BY code, request_date
"""


def parse_payload_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful responses into typed bars, with any rejection reason in `fault`."""
    bars = payloads.parsed_bars(read_table(spark, data_dir, "raw_payload"))
    return bars.select("response_id", "row_pos", *BAR_KEY, *BAR_VALUE_COLUMNS, "fault")


PARSE_PAYLOAD_BARS_SQL = f"""
SELECT response_id, row_pos, stock_code, trade_date, {sql.VALUE_COLUMNS}, fault
FROM {sql.parse_bars(sql.RESPONSES)}
"""


def unparsed_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw cell values that parse to null and flag known placeholders."""
    responses = read_table(spark, data_dir, "raw_payload")
    return payloads.unparsed_cell_profile(payloads.parsed_bars(responses))


UNPARSED_CELL_PROFILE_SQL = f"""
SELECT *, cell_text IN ('', '--', '---', '----', 'X0.00', '除權息', '除息', '除權', 'null', 'None')
    AS known_marker
FROM (
    SELECT column_name, coalesce({sql.strip("cell")}, '') AS cell_text, count(*) AS cell_count,
        count(DISTINCT stock_code) AS symbol_count
    FROM (
        SELECT stock_code, unnest({sql.VALUE_NAMES}) AS column_name, unnest(cells[2:9]) AS cell,
            unnest([{sql.VALUE_COLUMNS}]) AS amount
        FROM {sql.parse_bars(sql.RESPONSES)})
    WHERE amount IS NULL GROUP BY ALL)
"""
