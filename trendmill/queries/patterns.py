"""Queries that match user-defined row patterns and test signals for statistical significance."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators.averages import with_ma20
from trendmill.operators.row_patterns import SIDE_CONDITIONS, match_patterns
from trendmill.operators.significance import run_rotation_test
from trendmill.queries import sql_parts as sql
from trendmill.queries.defaults import ROW_PATTERNS
from trendmill.sources.tables import read_table


def match_row_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest match ending on each day for five patterns of closes relative to MA20."""
    prices = with_ma20(read_table(spark, data_dir, "daily_price"))
    return match_patterns(
        prices.filter("ma20 IS NOT NULL"), SIDE_CONDITIONS, ROW_PATTERNS
    )


# The leftmost match of an end-anchored regex is the longest matching suffix.
_MATCH_LENGTHS = ", ".join(
    f"length(regexp_extract(letters, '({regex})$'))::INT AS {name}"
    for name, pattern in ROW_PATTERNS.items()
    for regex in [pattern.replace("A", "[AU]").replace("B", "[BD]")]
)

MATCH_ROW_PATTERNS_SQL = f"""
WITH days AS (
    SELECT stock_code, trade_date, close_price, row_number() OVER ({sql.SYMBOL_WINDOW}) AS n,
        string_agg(CASE sign(close_price - ma20) WHEN 0 THEN 'E'
            WHEN 1 THEN if(trend = {sql.UP}, 'U', 'A') ELSE if(trend = {sql.DOWN}, 'D', 'B') END,
            '') OVER ({sql.SYMBOL_WINDOW}) AS letters
    FROM {sql.PRICES} WHERE ma20 IS NOT NULL),
found AS (
    UNPIVOT (SELECT * EXCLUDE (letters), {_MATCH_LENGTHS} FROM days)
    ON {", ".join(ROW_PATTERNS)} INTO NAME pattern_name VALUE row_count)
SELECT pattern_name, found.stock_code, found.trade_date AS end_date, days.trade_date AS start_date,
    row_count, days.close_price AS start_close, found.close_price AS end_close
FROM found JOIN days ON days.stock_code = found.stock_code AND days.n = found.n - row_count + 1
WHERE row_count > 0
"""


def signal_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each rule's 20-day hit count against 999 circular time shifts of its signals."""
    return run_rotation_test(with_ma20(read_table(spark, data_dir, "daily_price")))


SIGNAL_SIGNIFICANCE_SQL = f"""
WITH scored AS (
    SELECT stock_code, signal_date, forward_return, count(*) OVER (PARTITION BY stock_code) AS n,
        row_number() OVER (PARTITION BY stock_code ORDER BY signal_date) - 1 AS place
    FROM {sql.FORWARD_RETURNS} WHERE horizon_days = 20 AND forward_return IS NOT NULL),
moved AS (
    SELECT stock_code, buy_or_sell, trial, (place + trial * n // 1000) % n AS place
    FROM {sql.STORED_SIGNALS} JOIN scored USING (stock_code, signal_date), range(1000) t(trial)),
totals AS (
    SELECT buy_or_sell, trial, count(*) AS signal_count,
        {sql.count_where("if(buy_or_sell LIKE 'Buy%', 1, -1) * forward_return > 0")} AS hits
    FROM moved JOIN scored USING (stock_code, place) GROUP BY ALL)
SELECT buy_or_sell, own.signal_count, own.hits AS hit_count,
    list_sort(list(other.hits))[25] AS low_hits, list_sort(list(other.hits))[500] AS median_hits,
    list_sort(list(other.hits))[975] AS high_hits,
    ({sql.count_where("other.hits >= own.hits")})::INT AS trials_reaching,
    (trials_reaching + 1) / 1000 AS p_value
FROM totals own JOIN totals other USING (buy_or_sell) WHERE own.trial = 0 AND other.trial > 0
GROUP BY buy_or_sell, own.signal_count, own.hits
"""
