"""Queries for tuning trend settings and tolerances."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators import tuning
from trendmill.operators.averages import with_ma20, with_moving_averages
from trendmill.queries import sql_parts as sql
from trendmill.sizing import estimate_unpivot_task_count
from trendmill.sources.tables import read_table


def _classify_by_settings_sql(settings_table: str) -> str:
    return f"""(
        SELECT *, {sql.label("up_days", "down_days", "decision_days")} AS fresh_trend
        FROM (
            SELECT *, {sql.count_where("step > 0")} OVER steps AS up_days,
                {sql.count_where("step < 0")} OVER steps AS down_days
            FROM (
                SELECT *, ma_value - lag(ma_value)
                    OVER (PARTITION BY stock_code, span ORDER BY trade_date) AS step
                FROM {sql.UNPIVOTED_AVERAGES})
            JOIN {settings_table} USING (span)
            WINDOW steps AS (
                PARTITION BY stock_code, span, lookback_period, decision_days ORDER BY trade_date
                ROWS lookback_period - 2 PRECEDING)))"""


def trend_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare thirty trend settings by their label and signal counts across all symbols."""
    history = read_table(spark, data_dir, "daily_price")
    return tuning.sweep_trend_settings(with_moving_averages(history))


_SETTING_COLUMNS = "span, lookback_period, decision_days"
TREND_SETTING_SWEEP_SQL = f"""
WITH settings AS (
    SELECT *, unnest({list(sql.SPANS)}) AS span
    FROM (VALUES (3, 2), (5, 2), (5, 3), (10, 6), (20, 14)) days(lookback_period, decision_days)),
labels AS (SELECT * REPLACE (fresh_trend AS trend) FROM {_classify_by_settings_sql("settings")}),
found AS (
    SELECT {_SETTING_COLUMNS}, trend AS kind FROM labels
    UNION ALL
    SELECT {_SETTING_COLUMNS}, buy_or_sell
    FROM {sql.signals("labels", f"PARTITION BY stock_code, {_SETTING_COLUMNS} ORDER BY trade_date")})
SELECT 'MA' || span AS moving_average, lookback_period, decision_days,
    {sql.count_where(f"kind = {sql.UP}")} AS up_rows,
    {sql.count_where(f"kind = {sql.DOWN}")} AS down_rows,
    {sql.count_where(f"kind = {sql.FLAT}")} AS flat_rows,
    {sql.count_where("kind = 'Buy_Granville1'")} AS rule1_buys,
    {sql.count_where("kind = 'Sell_Granville5'")} AS rule5_sells,
    {sql.count_where("kind = 'Buy_Granville2'")} AS rule2_buys,
    {sql.count_where("kind = 'Sell_Granville6'")} AS rule6_sells
FROM settings LEFT JOIN found USING ({_SETTING_COLUMNS}) GROUP BY ALL
"""


def fit_trend_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the span, lookback and decision days that best match each symbol's stored labels."""
    history = read_table(spark, data_dir, "daily_price")
    repartitioned = history.repartition(
        estimate_unpivot_task_count(history), "stock_code"
    )
    return tuning.fit_trend_settings(with_moving_averages(repartitioned))


FIT_TREND_SETTINGS_SQL = f"""
WITH settings AS (
    SELECT *, unnest({list(sql.SPANS)}) AS span
    FROM (
        SELECT n::INT AS lookback_period, unnest(range(1, n))::INT AS decision_days
        FROM range(2, 11) lookbacks(n))),
matches AS (
    SELECT stock_code, {_SETTING_COLUMNS}, {sql.count_where("trend = fresh_trend")} AS matched_rows
    FROM {_classify_by_settings_sql("settings")} GROUP BY ALL
    UNION ALL
    SELECT DISTINCT stock_code, 5, 2, 1, 0 FROM daily_price)
SELECT DISTINCT ON (stock_code) stock_code, 'MA' || span AS moving_average, lookback_period,
    decision_days, labelled_rows, matched_rows
FROM matches JOIN (
    SELECT stock_code, count(*) AS labelled_rows FROM daily_price WHERE trend IN {sql.TREND_LABELS}
    GROUP BY ALL) USING (stock_code)
ORDER BY matched_rows DESC, {_SETTING_COLUMNS}
"""


def break_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration distribution of breaks through MA20, by side and prior trend."""
    return tuning.break_length_profile(
        with_ma20(read_table(spark, data_dir, "daily_price"))
    )


BREAK_LENGTH_PROFILE_SQL = f"""
WITH days AS (
    SELECT stock_code, trade_date, sign(close_price - ma20) AS here,
        lag(here) OVER series AS came_from, lag(trend) OVER series AS trend_before,
        lead(here) OVER series = -here AND lead(here, 2) OVER series = -here AS reverses,
        row_number() OVER series
            - row_number() OVER (PARTITION BY stock_code, here ORDER BY trade_date) AS island
    FROM {sql.PRICES} WHERE ma20 IS NOT NULL WINDOW series AS ({sql.SYMBOL_WINDOW})),
runs AS (
    SELECT stock_code, here, count(*)::INT AS run_length, bool_or(reverses) AS reversed,
        first(trend_before ORDER BY trade_date) AS trend
    FROM days WHERE here <> 0 GROUP BY stock_code, here, island HAVING bool_or(came_from = -here))
SELECT if(here > 0, 'above', 'below') AS side,
    if(trend IN {sql.TREND_LABELS}, trend, 'unknown') AS prior_trend, run_length, count(*) AS break_count,
    {sql.count_where("reversed")} AS reversed_count, count(DISTINCT stock_code) AS symbol_count
FROM runs GROUP BY ALL
"""


def tune_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each symbol's tolerance with yearly walk-forward validation and return the results."""
    return tuning.tune_tolerance(with_ma20(read_table(spark, data_dir, "daily_price")))


TUNE_TOLERANCE_SQL = f"""
WITH choices AS (
    SELECT DISTINCT stock_code, year(trade_date)::INT AS test_year,
        unnest([1, 2, 3, 4, 5]) AS tolerance_days
    FROM daily_price),
tallies AS (
    SELECT stock_code, test_year, tolerance_days,
        {sql.count_where("year(exit_date) < test_year")} AS train_signals,
        {sql.count_where("year(exit_date) < test_year AND hit")} AS train_hits,
        {sql.count_where("year(signal_date) = test_year")} AS test_signals,
        {sql.count_where("year(signal_date) = test_year AND hit")} AS test_hits
    FROM choices
    LEFT JOIN (SELECT * FROM {sql.SIGNAL_OUTCOMES} WHERE horizon_days = 20 AND hit IS NOT NULL)
        USING (stock_code, tolerance_days)
    GROUP BY ALL)
SELECT DISTINCT ON (stock_code, test_year) * FROM tallies
ORDER BY (train_hits + 1) / (train_signals + 2) DESC, tolerance_days
"""
