"""Trend labels derived from recent changes in a moving average, and summaries of stored labels.

A label's direction is 1 for up, -1 for down and 0 for flat.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.arguments import DEFAULT_TREND, TrendSettings
from trendmill.functions.columns import make_struct, with_sql
from trendmill.functions.series import (
    DATE_WINDOW_SQL,
    date_window,
    compare_sql,
    lag_non_null_sql,
    series_window_sql,
    cumulative_frame,
)
from trendmill.functions.text import null_if_empty
from trendmill.labels import DOWN, FLAT, TRENDS, UP
from trendmill.operators.averages import average_sql, with_moving_averages
from trendmill.schemas import (
    AVERAGES,
    BAR_KEY,
    DATE,
    INT,
    SPANS,
    TEXT,
    TREND_SETTINGS,
    schema_of,
)

TREND_SUMMARY = schema_of(
    stock_code=TEXT,
    moving_average=TEXT,
    selected_date=DATE,
    lookback_period=INT,
    decision_days=INT,
    start_date=DATE,
    total_days=INT,
    up_days=INT,
    down_days=INT,
    no_change_days=INT,
    trend=TEXT,
)


def direction_sql(label: str) -> str:
    """Build SQL that maps a trend label to its direction, or to null if it is unrecognised."""
    return f"CASE {label} WHEN '{UP}' THEN 1 WHEN '{DOWN}' THEN -1 WHEN '{FLAT}' THEN 0 END"


def label_sql(direction: str) -> str:
    """Build SQL that maps a direction to its trend label."""
    return f"get(array('{DOWN}', '{FLAT}', '{UP}'), {direction} + 1)"


def classify_direction_sql(up_days: str, down_days: str, threshold: str | int) -> str:
    """Build SQL that maps up/down counts to a direction. Up takes precedence; nulls propagate."""
    return f"""CASE WHEN {up_days} >= {threshold} THEN 1
        WHEN {down_days} >= {threshold} THEN -1
        WHEN {up_days} IS NOT NULL THEN 0 END"""


def trend_label(threshold: str | int) -> Column:
    """Return the trend label for a row's `up_days` and `down_days`."""
    return F.expr(label_sql(classify_direction_sql("up_days", "down_days", threshold)))


def with_steps(
    prices: DataFrame, averages: Sequence[str], series: str = DATE_WINDOW_SQL
) -> DataFrame:
    """Add `<average>_step`: the sign (1, -1 or 0) of the change from the last non-null value."""
    lagged = with_sql(
        prices, {f"{name}_step": lag_non_null_sql(name, 1, series) for name in averages}
    )
    steps = {f"{name}_step": compare_sql(name, f"{name}_step") for name in averages}
    return with_sql(lagged, steps)


def with_step_counts(
    prices: DataFrame,
    averages: Sequence[str],
    lookbacks: Sequence[int],
    series: str = DATE_WINDOW_SQL,
) -> DataFrame:
    """Add `<average>_step`, `<average>_up<lookback>` and `<average>_down<lookback>`.

    The counts cover the last `lookback` rows with a non-null average, so at most `lookback - 1`
    steps. They are null where the average is null.
    """
    running_counts = {
        f"{name}_{direction}": f"""CASE WHEN {name} IS NOT NULL
            THEN int(count_if({name}_step = {step}) OVER ({series} ROWS UNBOUNDED PRECEDING)) END"""
        for name in averages
        for direction, step in [("up", 1), ("down", -1)]
    }
    rolling_counts = {
        f"{column}{lookback}": f"{column} - zeroifnull({lag_non_null_sql(column, lookback - 1, series)})"
        for column in running_counts
        for lookback in lookbacks
    }
    steps_df = with_steps(prices, averages, series)
    return with_sql(with_sql(steps_df, running_counts), rolling_counts).drop(
        *running_counts
    )


def direction_from_counts_sql(average: str, lookback: int, threshold: int) -> str:
    """Build SQL that derives the direction from the counts added by `with_step_counts`."""
    return classify_direction_sql(
        f"{average}_up{lookback}", f"{average}_down{lookback}", threshold
    )


def with_trend(
    prices: DataFrame,
    settings: TrendSettings = DEFAULT_TREND,
    series: str = DATE_WINDOW_SQL,
) -> DataFrame:
    """Recompute `trend` for every row, and add `ma_step`, `up_days` and `down_days`."""
    average = settings.column
    lookback = settings.lookback
    renames = {
        f"{average}_step": "ma_step",
        f"{average}_up{lookback}": "up_days",
        f"{average}_down{lookback}": "down_days",
    }
    step_counts = with_step_counts(
        prices, [average], [lookback], series
    ).withColumnsRenamed(renames)
    return step_counts.withColumn("trend", trend_label(settings.decision))


def with_indicators(
    bars: DataFrame,
    settings: TrendSettings = DEFAULT_TREND,
    spans: Sequence[int] = SPANS,
    series: str = DATE_WINDOW_SQL,
) -> DataFrame:
    """Compute `trend` and the moving averages for `spans` and `settings` from the closes alone."""
    prices = with_moving_averages(bars, sorted({*spans, settings.span}), series)
    return with_trend(prices, settings, series).drop("ma_step", "up_days", "down_days")


def settings_column(settings: TrendSettings | None) -> Column:
    """Convert trend settings to a struct column, or None to a typed null."""
    if settings is None:
        return F.lit(None).cast(TREND_SETTINGS)
    return make_struct(
        span=settings.span, lookback=settings.lookback, decision=settings.decision
    )


def with_per_symbol_trend(prices: DataFrame) -> DataFrame:
    """Compute `trend` from each symbol's `settings`, and add the selected average as `ma_value`.

    Symbols with null settings keep their labels. Spark's `lag` requires a constant offset, so rows
    are assigned round-robin to `lookback - 1` buckets (`_lane`). Lagging by one within a bucket is
    then equivalent to lagging by `lookback - 1` rows.
    """
    over_cumulative = f"OVER ({DATE_WINDOW_SQL} ROWS UNBOUNDED PRECEDING)"
    running_counts = {
        "up_days": f"count_if(ma_value_step > 0) {over_cumulative}",
        "down_days": f"count_if(ma_value_step < 0) {over_cumulative}",
    }
    bucket = f"if(ma_value IS NULL, NULL, try_mod(count(ma_value) {over_cumulative}, settings.lookback - 1))"
    rolling_counts = {name: f"""CASE WHEN _lane IS NOT NULL
            THEN {name} - lag({name}, 1, 0) OVER ({series_window_sql("_lane")})
            WHEN ma_value IS NOT NULL THEN 0 END""" for name in running_counts}
    trend = F.when(F.isnull("settings"), F.col("trend")).otherwise(
        trend_label("settings.decision")
    )
    return (
        with_steps(
            with_sql(prices, {"ma_value": average_sql("settings.span")}), ["ma_value"]
        )
        .transform(with_sql, running_counts | {"_lane": bucket})
        .transform(with_sql, rolling_counts)
        .withColumn("trend", trend)
        .drop("ma_value_step", "_lane", *running_counts)
    )


def relabel(prices: DataFrame) -> DataFrame:
    """Like `with_per_symbol_trend`, but computed from the closes. Stored averages are preserved."""
    recomputed = with_moving_averages(prices.withColumn("_stored", F.struct(*AVERAGES)))
    stored_averages = {name: F.col("_stored")[name] for name in AVERAGES}
    return (
        with_per_symbol_trend(recomputed).withColumns(stored_averages).drop("_stored")
    )


def trend_board(
    prices: DataFrame, settings: TrendSettings = DEFAULT_TREND
) -> DataFrame:
    """Return the daily trends of all six averages and their bullish, bearish or mixed alignment."""
    lookback = settings.lookback
    threshold = settings.decision
    trends = (
        f"{label_sql(direction_from_counts_sql(name, lookback, threshold))} AS trend_{name}"
        for name in AVERAGES
    )
    comparisons = [compare_sql(fast, slow) for fast, slow in pairwise(AVERAGES)]
    alignment = f"({' + '.join(comparisons)}) DIV {len(comparisons)}"
    return with_step_counts(prices, AVERAGES, [lookback]).selectExpr(
        *BAR_KEY,
        *trends,
        f"elt(int({alignment}) + 2, 'bearish', 'mixed', 'bullish') AS alignment",
    )


def get_latest_window(prices: DataFrame, average: str, window_size: int) -> DataFrame:
    """Return each symbol's last `window_size` rows with a non-null average; `recency` 1 is latest.

    Using `lead` reuses the sort order of the moving averages and avoids re-sorting the history.
    """
    desc_window = Window.partitionBy("stock_code").orderBy(F.desc("trade_date"))
    return (
        prices.filter(F.col(average).isNotNull())
        .withColumn("_beyond", F.lead("trade_date", window_size).over(date_window()))
        .filter(F.col("_beyond").isNull())
        .drop("_beyond")
        .withColumn("recency", F.row_number().over(desc_window))
    )


def compute_latest_trend(
    prices: DataFrame, settings: TrendSettings, *extra_aggs: Column
) -> DataFrame:
    """Compute the date range, step counts and `trend` of each symbol's latest window.

    `extra_aggs` are additional aggregates over the window's rows.
    """
    latest_rows = get_latest_window(prices, settings.column, settings.lookback)
    step = F.col(f"{settings.column}_step")
    step_counts = (
        with_steps(latest_rows, [settings.column])
        .groupBy("stock_code")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("selected_date"),
            F.count("*").cast("int").alias("total_days"),
            F.count_if(step > 0).cast("int").alias("up_days"),
            F.count_if(step < 0).cast("int").alias("down_days"),
            F.count_if(step == 0).cast("int").alias("no_change_days"),
            *extra_aggs,
        )
    )
    return step_counts.withColumn("trend", trend_label(settings.decision))


def trend_summary(prices: DataFrame, settings: TrendSettings) -> DataFrame:
    """Summarise each symbol's latest window, preferring the stored label to the computed one."""
    stored_trend = null_if_empty(F.max_by("trend", "trade_date")).alias("_stored")
    return (
        compute_latest_trend(prices, settings, stored_trend)
        .withColumns(
            {
                "moving_average": F.lit(settings.average),
                "lookback_period": F.lit(settings.lookback),
                "decision_days": F.lit(settings.decision),
                "trend": F.coalesce("_stored", "trend"),
            }
        )
        .select(*TREND_SUMMARY.names)
    )


def trend_transitions(prices: DataFrame) -> DataFrame:
    """Return the dates on which the stored label changed, ignoring rows without `ma20` or a label.

    `turn` is bullish or bearish for a move up or down to an adjacent label, and null for a direct
    reversal.
    """
    direction_change = f"{direction_sql('trend')} - {direction_sql('previous_trend')}"
    return (
        prices.filter("ma20 IS NOT NULL AND trend IS NOT NULL")
        .select(
            *BAR_KEY,
            F.lag("trend").over(date_window()).alias("previous_trend"),
            "trend",
        )
        .filter("trend <> previous_trend")
        .selectExpr(
            "*",
            f"CASE {direction_change} WHEN 1 THEN 'bullish' WHEN -1 THEN 'bearish' END AS turn",
        )
    )


def trend_spells(bars: DataFrame) -> DataFrame:
    """Return one row per consecutive run of a stored label, skipping over unlabelled rows."""
    date_with_close = F.when(F.col("close_price").isNotNull(), F.col("trade_date"))
    runs = (
        bars.filter(F.col("trend").isin(*TRENDS))
        .withColumn("_changed", F.col("trend") != F.lag("trend").over(date_window()))
        .withColumn(
            "_spell", F.count_if("_changed").over(cumulative_frame(date_window()))
        )
        .groupBy("stock_code", "_spell", "trend")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.min_by("close_price", date_with_close).alias("first_close"),
            F.max_by("close_price", date_with_close).alias("last_close"),
            F.min("close_price").alias("low_close"),
            F.max("close_price").alias("high_close"),
        )
    )
    run_window = Window.partitionBy("stock_code").orderBy("start_date")
    return runs.select(
        "stock_code",
        "start_date",
        "end_date",
        "trend",
        "day_count",
        "first_close",
        "last_close",
        "low_close",
        "high_close",
        F.lead("trend").over(run_window).alias("next_trend"),
    )
