"""Parameter tuning for the trend settings and the false-break tolerance.

All candidates are evaluated in a single pass over the prices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions.columns import make_struct, explode_structs, with_sql
from trendmill.functions.series import (
    before,
    date_window,
    lag_non_null_sql,
    series_window_sql,
    unbounded_frame,
)
from trendmill.labels import TRENDS
from trendmill.operators.averages import row_per_average
from trendmill.operators.keyed import first_row_per_key
from trendmill.operators.outcomes import compute_daily_forward_returns
from trendmill.operators.signals import (
    SIDE,
    TOLERANCES,
    is_breakout_sql,
    is_false_break_sql,
    with_signal_detections,
    with_price_patterns,
)
from trendmill.operators.trend import (
    direction_from_counts_sql,
    classify_direction_sql,
    direction_sql,
    with_step_counts,
    with_steps,
)
from trendmill.schemas import AVERAGES, SPANS
from trendmill.sizing import estimate_unpivot_task_count

# (lookback, decision days) pairs, from fastest to slowest.
SWEEP_SETTINGS = ((3, 2), (5, 2), (5, 3), (10, 6), (20, 14))

_PER_AVERAGE_WINDOW = series_window_sql("span")
_SETTING_COLUMNS = ("span", "lookback_period", "decision_days")

# Bit offset of the down steps in the step bitmask.
_FALL_BITS = 31


def sweep_trend_settings(
    prices: DataFrame, settings: Sequence[tuple[int, int]] = SWEEP_SETTINGS
) -> DataFrame:
    """Count the market-wide trend labels and signals for each average and setting.

    Rows are pre-aggregated into a few distinct patterns, so the rules run once per pattern.
    """
    lookbacks = sorted({lookback for lookback, _ in settings})
    directions = ", ".join(
        direction_from_counts_sql("ma_value", *setting) for setting in settings
    )
    pattern_counts = (
        row_per_average(prices, "close_price", "ma20")
        .transform(with_step_counts, ["ma_value"], lookbacks, _PER_AVERAGE_WINDOW)
        .transform(with_sql, {"_direction": f"array({directions})"})
        .transform(with_price_patterns, "true", _PER_AVERAGE_WINDOW)
        .groupBy(
            "span", "_direction", "_previous", "_side", "_broke_through", "_break_days"
        )
        .count()
        .select("*", F.posexplode("_direction").alias("position", "direction"))
    )
    is_breakout = is_breakout_sql("_previous[position]", "direction")
    is_false_break = is_false_break_sql("direction")
    conditions = {
        "up_rows": "direction > 0",
        "down_rows": "direction < 0",
        "flat_rows": "direction = 0",
        "rule1_buys": f"{is_breakout} AND _side > 0",
        "rule5_sells": f"{is_breakout} AND _side < 0",
        "rule2_buys": f"{is_false_break} AND _side > 0",
        "rule6_sells": f"{is_false_break} AND _side < 0",
    }
    counts = pattern_counts.groupBy("span", "position").agg(
        *(
            F.expr(f"sum(if({condition}, count, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
    setting_structs = (
        make_struct(
            position=position, lookback_period=lookback, decision_days=threshold
        )
        for position, (lookback, threshold) in enumerate(settings)
    )
    return (
        prices.sparkSession.tvf.inline(F.array(*setting_structs))
        .withColumn("span", F.explode(F.lit(list(SPANS))))
        .join(counts, ["span", "position"], "left")
        .fillna(0)
        .selectExpr(
            "'MA' || span AS moving_average", *_SETTING_COLUMNS[1:], *conditions
        )
    )


def fit_trend_settings(prices: DataFrame, max_lookback: int = 10) -> DataFrame:
    """Find the settings that best match each symbol's stored labels; ties go to the simplest.

    A row's recent steps for each average are packed into a bitmask with one up bit and one down bit
    per step, the latest in the lowest bit. Rows with the same mask and label are scored together.
    These aggregates are many times larger than the prices, so task count scales with input size.
    """
    if not 2 <= max_lookback <= _FALL_BITS:
        raise ValueError(f"the longest lookback must be from 2 to {_FALL_BITS} days")
    bit_cases = f"WHEN 1 THEN 1L WHEN -1 THEN {1 << _FALL_BITS}L WHEN 0 THEN 0L"
    step_bits = {
        f"{name}_step": f"CASE {name}_step {bit_cases} END" for name in AVERAGES
    }

    def pack_steps_sql(average: str) -> str:
        steps = (
            f"shiftleft(zeroifnull({lag_non_null_sql(f'{average}_step', offset)}), {offset})"
            for offset in range(max_lookback - 1)
        )
        return f"CASE WHEN {average} IS NOT NULL THEN {' | '.join(steps)} END"

    lookback_mask = "(shiftleft(1L, lookback_period - 1) - 1)"
    count_exprs = {
        "has_average": "steps >= 0",
        "ups": f"bit_count(steps & {lookback_mask})",
        "downs": f"bit_count(shiftright(steps, {_FALL_BITS}) & {lookback_mask})",
    }
    matches_stored = f"has_average AND {classify_direction_sql('ups', 'downs', 'decision_days')} = stored"
    partitioned = prices.repartition(estimate_unpivot_task_count(prices), "stock_code")
    labelled = with_sql(partitioned, {"stored": direction_sql("trend")})
    labelled = labelled.withColumn(
        "labelled_rows", F.count("stored").over(unbounded_frame(date_window()))
    )
    symbol_cols = "stock_code", "labelled_rows"
    scores = (
        with_sql(with_steps(labelled, AVERAGES), step_bits)
        .transform(with_sql, {name: pack_steps_sql(name) for name in AVERAGES})
        .filter("stored IS NOT NULL")
        # The -1 sentinel never matches, but keeps symbols without any average in the result.
        .fillna({AVERAGES[0]: -1})
        .transform(row_per_average, "stored", "labelled_rows")
        .groupBy(*symbol_cols, "span", "stored", F.col("ma_value").alias("steps"))
        .count()
        .selectExpr("*", f"explode(sequence(2, {max_lookback})) AS lookback_period")
        .transform(with_sql, count_exprs)
        .groupBy(*symbol_cols, "span", "stored", "lookback_period", *count_exprs)
        .agg(F.sum("count").alias("count"))
        .selectExpr("*", "explode(sequence(1, lookback_period - 1)) AS decision_days")
        .groupBy(*symbol_cols, *_SETTING_COLUMNS)
        .agg(F.expr(f"sum(if({matches_stored}, count, 0))").alias("matched_rows"))
    )
    best_settings = first_row_per_key(
        scores, ["stock_code"], [F.desc("matched_rows"), *_SETTING_COLUMNS]
    )
    setting_exprs = "'MA' || span AS moving_average", *_SETTING_COLUMNS[1:]
    return best_settings.selectExpr(
        "stock_code", *setting_exprs, "labelled_rows", "matched_rows"
    )


def break_length_profile(prices: DataFrame) -> DataFrame:
    """Profile how long the close stays across `ma20` after a crossover, by side and prior trend."""
    window, side = date_window(), F.col("_side")
    run_starts = (
        prices.filter("ma20 IS NOT NULL")
        .withColumn("_side", F.expr(SIDE))
        .withColumns(
            {
                "_came_from": F.lag("_side").over(window),
                "_goes_to": F.lead("_side").over(window),
                "_trend": F.lag("trend").over(window),
                "_start": F.row_number().over(window),
                "_rows": F.count("*").over(unbounded_frame(window)).cast("int"),
            }
        )
        .filter(~side.eqNullSafe(F.col("_came_from")))
    )
    next_start = F.coalesce(F.lead("_start").over(window), F.col("_rows") + 1)
    is_reversed = (F.lead("_side").over(window) == -side) & (
        F.lead("_goes_to").over(window) == -side
    )
    prior_trend = F.when(F.col("_trend").isin(*TRENDS), F.col("_trend")).otherwise(
        "unknown"
    )
    return (
        run_starts.withColumns(
            {"run_length": next_start - F.col("_start"), "_reversed": is_reversed}
        )
        .filter(side * F.col("_came_from") == -1)
        .groupBy(
            F.when(side > 0, "above").otherwise("below").alias("side"),
            prior_trend.alias("prior_trend"),
            "run_length",
        )
        .agg(
            F.count("*").alias("break_count"),
            F.count_if("_reversed").alias("reversed_count"),
            F.count_distinct("stock_code").alias("symbol_count"),
        )
    )


def tune_tolerance(prices: DataFrame, horizon: int = 20) -> DataFrame:
    """Select a tolerance per symbol and year by walk-forward validation, with its test results.

    A signal enters the training data only in the year after its outcome is known. Hit rates are
    Laplace-smoothed toward 0.5, so that a single lucky signal can't determine the result.
    """
    year = F.year("trade_date")
    zero_counts = dict(given=0, given_hit=0, known=0, known_hit=0)
    hit = (F.sign("forward_return") == F.expr(SIDE)).cast("int")
    is_scored = F.col("_found.false_break").isNotNull() & hit.isNotNull()

    def build_entry(
        condition: Column, test_year: Column, tolerance: Column | int, **counts
    ) -> Column:
        return F.when(
            condition,
            make_struct(
                test_year=test_year, tolerance_days=tolerance, **zero_counts | counts
            ),
        )

    signal_tolerance = F.col("_found.tolerance_days")
    entries = [
        *(
            build_entry(F.col("_opens_year"), year, tolerance)
            for tolerance in TOLERANCES
        ),
        build_entry(is_scored, year, signal_tolerance, given=1, given_hit=hit),
        build_entry(
            is_scored, F.year("exit_date"), signal_tolerance, known=1, known_hit=hit
        ),
    ]
    flagged = prices.withColumn(
        "_opens_year", ~year.eqNullSafe(F.lag(year).over(date_window()))
    )
    train_window = before(
        Window.partitionBy("stock_code", "tolerance_days").orderBy("test_year")
    )
    yearly_counts = (
        compute_daily_forward_returns(
            with_signal_detections(flagged, "_found"), [horizon]
        )
        .filter(is_scored | F.col("_opens_year"))
        .select("stock_code", explode_structs(entries))
        .groupBy("stock_code", "test_year", "tolerance_days")
        .agg(
            F.sum(F.sum("known")).over(train_window).alias("train_signals"),
            F.sum(F.sum("known_hit")).over(train_window).alias("train_hits"),
            F.sum("given").alias("test_signals"),
            F.sum("given_hit").alias("test_hits"),
        )
        .fillna(0)
    )
    score = (F.col("train_hits") + 1) / (F.col("train_signals") + 2)
    return first_row_per_key(
        yearly_counts, ["stock_code", "test_year"], [score.desc(), "tolerance_days"]
    )
