"""Batch evaluation of queued calls, with the same results as sequential execution.

A trend call overwrites all of its symbol's labels, so a call depends only on the latest one before
it, and all calls can be evaluated at once without relabelling history. Each symbol and average gets
running counts of rises and falls, which give the label for any settings by subtraction, and a list
of candidate rows matching a price pattern. Each distinct query checks only those rows' labels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.columns import with_sql
from trendmill.functions.series import series_window_sql
from trendmill.labels import (
    BREAKOUT_BUY,
    BREAKOUT_SELL,
    FALSE_BREAK_BUY,
    FALSE_BREAK_SELL,
)
from trendmill.operators.averages import average_sql, with_moving_averages
from trendmill.operators.requests import REQUEST_ORDER, TREND_JOB, VALID
from trendmill.operators.signals import (
    DETECTORS,
    is_breakout_sql,
    is_false_break_sql,
    with_price_patterns,
)
from trendmill.operators.skew import salted_join, forward_fill
from trendmill.operators.trend import (
    classify_direction_sql,
    direction_sql,
    label_sql,
    with_steps,
)
from trendmill.schemas import BAR_KEY
from trendmill.session import written
from trendmill.sizing import estimate_unpivot_task_count

# The columns that determine a result. Zeros mean no tolerance, or the originally stored labels.
_QUERY_KEY = [
    "stock_code",
    "span",
    "lookback_days",
    "decision_days",
    "job_name",
    "tolerance_days",
]
_SETTING_COLUMNS = _QUERY_KEY[1:4]


def replay_call_results(validated_calls: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each valid call's result count, latest result and the trend call it depends on."""
    trend_call = F.when(
        F.col("job_name") == TREND_JOB, F.struct("request_id", *_SETTING_COLUMNS)
    )
    valid = validated_calls.filter(F.col("verdict") == VALID).withColumn(
        "labelling", trend_call
    )
    calls = written(
        forward_fill(valid, "labelling", REQUEST_ORDER, ["stock_code"]).selectExpr(
            "request_id",
            "job_name",
            "stock_code",
            "labelling.request_id AS labels_from",
            "zeroifnull(tolerance_days) AS tolerance_days",
            *(f"zeroifnull(labelling.{name}) AS {name}" for name in _SETTING_COLUMNS),
        )
    )
    queries = calls.groupBy(*_QUERY_KEY).agg(F.min("request_id").alias("request_id"))
    query_inputs = salted_join(
        queries,
        _collect_replay_inputs(bars, calls),
        ["stock_code", "span"],
        "request_id",
    )
    return salted_join(
        calls, _compute_query_results(query_inputs), _QUERY_KEY, "request_id", "left"
    ).select(
        "request_id",
        "job_name",
        "stock_code",
        "labels_from",
        F.zeroifnull("result_count").alias("result_count"),
        "newest.*",
    )


def _collect_replay_inputs(bars: DataFrame, calls: DataFrame) -> DataFrame:
    """Collect the `labelled` rows and both detector types' candidates per symbol and span."""
    spans = calls.groupBy("stock_code").agg(F.collect_set("span").alias("spans"))
    closes = bars.select(*BAR_KEY, "close_price", "trend")
    repartitioned = closes.repartition(estimate_unpivot_task_count(bars), "stock_code")
    window_sql = series_window_sql("span")
    running_window = f"OVER ({window_sql} ROWS UNBOUNDED PRECEDING)"
    # The rules compare two rows' directions. Use each row's index in `labelled` as a placeholder.
    counts = {
        "_direction": f"if(has_label, int(count_if(has_label) {running_window}), 0)",
        "rises": f"int(count_if(ma_value_step > 0) {running_window})",
        "falls": f"int(count_if(ma_value_step < 0) {running_window})",
    }
    df = (
        with_moving_averages(repartitioned.join(spans, "stock_code"))
        .withColumn("span", F.explode("spans"))
        .transform(with_sql, {"ma_value": average_sql("span")})
        .transform(
            with_sql,
            {"has_label": "if(span = 0, trend IS NOT NULL, ma_value IS NOT NULL)"},
        )
        .transform(with_steps, ["ma_value"], window_sql)
        .transform(with_sql, counts)
    )
    detector_filters = {
        "paired": ("has_label", "_side <> 0"),
        "buy_only": ("true", "_side > 0"),
    }
    for kind, (row_filter, side_filter) in detector_filters.items():
        candidate = f"""if(has_label AND {side_filter} AND (_broke_through OR _break_days > 0),
            struct(trade_date, _side, _broke_through, _break_days, _direction, _previous), NULL)"""
        df = with_sql(
            with_price_patterns(df, row_filter, window_sql), {kind: candidate}
        )
    label = f"struct(trade_date, rises, falls, {direction_sql('trend')} AS stored)"
    return df.groupBy("stock_code", "span").agg(
        F.expr(f"sort_array(collect_list(if(has_label, {label}, NULL))) AS labelled"),
        *(F.collect_list(kind).alias(kind) for kind in detector_filters),
    )


def _direction_at_sql(index: str) -> str:
    """Build SQL for the direction at a 1-based `index` of `labelled`, using the query settings."""
    row = f"get(labelled, {index} - 1)"
    oldest = f"get(labelled, {index} - lookback_days)"
    rises, falls = (
        f"{row}.{name} - zeroifnull({oldest}.{name})" for name in ("rises", "falls")
    )
    return f"if(span = 0, {row}.stored, {classify_direction_sql(rises, falls, 'decision_days')})"


def _compute_query_results(query_inputs: DataFrame) -> DataFrame:
    """Compute each query's `result_count` and `newest` result from its replay inputs."""
    paired_jobs = ", ".join(
        f"'{detector.job_name}'" for detector in DETECTORS if detector.paired
    )
    candidates = f"""CASE WHEN job_name IN ({paired_jobs}) THEN paired
        WHEN job_name <> '{TREND_JOB}' THEN buy_only END"""
    previous = _direction_at_sql("_previous")
    current = _direction_at_sql("_direction")
    result = {
        "result_count": f"if(job_name = '{TREND_JOB}', size(labelled), 1)",
        "newest_date": "coalesce(trade_date, try_element_at(labelled, -1).trade_date)",
        "newest_label": f"""CASE
            WHEN job_name = '{TREND_JOB}' THEN {label_sql(_direction_at_sql("size(labelled)"))}
            WHEN tolerance_days = 0 AND {is_breakout_sql(previous, current)}
                THEN if(_side > 0, '{BREAKOUT_BUY}', '{BREAKOUT_SELL}')
            WHEN tolerance_days = _break_days AND {is_false_break_sql(current)}
                THEN if(_side > 0, '{FALSE_BREAK_BUY}', '{FALSE_BREAK_SELL}') END""",
    }
    latest_result = F.max(F.struct("newest_date", "newest_label")).alias("newest")
    return (
        with_sql(query_inputs.selectExpr("*", f"inline_outer({candidates})"), result)
        .filter("newest_label IS NOT NULL")
        .groupBy(*_QUERY_KEY)
        .agg(F.sum("result_count").alias("result_count"), latest_result)
    )
