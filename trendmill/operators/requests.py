"""Batch processing of queued analysis requests whose arguments are raw user input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.arguments import AVERAGE_SPANS
from trendmill.functions.columns import with_columns_no_pushdown
from trendmill.functions.numbers import parse_small_integer
from trendmill.functions.series import before, compare_sql
from trendmill.functions.text import strip, strip_or_empty
from trendmill.operators.averages import (
    row_per_average,
    with_ma20,
    with_moving_averages,
)
from trendmill.operators.keyed import first_row_per_key
from trendmill.operators.signals import DETECTORS, detect_signals, recent_signals
from trendmill.operators.skew import salted_join
from trendmill.operators.trend import TREND_SUMMARY, trend_label
from trendmill.sizing import estimate_unpivot_task_count

TREND_JOB = "trend"
VALID = "ok"
REQUEST_ORDER = ("requested_at", "request_id")


def _lookup(mapping: dict[str, int], key: Column) -> Column:
    map_column = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_column, key)


def parse_and_validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, parse their arguments and add `verdict`: VALID or the first error."""
    job = F.col("job_name")
    max_tolerances = {
        detector.job_name: detector.max_tolerance
        for detector in DETECTORS
        if detector.takes_tolerance
    }
    typed = with_columns_no_pushdown(
        requests.distinct(),
        {
            "stock_code": strip_or_empty("stock_code"),
            "span": _lookup(AVERAGE_SPANS, F.upper(strip("ma_type"))),
            "lookback_days": parse_small_integer("lookback_days"),
            "decision_days": parse_small_integer("decision_days"),
            "tolerance_days": F.when(
                job.isin(*max_tolerances), parse_small_integer("tolerance_days")
            ),
        },
    )
    is_trend = job == TREND_JOB
    lookback = F.col("lookback_days")
    decision = F.col("decision_days")
    is_known_job = job.isin(TREND_JOB, *(detector.job_name for detector in DETECTORS))
    is_valid_tolerance = F.zeroifnull("tolerance_days").between(
        1, _lookup(max_tolerances, job)
    )
    verdict = (
        F.when(job.isNull() | ~is_known_job, "unknown_job")
        .when(is_trend & (lookback.isNull() | decision.isNull()), "not_integer")
        .when(F.col("stock_code") == "", "empty_code")
        .when(is_trend & F.col("span").isNull(), "bad_average")
        .when(is_trend & ~decision.between(1, lookback), "bad_days")
        .when(job.isin(*max_tolerances) & ~is_valid_tolerance, "bad_tolerance")
        .otherwise(VALID)
    )
    return typed.drop("ma_type").withColumn("verdict", verdict)


def get_latest_trend_settings(validated: DataFrame) -> DataFrame:
    """Return `span`, `lookback` and `decision` from each symbol's latest valid trend request."""
    trend_requests = validated.filter(
        (F.col("verdict") == VALID) & (F.col("job_name") == TREND_JOB)
    )
    return first_row_per_key(
        trend_requests, ["stock_code"], [F.desc(name) for name in REQUEST_ORDER]
    ).selectExpr(
        "stock_code", "span", "lookback_days AS lookback", "decision_days AS decision"
    )


def build_signal_responses(validated: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest signals for each valid detector request.

    Each symbol is analysed once for all detectors and tolerances, regardless of its request count.
    """
    signal_requests = validated.filter(
        (F.col("verdict") == VALID) & (F.col("job_name") != TREND_JOB)
    ).select(
        "request_id",
        "stock_code",
        F.col("job_name").alias("detector"),
        F.zeroifnull("tolerance_days").alias("tolerance_days"),
    )
    prices = with_ma20(
        bars.join(signal_requests.select("stock_code").distinct(), "stock_code")
    )
    signals = detect_signals(prices).withColumn(
        "tolerance_days", F.zeroifnull("tolerance_days")
    )
    latest_signals = recent_signals(signals, "detector", "tolerance_days")
    join_keys = ["stock_code", "detector", "tolerance_days"]
    return salted_join(
        signal_requests, latest_signals, join_keys, spread_by="request_id"
    ).select(
        "request_id",
        "recency",
        "stock_code",
        "signal_date",
        "close_price",
        "ma20",
        "trend",
        "buy_or_sell",
    )


def build_trend_responses(validated: DataFrame, bars: DataFrame) -> DataFrame:
    """Return a trend summary for each valid trend request whose symbol has the requested average.

    Requests are joined to windows on length. A lookback longer than the available history has no
    exact match and falls back to the full-history window, which is also keyed by length 0.
    """
    trend_requests = validated.filter(
        (F.col("verdict") == VALID) & (F.col("job_name") == TREND_JOB)
    ).select(
        "request_id",
        "stock_code",
        "span",
        F.col("lookback_days").alias("lookback_period"),
        "decision_days",
    )
    keyed_requests = trend_requests.withColumn(
        "length", F.explode(F.array("lookback_period", F.lit(0)))
    )
    length_keys = F.array_compact(F.array("total_days", F.when(F.col("is_whole"), 0)))
    windows = _build_latest_windows(bars, trend_requests).withColumn(
        "length", F.explode(length_keys)
    )
    return (
        salted_join(
            keyed_requests,
            windows,
            ["stock_code", "span", "length"],
            spread_by="request_id",
        )
        .filter("length > 0 OR lookback_period > total_days")
        .withColumns(
            {
                "moving_average": F.concat(F.lit("MA"), "span"),
                "trend": trend_label("decision_days"),
            }
        )
        .select("request_id", *TREND_SUMMARY.names)
    )


def _build_latest_windows(bars: DataFrame, trend_requests: DataFrame) -> DataFrame:
    """Build the latest window of each length up to the max lookback per requested symbol and span."""
    num_partitions = estimate_unpivot_task_count(bars)
    max_lookbacks = (
        trend_requests.groupBy("stock_code", "span")
        .agg(F.max("lookback_period").alias("longest"))
        .repartition(num_partitions, "stock_code")
        .groupBy("stock_code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("span", "longest"))).alias(
                "longest"
            )
        )
    )
    prices = with_moving_averages(
        bars.repartition(num_partitions, "stock_code").join(max_lookbacks, "stock_code")
    )
    ma_values = (
        row_per_average(prices, "longest")
        .withColumn("longest", F.try_element_at("longest", "span"))
        .filter("longest IS NOT NULL")
    )

    newest_first = Window.partitionBy("stock_code", "span").orderBy(
        F.desc("trade_date")
    )
    window_starts = (
        ma_values.withColumns(
            {
                "total_days": F.row_number().over(newest_first),
                "older": F.lead("ma_value").over(newest_first),
            }
        )
        .filter("total_days <= longest")
        .withColumn("step", F.expr(compare_sql("ma_value", "older")))
    )

    def count_later_steps(direction: int) -> Column:
        return (
            F.count_if(F.col("step") == direction)
            .over(before(newest_first))
            .cast("int")
        )

    return window_starts.select(
        "stock_code",
        "span",
        F.first("trade_date").over(newest_first).alias("selected_date"),
        F.col("trade_date").alias("start_date"),
        "total_days",
        count_later_steps(1).alias("up_days"),
        count_later_steps(-1).alias("down_days"),
        count_later_steps(0).alias("no_change_days"),
        F.col("older").isNull().alias("is_whole"),
    )
