"""Render signals and trends as JSON and human-readable report lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from trendmill.arguments import REPORT_ROWS, parse_average_span
from trendmill.functions.text import null_if_empty
from trendmill.operators.outcomes import is_buy
from trendmill.operators.signals import (
    DETECTORS,
    RULE1,
    RULE1_5,
    RULE2,
    RULE2_6,
    Detector,
)
from trendmill.operators.trend import get_latest_window

# Maps column names to exported JSON field names.
JSON_FIELDS = {
    "stock_code": "StockCode",
    "buy_date": "BuyDate",
    "signal_date": "SignalDate",
    "close_price": "Close",
    "ma20": "MA20",
    "previous_trend": "PreviousTrend",
    "current_trend": "CurrentTrend",
    "trend": "Trend",
    "tolerance_days": "ToleranceDays",
    "buy_or_sell": "buy_or_sell",
    "moving_average": "MovingAverage",
    "selected_date": "SelectedDate",
    "lookback_period": "LookbackPeriod",
    "decision_days": "DecisionDays",
    "start_date": "StartDate",
    "total_days": "TotalDays",
    "up_days": "UpDays",
    "down_days": "DownDays",
    "no_change_days": "NoChangeDays",
}

# Report line formats. A signal line is a shared prefix followed by a detector-specific suffix.
TREND_LINE_FORMAT = "日期: %s, 股票: %s, %s: %s, 趨勢: %s"
SIGNAL_LINE_PREFIX = "日期: %s, 股票: %s, 收盤: %s %s MA20: %s | "
SIGNAL_LINE_SUFFIXES = {
    RULE1: ("趨勢: %s → %s", "previous_trend", "trend"),
    RULE1_5: ("趨勢: %s → %s | 訊號: %s", "previous_trend", "trend", "buy_or_sell"),
    RULE2: ("趨勢: %s | 容忍跌破天數: %s", "trend", "tolerance_days"),
    RULE2_6: (
        "趨勢: %s | 容忍天數: %s | 訊號: %s",
        "trend",
        "tolerance_days",
        "buy_or_sell",
    ),
}


def format_for_display(df: DataFrame) -> DataFrame:
    """Cast date columns to yyyy-MM-dd strings and decimal columns to doubles."""
    display_types = {DateType: "string", DecimalType: "double"}
    return df.withColumns(
        {
            field.name: F.col(field.name).cast(display_types[type(field.dataType)])
            for field in df.schema
            if type(field.dataType) in display_types
        }
    )


def _json_object(columns: dict[str, str]) -> Column:
    fields = (
        F.col(source).alias(JSON_FIELDS.get(name, name))
        for name, source in columns.items()
    )
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _render_by_detector(render: Callable[[Detector], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("detector") == detector.job_name, render(detector))
            for detector in DETECTORS
        )
    )


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as single-line JSON in `json_text`, keeping nulls and non-ASCII text."""
    json_text = _json_object({name: name for name in df.columns})
    return format_for_display(df).select(json_text.alias("json_text"))


def with_signal_json(signals: DataFrame) -> DataFrame:
    """Add `json_text` to `detect_signals` output, using the fields of each row's detector."""
    json_text = _render_by_detector(lambda detector: _json_object(detector.columns))
    return format_for_display(signals).withColumn("json_text", json_text)


def with_signal_line(signals: DataFrame) -> DataFrame:
    """Add `report_line` to `detect_signals` output, using the format of each row's detector."""
    prefix = F.format_string(
        SIGNAL_LINE_PREFIX,
        F.col("signal_date").cast("string"),
        "stock_code",
        _format_price("close_price"),
        F.when(is_buy(), ">").otherwise("<"),
        _format_price("ma20"),
    )
    suffix = _render_by_detector(
        lambda detector: F.format_string(*SIGNAL_LINE_SUFFIXES[detector])
    )
    return signals.withColumn("report_line", F.concat(prefix, suffix))


def _format_price(column: str) -> Column:
    return F.regexp_replace(F.col(column).cast("string"), "0$", "")


def trend_lines(prices: DataFrame, average: str, count: int = REPORT_ROWS) -> DataFrame:
    """Format each symbol's latest moving average values and trend labels as `report_line`."""
    span = parse_average_span(average)
    ma_value = F.col(f"ma{span}")
    line = F.format_string(
        TREND_LINE_FORMAT,
        F.col("trade_date").cast("string"),
        "stock_code",
        F.lit(f"MA{span}"),
        ma_value.cast("string"),
        F.coalesce(null_if_empty("trend"), F.lit("NULL")),
    )
    return get_latest_window(prices, f"ma{span}", count).select(
        "stock_code",
        "recency",
        "trade_date",
        ma_value.alias("ma_value"),
        line.alias("report_line"),
    )
