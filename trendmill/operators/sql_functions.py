"""The trend procedure and the signal detectors as SQL table functions.

    SELECT * FROM calculate_trend('0050', 'MA20', 5, 3)
    SELECT * FROM false_break_signals(tolerance => 2)
    SELECT * FROM calls, LATERAL breakout_buys(calls.symbol)

Each function joins its arguments to a view built from the DataFrame operators. This defines the
rules only once and still pushes a literal symbol down to the scan. Any number of lateral calls
run as a single equi-join that analyses each symbol once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.arguments import AVERAGE_SPANS, REPORT_ROWS
from trendmill.functions.text import WHITE_SPACE
from trendmill.operators.signals import (
    DETECTORS,
    Detector,
    detect_signals,
    run_detector,
)
from trendmill.operators.trend import classify_direction_sql, label_sql, with_steps
from trendmill.schemas import AVERAGES
from trendmill.session import checkpoint_reliably

TREND_FUNCTION = "calculate_trend"

# Hash bucket count. A single-symbol call joins one bucket; an all-symbols call joins all of them.
_SYMBOL_GROUPS = 1 << 16

_TRIMMED_CODE_SQL = f"btrim(code, '{WHITE_SPACE}')"
_EMPTY_CODE_MESSAGE = "the stock code must not be empty"


def register_procedures(prices: DataFrame) -> None:
    """Register all five SQL table functions over `prices`, which must have the moving averages."""
    register_detectors(prices)
    register_trend(prices)


def register_detectors(prices: DataFrame, precompute: bool = False) -> None:
    """Register the four detectors as SQL table functions over `prices`, which must have `ma20`.

    A null or omitted code matches all symbols, and a null or omitted tolerance all break lengths.
    Set `precompute` to materialise all signals up front when running many separate queries.
    """
    precomputed = checkpoint_reliably(detect_signals(prices)) if precompute else None
    for detector in DETECTORS:
        view_name = f"all_{detector.function_name}"
        signals = (
            detector.result(precomputed)
            if precompute
            else run_detector(prices, detector)
        )
        signals.createOrReplaceTempView(view_name)
        _define_detector(prices.sparkSession, detector, view_name)


def register_trend(prices: DataFrame) -> None:
    """Register the read-only SQL function `calculate_trend(code, average, lookback, decision)`.

    It returns the symbol's latest ten rows with a non-null average. Each has its `recency`, the
    `up_days` and `down_days` of its trailing window, and the resulting `trend`.
    """
    _collect_recent_steps(prices).createOrReplaceTempView("all_recent_steps")
    average_name = f"upper(btrim(average, '{WHITE_SPACE}'))"
    up_days, down_days = (
        f"regexp_count(substr(steps, newest.place + 1, asked.length - 1), '{step}')"
        for step in "UD"
    )
    columns = [
        "newest.place + 1 AS recency",
        "stock_code",
        "moving_average",
        "newest.row.trade_date",
        "newest.row.ma_value",
        f"{up_days} AS up_days",
        f"{down_days} AS down_days",
        f"{label_sql(classify_direction_sql(up_days, down_days, 'asked.enough'))} AS trend",
    ]
    from_clause = f"""(SELECT {_TRIMMED_CODE_SQL}, {average_name}, lookback, decision) asked(symbol, name, length, enough)
        JOIN all_recent_steps ON stock_code = asked.symbol AND moving_average = asked.name
        LATERAL VIEW posexplode(newest_rows) newest AS place, row"""
    validations = {
        f"{_TRIMMED_CODE_SQL} <> ''": _EMPTY_CODE_MESSAGE,
        f"{average_name} IN {tuple(AVERAGE_SPANS)}": f"choose an average of {', '.join(AVERAGE_SPANS)}",
        "decision > 0 AND decision <= lookback": "days must satisfy 0 < decision <= lookback",
    }
    parameters = ["code STRING", "average STRING", "lookback INT", "decision INT"]
    _define(
        prices.sparkSession,
        TREND_FUNCTION,
        parameters,
        columns,
        from_clause,
        validations,
    )


def _collect_recent_steps(prices: DataFrame) -> DataFrame:
    """Collect `newest_rows` and `steps` (U, D or -), latest first, per symbol and average."""
    fields = ", ".join(f"{name}, {name}_step" for name in AVERAGES)
    days = F.expr(
        f"sort_array(collect_list(struct(trade_date, {fields})), false) AS days"
    )
    stack_args = ", ".join(
        f"""'{name.upper()}', transform(filter(days, day -> day.{name} IS NOT NULL), day -> struct(
            day.trade_date AS trade_date, day.{name} AS ma_value, day.{name}_step AS step))"""
        for name in AVERAGES
    )
    step_codes = "transform(own.step, step -> decode(step, 1, 'U', -1, 'D', '-'))"
    return (
        with_steps(prices, AVERAGES)
        .groupBy("stock_code")
        .agg(days)
        .selectExpr(
            "stock_code",
            f"stack({len(AVERAGES)}, {stack_args}) AS (moving_average, own)",
        )
        .selectExpr(
            "* EXCEPT (own)",
            f"slice(own, 1, {REPORT_ROWS}) AS newest_rows",
            f"array_join({step_codes}, '') AS steps",
        )
    )


def _define_detector(spark: SparkSession, detector: Detector, view_name: str) -> None:
    parameters = ["code STRING DEFAULT NULL"]
    validations = {f"NOT {_TRIMMED_CODE_SQL} <=> ''": _EMPTY_CODE_MESSAGE}
    symbol_bucket = f"array(pmod(hash({_TRIMMED_CODE_SQL}), {_SYMBOL_GROUPS}))"
    buckets = (
        f"explode(if(code IS NULL, sequence(0, {_SYMBOL_GROUPS - 1}), {symbol_bucket}))"
    )
    arguments = [f"{_TRIMMED_CODE_SQL} AS symbol", f"{buckets} AS symbol_group"]
    join_conditions = [
        f"pmod(hash(stock_code), {_SYMBOL_GROUPS}) = asked.symbol_group",
        "(asked.symbol IS NULL OR stock_code = asked.symbol)",
    ]
    if max_tolerance := detector.max_tolerance:
        parameters.append("tolerance INT DEFAULT NULL")
        arguments.append("tolerance AS days")
        join_conditions.append("(asked.days IS NULL OR tolerance_days = asked.days)")
        is_valid_tolerance = (
            f"tolerance IS NULL OR (tolerance >= 1 AND tolerance <= {max_tolerance})"
        )
        validations[is_valid_tolerance] = (
            f"the tolerance must be from 1 to {max_tolerance} days"
        )
    from_clause = f"(SELECT {', '.join(arguments)}) asked JOIN {view_name} ON {' AND '.join(join_conditions)}"
    _define(
        spark,
        detector.function_name,
        parameters,
        list(detector.columns),
        from_clause,
        validations,
    )


def _define(
    spark: SparkSession,
    name: str,
    parameters: Sequence[str],
    columns: Sequence[str],
    from_clause: str,
    validations: Mapping[str, str],
) -> None:
    """Create a SQL table function. `validations` maps argument preconditions to error messages."""
    checks = (
        f"WHEN ({rule}) IS NOT TRUE THEN raise_error('{validations[rule]}')"
        for rule in validations
    )
    # The second UNION branch has no rows. It validates the arguments even if the first is empty.
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}({", ".join(parameters)})
        RETURNS TABLE
        RETURN
            SELECT {", ".join(columns)} FROM {from_clause}
            UNION ALL
            SELECT {", ".join("NULL" for _ in columns)}
            WHERE CASE {" ".join(checks)} ELSE false END""")
