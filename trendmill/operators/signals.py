"""Buy and sell signals for Granville's rules 1, 2, 5 and 6.

A row's side is 1 or -1 when its close is strictly above or below `ma20`, and 0 otherwise.
Each sell rule mirrors a buy rule, so both patterns are defined relative to the current row's side:

* Breakout (rules 1 and 5): most recent rows were on the opposite side, and the trend shifts toward
  the current side.
* False break (rules 2 and 6): the trend matches the current side, and the close has been back for
  two rows after briefly crossing to the opposite side.

Inputs require `close_price`, `ma20` and `trend`. The trend label may be stored or computed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.arguments import DEFAULT_TREND, REPORT_ROWS, TrendSettings
from trendmill.functions.columns import with_sql
from trendmill.functions.series import DATE_WINDOW_SQL, compare_sql, lag_non_null_sql
from trendmill.labels import (
    BREAKOUT_BUY,
    BREAKOUT_SELL,
    FALSE_BREAK_BUY,
    FALSE_BREAK_SELL,
)
from trendmill.operators.keyed import filter_by_symbol, top_n_per_key
from trendmill.operators.trend import direction_sql, label_sql, with_indicators
from trendmill.schemas import BAR_KEY, SIGNALS

# A breakout requires a close on the opposite side in at least 6 of the previous 8 rows.
BREAKOUT_ROWS = 8
BREAKOUT_MAJORITY_ROWS = 6

# Supported false break lengths, in rows.
TOLERANCES = range(1, 6)

SIDE = compare_sql("close_price", "ma20")

# Sentinel direction for rows without a valid trend label. A change from it is never a breakout.
_NO_DIRECTION = 9


@dataclass(frozen=True)
class Detector:
    """Configuration for one of the four signal detectors.

    A `paired` detector emits both buys and sells, and skips rows without a trend label. A buy-only
    detector keeps those rows in the series, so the two can produce different buy signals.
    `max_tolerance` is the largest tolerance accepted, or None for the breakout detectors.
    """

    job_name: str
    function_name: str
    paired: bool
    max_tolerance: int | None = None

    @property
    def takes_tolerance(self) -> bool:
        return self.max_tolerance is not None

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of this detector's result columns to their sources in `detect_signals` output."""
        if self.takes_tolerance:
            rule_columns = {"trend": "trend", "tolerance_days": "tolerance_days"}
        else:
            rule_columns = {
                "previous_trend": "previous_trend",
                "current_trend": "trend",
            }
        return {
            "stock_code": "stock_code",
            "signal_date" if self.paired else "buy_date": "signal_date",
            "close_price": "close_price",
            "ma20": "ma20",
            **rule_columns,
            **({"buy_or_sell": "buy_or_sell"} if self.paired else {}),
        }

    def check_tolerance(self, tolerance: int | None) -> None:
        if not self.takes_tolerance or tolerance is None:
            return
        if tolerance not in range(1, self.max_tolerance + 1):
            raise ValueError(
                f"the tolerance must be from 1 to {self.max_tolerance} days"
            )

    def result(self, signals: DataFrame) -> DataFrame:
        """Select this detector's rows and columns from `detect_signals`, newest first per symbol."""
        return (
            signals.filter(f"detector = '{self.job_name}'")
            .sortWithinPartitions("stock_code", F.desc("signal_date"))
            .selectExpr(
                *(f"{source} AS {name}" for name, source in self.columns.items())
            )
        )


RULE1 = Detector("rule1", "breakout_buys", paired=False)
RULE1_5 = Detector("rule1_5", "breakout_signals", paired=True)
RULE2 = Detector("rule2", "false_breakdown_buys", paired=False, max_tolerance=6)
RULE2_6 = Detector("rule2_6", "false_break_signals", paired=True, max_tolerance=5)
DETECTORS = (RULE1, RULE1_5, RULE2, RULE2_6)


def with_price_patterns(prices: DataFrame, included: str, series: str) -> DataFrame:
    """Add the lookback columns the rules need, using only `included` rows with non-null `ma20`.

    `_side` is null on all other rows. `_broke_through` flags whether most recent rows were on the
    opposite side. `_break_days` is the length of the false break that the row confirms, if any.
    `_previous` is the previous row's `_direction`, a non-null column that the caller supplies.
    """
    is_eligible = f"{included} AND ma20 IS NOT NULL"
    previous_direction = lag_non_null_sql(
        f"CASE WHEN {is_eligible} THEN _direction END", 1, series
    )
    # Each comparison is 1 if the lagged row is on the current side, and -1 if on the opposite side.
    side_comparisons = {
        f"_agrees{offset}": f"_side * {lag_non_null_sql('_side', offset, series)}"
        for offset in range(1, BREAKOUT_ROWS + 1)
    }

    def matches_break_sql(days: int) -> str:
        pattern = [1, *[-1] * days, 1]
        return " AND ".join(
            f"{name} = {value}" for name, value in zip(side_comparisons, pattern)
        )

    opposite_side_count = " + ".join(f"int({name} <=> -1)" for name in side_comparisons)
    length_cases = " ".join(
        f"WHEN {matches_break_sql(days)} THEN {days}" for days in TOLERANCES
    )
    patterns = {
        "_broke_through": f"{opposite_side_count} >= {BREAKOUT_MAJORITY_ROWS}",
        "_break_days": f"CASE {length_cases} END",
    }
    return (
        with_sql(
            prices, {"_side": f"CASE WHEN {is_eligible} THEN zeroifnull({SIDE}) END"}
        )
        .transform(with_sql, {**side_comparisons, "_previous": previous_direction})
        .transform(with_sql, patterns)
        .drop(*side_comparisons)
    )


def is_breakout_sql(previous_direction: str, direction: str) -> str:
    """Build the rule 1 or 5 predicate on price patterns: the trend moved one step toward `_side`."""
    return f"_broke_through AND {direction} - {previous_direction} = _side"


def is_false_break_sql(direction: str) -> str:
    """Build the rule 2 or 6 predicate on price patterns: the trend direction matches `_side`."""
    return f"_break_days IS NOT NULL AND {direction} = _side"


def with_signal_detections(
    prices: DataFrame,
    output_column: str,
    paired: bool = True,
    series: str = DATE_WINDOW_SQL,
) -> DataFrame:
    """Add a struct of the row's `breakout` and `false_break` labels and its `tolerance_days`.

    All rows are preserved, so downstream steps can still count every day of a symbol's history.
    """
    included = "trend IS NOT NULL" if paired else "true"
    direction = f"coalesce({direction_sql('trend')}, {_NO_DIRECTION})"
    detections = f"""struct(
        CASE WHEN {is_breakout_sql("_previous", "_direction")}
            THEN if(_side > 0, '{BREAKOUT_BUY}', '{BREAKOUT_SELL}') END AS breakout,
        CASE WHEN {is_false_break_sql("_direction")}
            THEN if(_side > 0, '{FALSE_BREAK_BUY}', '{FALSE_BREAK_SELL}') END AS false_break,
        _break_days AS tolerance_days)"""
    return (
        with_sql(prices, {"_direction": direction})
        .transform(with_price_patterns, included, series)
        .transform(with_sql, {output_column: detections})
        .drop("_side", "_broke_through", "_break_days", "_direction", "_previous")
    )


def with_primary_signal(prices: DataFrame) -> DataFrame:
    """Add `buy_or_sell`: the day's signal with the lower rule number, or null if it has none."""
    primary_signal = F.coalesce("_found.breakout", "_found.false_break")
    return (
        with_signal_detections(prices, "_found")
        .withColumn("buy_or_sell", primary_signal)
        .drop("_found")
    )


def detect_all_signals(prices: DataFrame, series: str = DATE_WINDOW_SQL) -> DataFrame:
    """Return one row per signal from any of the four rules, keeping the other input columns."""
    signals = """stack(2, _found.breakout, NULL, _found.false_break, _found.tolerance_days)
        AS (buy_or_sell, tolerance_days)"""
    return (
        with_signal_detections(prices, "_found", series=series)
        .filter("coalesce(_found.breakout, _found.false_break) IS NOT NULL")
        .selectExpr("* EXCEPT (_found)", signals)
        .filter("buy_or_sell IS NOT NULL")
        .withColumnRenamed("trade_date", "signal_date")
    )


def compute_signals_from_bars(
    bars: DataFrame, settings: TrendSettings = DEFAULT_TREND
) -> DataFrame:
    """Build the signal table from closing prices alone, recomputing averages and trend labels."""
    prices = with_indicators(bars.select(*BAR_KEY, "close_price"), settings, spans=[20])
    return detect_all_signals(prices).select(*SIGNALS.names)


def detect_signals(
    prices: DataFrame,
    detectors: tuple[Detector, ...] = DETECTORS,
    tolerance: int | None = None,
) -> DataFrame:
    """Run several detectors in one pass, tagging each signal with its `detector`.

    `tolerance` is the exact false break length to match; None matches all lengths. Breakouts
    include their `previous_trend`, and false breaks include their `tolerance_days`.
    """
    labels, stack_rows = [], []
    for detector in detectors:
        detector.check_tolerance(tolerance)
        detection_column = "_paired" if detector.paired else "_buy_only"
        if detection_column not in prices.columns:
            prices = with_signal_detections(prices, detection_column, detector.paired)
        label, days = _detection_sql(detector, detection_column, tolerance)
        labels.append(label)
        stack_rows.append(f"'{detector.job_name}', {label}, {days}")
    columns = "detector, buy_or_sell, tolerance_days"
    unpivot_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({columns})"
    # A breakout moves the trend one step toward the current side, so subtract it to get the previous trend.
    previous_trend = label_sql(f"{direction_sql('trend')} - {SIDE}")
    return (
        prices.filter(f"coalesce({', '.join(labels)}) IS NOT NULL")
        .selectExpr(
            "stock_code",
            "trade_date AS signal_date",
            "close_price",
            "ma20",
            "trend",
            unpivot_sql,
        )
        .filter("buy_or_sell IS NOT NULL")
        .selectExpr(
            "*", f"if(tolerance_days IS NULL, {previous_trend}, NULL) AS previous_trend"
        )
    )


def _detection_sql(
    detector: Detector, detection_column: str, tolerance: int | None
) -> tuple[str, str]:
    """Build the SQL that extracts a detector's label and break length from a detection struct."""
    predicate = "true" if detector.paired else "close_price > ma20"
    if not detector.takes_tolerance:
        return f"if({predicate}, {detection_column}.breakout, NULL)", "int(NULL)"
    if tolerance is not None:
        predicate += f" AND {detection_column}.tolerance_days = {tolerance}"
    return (
        f"if({predicate}, {detection_column}.false_break, NULL)",
        f"{detection_column}.tolerance_days",
    )


def run_detector(
    prices: DataFrame,
    detector: Detector,
    tolerance: int | None = None,
    code: str | None = None,
) -> DataFrame:
    """Return a detector's signals for one or all symbols, newest first per symbol."""
    return detector.result(
        detect_signals(filter_by_symbol(prices, code), (detector,), tolerance)
    )


def breakout_buys(prices: DataFrame, code: str | None = None) -> DataFrame:
    """Return rule 1 buys for one or all symbols."""
    return run_detector(prices, RULE1, code=code)


def breakout_signals(prices: DataFrame, code: str | None = None) -> DataFrame:
    """Return rule 1 buys and rule 5 sells for one or all symbols."""
    return run_detector(prices, RULE1_5, code=code)


def false_breakdown_buys(
    prices: DataFrame, tolerance: int | None = None, code: str | None = None
) -> DataFrame:
    """Return rule 2 buys after a dip of exactly `tolerance` rows. 6 is valid but never matches."""
    return run_detector(prices, RULE2, tolerance, code)


def false_break_signals(
    prices: DataFrame, tolerance: int | None = None, code: str | None = None
) -> DataFrame:
    """Return rule 2 buys and rule 6 sells after a break of exactly `tolerance` rows."""
    return run_detector(prices, RULE2_6, tolerance, code)


def recent_signals(
    signals: DataFrame, *group_columns: str, count: int = REPORT_ROWS
) -> DataFrame:
    """Return the latest signals per symbol and `group_columns`; `recency` 1 is the newest."""
    return top_n_per_key(
        signals,
        ["stock_code", *group_columns],
        [F.desc("signal_date")],
        count,
        "recency",
    )


def signal_evidence(prices: DataFrame) -> DataFrame:
    """Return the daily side flags, trailing counts and lagged prices that the rules depend on."""
    sides = {"below": -1, "above": 1}
    trailing_window = (
        f"{DATE_WINDOW_SQL} ROWS BETWEEN {BREAKOUT_ROWS} PRECEDING AND 1 PRECEDING"
    )
    flags = (f"int({SIDE} <=> {side}) AS {name}_flag" for name, side in sides.items())
    counts = (
        f"int(sum({name}_flag) OVER ({trailing_window})) AS prev{BREAKOUT_ROWS}_{name}"
        for name in sides
    )
    # Cover the longest false break, plus one row before it and one between it and the current row.
    lags = (
        f"lag({column}, {offset}) OVER ({DATE_WINDOW_SQL}) AS prev_{name}_{offset}"
        for offset in range(1, max(TOLERANCES) + 3)
        for name, column in [("close", "close_price"), ("ma20", "ma20")]
    )
    return (
        prices.filter("ma20 IS NOT NULL")
        .selectExpr(*BAR_KEY, "close_price", "ma20", *flags)
        .selectExpr("*", *counts, *lags)
    )
