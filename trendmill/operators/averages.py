"""Simple moving averages of the close, and indicators derived directly from them."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.columns import with_sql
from trendmill.functions.numbers import from_cents
from trendmill.functions.series import (
    DATE_WINDOW_SQL,
    compare_sql,
    lag_non_null_sql,
    series_window_sql,
)
from trendmill.schemas import BAR_KEY, SPANS

WEEKLY_SPANS = (5, 10, 20)


def with_moving_averages(
    bars: DataFrame, spans: Sequence[int] = SPANS, window_sql: str = DATE_WINDOW_SQL
) -> DataFrame:
    """Add `ma<span>`: the mean of the last `span` closes, or null unless all of them are present.

    Each sum is the difference of two running totals, so the cost is independent of the span.
    Totals are integer cents, small enough for a double to represent every half cent of the quotient
    exactly. `rint` therefore rounds half-even just as decimal arithmetic would.
    """
    totals = _running_totals_sql(window_sql)

    def moving_average(span: int) -> Column:
        sum_cents, close_count = (
            _rolling_sum_sql(span, name, window_sql) for name in totals
        )
        return from_cents(
            f"CASE WHEN {close_count} = {span} THEN rint({sum_cents} / {span}) END"
        )

    averages = {f"ma{span}": moving_average(span) for span in spans}
    return with_sql(bars, totals).withColumns(averages).drop(*totals)


def with_continued_averages(bars: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compute all six averages incrementally for new bars, and add the other columns of `earlier`.

    `earlier` has one row per symbol with the preceding `closes`, in cents and newest first. Windows
    that start before the new bars are filled from that array, so no historical rows are needed.
    """
    totals = _running_totals_sql(DATE_WINDOW_SQL)
    sums = {}
    for span in SPANS:
        sum_cents, close_count = (
            _rolling_sum_sql(span, name, DATE_WINDOW_SQL) for name in totals
        )
        sums[f"ma{span}"] = (
            f"CASE WHEN {close_count} = least({span}, _rows) THEN {sum_cents} END"
        )

    def moving_average(span: int) -> Column:
        missing_rows = f"greatest({span} - _rows, 0)"
        filled_sum = f"aggregate(slice(closes, 1, {missing_rows}), ma{span}, (total, one) -> total + one)"
        sum_cents = f"if(_rows >= {span}, ma{span}, {filled_sum})"
        return from_cents(
            f"CASE WHEN size(closes) >= {missing_rows} THEN rint({sum_cents} / {span}) END"
        )

    return (
        with_sql(bars, totals | {"_rows": f"row_number() OVER ({DATE_WINDOW_SQL})"})
        .transform(with_sql, sums)
        .join(earlier, "stock_code")
        .withColumns({f"ma{span}": moving_average(span) for span in SPANS})
        .drop(*totals, "_rows", "closes")
    )


def _running_totals_sql(window_sql: str) -> dict[str, str]:
    running_window = f"{window_sql} ROWS UNBOUNDED PRECEDING"
    return {
        "_cents": f"sum(zeroifnull(bigint(close_price * 100))) OVER ({running_window})",
        "_closes": f"count(close_price) OVER ({running_window})",
    }


def _rolling_sum_sql(span: int, total_col: str, window_sql: str) -> str:
    return f"({total_col} - lag({total_col}, {span}, 0) OVER ({window_sql}))"


def average_sql(span_expr: str) -> str:
    """Build SQL that selects the moving average column whose span equals `span_expr`."""
    return f"CASE {span_expr} {' '.join(f'WHEN {span} THEN ma{span}' for span in SPANS)} END"


def with_ma20(bars: DataFrame) -> DataFrame:
    """Add the 20-day moving average, the reference for all signals."""
    return with_moving_averages(bars, [20])


def row_per_average(prices: DataFrame, *columns: str) -> DataFrame:
    """Unpivot the six moving average columns into `span` and `ma_value` rows, dropping nulls."""
    averages = ", ".join(
        f"struct({span} AS span, ma{span} AS ma_value)" for span in SPANS
    )
    return prices.selectExpr(*BAR_KEY, *columns, f"inline(array({averages}))").filter(
        "ma_value IS NOT NULL"
    )


def find_crossovers(prices: DataFrame) -> DataFrame:
    """Find the days on which a moving average crosses the next longer one.

    Days on which the two are equal or either is null are skipped, so touching without changing
    sides does not count as a crossover.
    """
    pairs = {f"_order{fast}": (fast, slow) for fast, slow in pairwise(SPANS)}
    signs = {
        name: f"nullifzero({compare_sql(f'ma{fast}', f'ma{slow}')})"
        for name, (fast, slow) in pairs.items()
    }
    sign_changes = {
        name: f"CASE WHEN {name} <> {lag_non_null_sql(name)} THEN {name} END"
        for name in pairs
    }
    crossovers = ", ".join(
        f"{fast}, {slow}, ma{fast}, ma{slow}, decode({name}, 1, 'golden', -1, 'death')"
        for name, (fast, slow) in pairs.items()
    )
    columns = "fast_days, slow_days, fast_ma, slow_ma, cross_kind"
    return (
        with_sql(with_sql(prices, signs), sign_changes)
        .filter(F.coalesce(*pairs).isNotNull())
        .selectExpr(*BAR_KEY, f"stack({len(pairs)}, {crossovers}) AS ({columns})")
        .filter("cross_kind IS NOT NULL")
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Resample to one bar per symbol and Monday-to-Sunday week, with weekly moving averages."""

    def date_if_not_null(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("trade_date"))

    weeks = bars.groupBy(
        "stock_code", F.trunc("trade_date", "week").alias("week_start")
    ).agg(
        F.count("*").cast("int").alias("day_count"),
        F.min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", date_if_not_null("close_price")).alias("close_price"),
        F.sum(F.col("capacity").cast("decimal(20,0)")).alias("capacity"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("trade_count").cast("decimal(20,0)")).alias("trade_count"),
    )
    return with_moving_averages(
        weeks, WEEKLY_SPANS, series_window_sql(order="week_start")
    )
