"""Window helpers for per-symbol time series. Offsets are in rows, not calendar days.

Each series has one row per day, so window partitions are bounded by the date range regardless of
table size. Feeds that can repeat a bar are deduplicated to one row per day before windowing.

Operators that generate many columns build SQL strings, which Spark parses in one call. The Column
API would need a dozen JVM round trips per operation.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window_sql(*partition_cols: str, order: str = "trade_date") -> str:
    """Return a SQL window spec partitioned by symbol and any additional `partition_cols`."""
    return f"PARTITION BY {', '.join(['stock_code', *partition_cols])} ORDER BY {order}"


DATE_WINDOW_SQL = series_window_sql()


def lag_non_null_sql(value: str, offset: int = 1, window: str = DATE_WINDOW_SQL) -> str:
    """Return SQL that lags `value` by `offset` rows, ignoring nulls.

    Ignoring nulls lets several sub-series of one table share a single sort.
    """
    return f"lag({value}, {offset}) IGNORE NULLS OVER ({window})"


def compare_sql(left: str, right: str) -> str:
    """Return SQL giving 1 if `left` > `right`, -1 if less, 0 if equal, or null if either is null."""
    return f"(int({left} > {right}) - int({left} < {right}))"


def date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending trade date."""
    return Window.partitionBy("stock_code").orderBy("trade_date")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def relative_change(new: str, old: str) -> Column:
    """Return `new / old - 1` as a double, or null unless both prices are positive."""
    return F.expr(
        f"CASE WHEN {new} > 0 AND {old} > 0 THEN double({new}) / double({old}) - 1 END"
    )
