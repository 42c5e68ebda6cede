"""User-defined signals, expressed as patterns over a symbol's consecutive rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.patterns import RowPattern
from trendmill.labels import DOWN, UP

# Above, below or equal to the 20-day average; and above in an uptrend, or below in a downtrend.
SIDE_CONDITIONS = {
    "A": "close_price > ma20",
    "B": "close_price < ma20",
    "E": "close_price = ma20",
    "U": f"close_price > ma20 AND trend = '{UP}'",
    "D": f"close_price < ma20 AND trend = '{DOWN}'",
}

# The conditions a row satisfies are stored in a single bigint bitmask.
MAX_CONDITIONS = 63


def match_patterns(
    prices: DataFrame,
    conditions: Mapping[str, Column | str],
    patterns: Mapping[str, str],
) -> DataFrame:
    """Return the longest match for each named pattern, symbol and end date.

    `conditions` are columns or SQL expressions. A row may satisfy several, and null counts as
    false. See `RowPattern` for the syntax. Matches can have any length, may overlap and are never
    affected by later rows. To skip rows, filter them out first. All patterns share one shuffle, and
    each makes one pass over a symbol's history, which is bounded by the number of trading days.
    """
    if not patterns or not 0 < len(conditions) <= MAX_CONDITIONS:
        raise ValueError(
            f"give at least one pattern, and from 1 to {MAX_CONDITIONS} conditions"
        )
    if invalid_names := [name for name in conditions if not name.isidentifier()]:
        raise ValueError(f"a condition can't be called {invalid_names[0]!r}")
    compiled = {
        name: RowPattern(text, list(conditions)) for name, text in patterns.items()
    }
    predicates = (
        F.expr(condition) if isinstance(condition, str) else condition
        for condition in conditions.values()
    )
    bits = (
        F.when(predicate, 1 << bit).otherwise(0).cast("long")
        for bit, predicate in enumerate(predicates)
    )
    match_structs = (
        F.struct(
            F.lit(name).alias("name"),
            F.expr(pattern.matches_sql("days.mask")).alias("found"),
        )
        for name, pattern in compiled.items()
    )
    day_struct = F.struct("trade_date", "close_price", "mask")
    return (
        prices.withColumn("mask", sum(bits))
        .groupBy("stock_code")
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .select("*", F.inline(F.array(*match_structs)))
        .select("stock_code", "days", "name", F.inline("found"))
        .selectExpr(
            "name AS pattern_name",
            "stock_code",
            "days[last].trade_date AS end_date",
            "days[first].trade_date AS start_date",
            "last - first + 1 AS row_count",
            "days[first].close_price AS start_close",
            "days[last].close_price AS end_close",
        )
    )
