"""Anomaly scoring of delivered bars against each symbol's stored history.

Each bar is described by a few measures that are independent of the price level. Their median and
IQR-based spread are estimated per symbol from the stored bars, which is robust to outliers in the
stored data. A delivery's score is the largest absolute robust z-score across its measures.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.columns import with_sql
from trendmill.functions.series import lag_non_null_sql
from trendmill.operators.deliveries import has_key
from trendmill.operators.keyed import upsert, drop_exact_duplicates
from trendmill.operators.skew import find_hot_keys, salted_join
from trendmill.schemas import BAR_KEY
from trendmill.session import written

ANOMALY_THRESHOLD = 10.0

# Symbols with fewer stored values for a measure fall back to the market-wide median profile.
MIN_PROFILE_ROWS = 20

# Minimum spread per measure, so that a low-volatility symbol isn't flagged for a single tick.
MIN_SPREADS = {
    "close_jump": 0.015,
    "day_range": 0.015,
    "outside_range": 0.0002,
    "money_per_share": 0.015,
    "shares": 0.5,
    "trades": 0.5,
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_QUARTILE_ACCURACY = 100


def _log_ratio_sql(amount: str, base: str) -> str:
    """Build SQL for a log ratio. Values below 0.01 become 0.001, so non-positives are outliers."""
    numerator, denominator = (
        f"if({value} < 0.01, 0.001, {value})" for value in (amount, base)
    )
    return f"ln({numerator} / {denominator})"


_DOUBLE_CASTS = {
    "open": "double(open_price)",
    "high": "double(high_price)",
    "low": "double(low_price)",
    "close": "double(close_price)",
    "paid": "try_divide(double(volume), capacity)",
}
_OVERSHOOT_SQL = "greatest(greatest(open, close) - high, low - least(open, close), 0)"
_SINGLE_BAR_MEASURES = {
    "day_range": _log_ratio_sql("high", "low"),
    "outside_range": f"try_divide({_OVERSHOOT_SQL}, abs(close))",
    "money_per_share": _log_ratio_sql("paid", "close"),
    "shares": "asinh(nullifzero(capacity))",
    "trades": "asinh(nullifzero(trade_count))",
}
_JUMP_MEASURE = {
    "close_jump": f"{_log_ratio_sql('close', 'recent_close')} / sqrt(days_since)"
}


def score_anomalies(
    bars: DataFrame, updates: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each distinct keyed delivery's `score`, top-scoring measure and `is_suspect` flag."""
    keyed = updates.filter(has_key())
    deliveries = _compute_measures(
        drop_exact_duplicates(keyed, "update_id"), "update_id"
    )
    daily_measures = written(_with_recent_close(_compute_measures(bars), keyed))
    profiles = written(_build_symbol_profiles(daily_measures.filter("is_stored")))
    market_profile_sql = ", ".join(
        f"""struct(percentile_approx({name}.centre, 0.5) AS centre,
            percentile_approx({name}.spread, 0.5) AS spread) AS {name}"""
        for name in MIN_SPREADS
    )

    def z_score_sql(name: str) -> str:
        baseline = f"coalesce(own.{name}, market.{name})"
        score = f"abs({name} - {baseline}.centre) / {baseline}.spread"
        return f"struct({score} AS score, '{name}' AS measure)"

    recent_closes = daily_measures.select(*BAR_KEY, "recent_close", "days_since")
    symbol_key = ["stock_code"]
    symbol_profiles = profiles.select(*symbol_key, F.struct(*MIN_SPREADS).alias("own"))
    return (
        salted_join(
            deliveries,
            recent_closes,
            BAR_KEY,
            "update_id",
            hot=find_hot_keys(keyed, BAR_KEY),
        )
        .transform(
            salted_join,
            symbol_profiles,
            symbol_key,
            "update_id",
            "left",
            find_hot_keys(keyed, symbol_key),
        )
        .withColumn(
            "market", profiles.selectExpr(f"struct({market_profile_sql})").scalar()
        )
        .transform(with_sql, _JUMP_MEASURE)
        .transform(
            with_sql, {"worst": f"greatest({', '.join(map(z_score_sql, MIN_SPREADS))})"}
        )
        .selectExpr(
            "update_id",
            *BAR_KEY,
            "close",
            "recent_close",
            "worst.score",
            "if(worst.score IS NULL, NULL, worst.measure) AS oddest_measure",
            f"coalesce(worst.score > {float(threshold)}, false) AS is_suspect",
        )
    )


def _compute_measures(bars: DataFrame, *columns: str) -> DataFrame:
    measures = with_sql(with_sql(bars, _DOUBLE_CASTS), _SINGLE_BAR_MEASURES)
    return measures.select(*columns, *BAR_KEY, "close", *_SINGLE_BAR_MEASURES)


def _with_recent_close(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each stored or delivered day with its prior `recent_close` and its age, `days_since`.

    `recent_close` is the median of the previous three closes, so one bad bar doesn't cause a false
    positive on the next. Delivered closes are used only for days missing from the stored data.
    """
    delivered = deliveries.groupBy(*BAR_KEY).agg(
        F.max("close_price").cast("double").alias("close")
    )
    merged = upsert(delivered, stored.withColumn("is_stored", F.lit(True)), BAR_KEY)
    positive_close = "if(close > 0, close, NULL)"
    lagged_closes = {
        f"close{lag}": lag_non_null_sql(positive_close, lag) for lag in (1, 2, 3)
    }
    dates = ", ".join(
        lag_non_null_sql("if(close > 0, trade_date, NULL)", lag) for lag in (2, 1)
    )
    median = "greatest(least(close1, close2), least(greatest(close1, close2), close3))"
    return (
        with_sql(
            merged,
            {**lagged_closes, "days_since": f"datediff(trade_date, coalesce({dates}))"},
        )
        .transform(with_sql, {"recent_close": median})
        .transform(with_sql, _JUMP_MEASURE)
        .drop("merge_action", *lagged_closes)
    )


def _build_symbol_profiles(measures: DataFrame) -> DataFrame:
    """Compute a struct of `centre` and `spread` per symbol for each measure with enough values."""

    def profile_sql(name: str) -> str:
        quartiles = (
            f"percentile_approx({name}, array(0.25, 0.5, 0.75), {_QUARTILE_ACCURACY})"
        )
        spread = f"greatest(({quartiles}[2] - {quartiles}[0]) / {_NORMAL_IQR}, {MIN_SPREADS[name]})"
        return f"""CASE WHEN count({name}) >= {MIN_PROFILE_ROWS}
            THEN struct({quartiles}[1] AS centre, {spread} AS spread) END AS {name}"""

    return measures.groupBy("stock_code").agg(
        *(F.expr(profile_sql(name)) for name in MIN_SPREADS)
    )
