"""Forecast trend probabilities with a Markov chain fitted to each symbol's trend labels."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.columns import with_sql
from trendmill.functions.series import date_window
from trendmill.labels import DOWN, FLAT, TRENDS, UP

HORIZONS = (1, 5, 20)

_STATES = {"up": UP, "down": DOWN, "flat": FLAT}
_TRANSITIONS = list(product(_STATES, repeat=2))


def trend_outlook(bars: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Forecast `p_up`, `p_down` and `p_flat` per symbol and horizon, given the latest trend."""
    if min(horizons) < 1:
        raise ValueError("a horizon must be at least one day")
    chains = reduce(_with_matrix_power, horizons, _estimate_transition_matrix(bars))
    stack_args = ", ".join(
        ", ".join(
            [
                str(days),
                *(_forecast_probability_sql(days, target) for target in _STATES),
            ]
        )
        for days in horizons
    )
    probability_columns = [f"p_{target}" for target in _STATES]
    stack_sql = f"stack({len(horizons)}, {stack_args}) AS (horizon_days, {', '.join(probability_columns)})"
    return chains.selectExpr("stock_code", "current_trend", stack_sql).select(
        "stock_code", "horizon_days", "current_trend", *probability_columns
    )


def _transition_column_name(steps: int, source: str, target: str) -> str:
    return f"{source}_to_{target}_in_{steps}"


def _estimate_transition_matrix(bars: DataFrame) -> DataFrame:
    """Estimate each symbol's transition matrix as nine columns.

    A state with no observed outgoing transitions is treated as absorbing.
    """

    def estimate_probability(source: str, target: str) -> Column:
        is_target = f"trend = '{_STATES[target]}'"
        is_source = f"previous = '{_STATES[source]}'"
        frequency = f"avg(int({is_target})) FILTER (WHERE {is_source})"
        return F.expr(
            f"coalesce({frequency}, {int(source == target)}) AS {_transition_column_name(1, source, target)}"
        )

    return (
        bars.filter(F.col("trend").isin(*TRENDS))
        .withColumn("previous", F.lag("trend").over(date_window()))
        .groupBy("stock_code")
        .agg(
            F.max_by("trend", "trade_date").alias("current_trend"),
            *(estimate_probability(*pair) for pair in _TRANSITIONS),
        )
    )


def _with_matrix_power(chains: DataFrame, steps: int) -> DataFrame:
    """Add the transition matrix raised to `steps`, by recursively halving the exponent."""
    if _transition_column_name(steps, *_TRANSITIONS[0]) in chains.columns:
        return chains
    left_steps = steps // 2
    right_steps = steps - steps // 2

    def build_dot_product_sql(source: str, target: str) -> str:
        terms = (
            f"{_transition_column_name(left_steps, source, via)} * {_transition_column_name(right_steps, via, target)}"
            for via in _STATES
        )
        return " + ".join(terms)

    factors = _with_matrix_power(_with_matrix_power(chains, left_steps), right_steps)
    return with_sql(
        factors,
        {
            _transition_column_name(steps, *pair): build_dot_product_sql(*pair)
            for pair in _TRANSITIONS
        },
    )


def _forecast_probability_sql(steps: int, target: str) -> str:
    when_clauses = (
        f"WHEN '{label}' THEN {_transition_column_name(steps, source, target)}"
        for source, label in _STATES.items()
    )
    return f"CASE current_trend {' '.join(when_clauses)} END"
