"""Rotation (circular shift) test for the statistical significance of a rule's hit count.

Each trial circularly shifts all of a symbol's signals by the same fraction of its scored days. This
preserves signal count, spacing and the symbol's drift, and breaks only the link to forward returns.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.operators.outcomes import compute_daily_forward_returns, is_buy
from trendmill.operators.signals import with_signal_detections

# Quantiles of the per-trial hit counts to report, keyed by output column.
_QUANTILES = {"low_hits": 0.025, "median_hits": 0.5, "high_hits": 0.975}


def run_rotation_test(
    prices: DataFrame, horizon: int = 20, trials: int = 999
) -> DataFrame:
    """Compare each signal type's hits after `horizon` rows with those of evenly spaced rotations.

    `p_value` is the fraction of rotations, including the unshifted one, with at least as many hits.
    Shifted signals are aggregated map-side, so only totals per signal type and trial are shuffled.
    """
    if horizon < 1 or trials < 1:
        raise ValueError("the horizon and the number of trials must be positive")
    day_struct = """struct(trade_date, tinyint(signum(forward_return)) AS move,
        array_compact(array(_found.breakout, _found.false_break)) AS signals)"""
    shifted_return_sign = f"moves[int((place + trial * bigint(size(moves)) DIV {trials + 1}) % size(moves))]"
    trial_totals = (
        compute_daily_forward_returns(
            with_signal_detections(prices, "_found"), [horizon]
        )
        .filter("forward_return IS NOT NULL")
        .groupBy("stock_code")
        .agg(F.sort_array(F.collect_list(F.expr(day_struct))).alias("days"))
        .selectExpr("days.move AS moves", "days.signals")
        .select("moves", F.posexplode("signals").alias("place", "signals"))
        .select("moves", "place", F.explode("signals").alias("buy_or_sell"))
        .withColumn("wanted", F.when(is_buy(), 1).otherwise(-1))
        .withColumn("trial", F.explode(F.sequence(F.lit(0), F.lit(trials))))
        .groupBy("buy_or_sell", "trial")
        .agg(
            F.count("*").alias("signals"),
            F.expr(f"count_if({shifted_return_sign} = wanted) AS hits"),
        )
    )
    ranks = {
        name: min(math.ceil(quantile * (trials + 1)), trials)
        for name, quantile in _QUANTILES.items()
    }
    return (
        trial_totals.groupBy("buy_or_sell")
        .agg(
            F.max("signals").alias("signal_count"),
            F.min_by("hits", "trial").alias("hit_count"),
            F.expr("sort_array(collect_list(if(trial > 0, hits, NULL))) AS totals"),
        )
        .selectExpr(
            "* EXCEPT (totals)",
            *(f"element_at(totals, {rank}) AS {name}" for name, rank in ranks.items()),
            "size(filter(totals, total -> total >= hit_count)) AS trials_reaching",
        )
        .withColumn("p_value", (F.col("trials_reaching") + 1) / (trials + 1))
    )
