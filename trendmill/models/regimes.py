"""Detect rising, sideways and falling regimes in returns with a hidden Markov model.

Returns are normalised by their symbol's historical volatility, so one model serves all symbols.
Its three regimes share a variance and so can differ only in drift. The model is fitted by
expectation maximisation (EM) over full histories: tasks compute sufficient statistics for several
models at once, and Spark sums them. EM is accelerated as in Varadhan and Roland's SQUAREM (2008),
because the nearly flat likelihood of real returns would otherwise need thousands of passes.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.numbers import clamp
from trendmill.functions.series import before, date_window
from trendmill.labels import DOWN, FLAT, UP
from trendmill.models.returns import collect_series, with_daily_returns
from trendmill.session import checkpoint_reliably, register_module_by_value

register_module_by_value(__name__)

log = logging.getLogger(__name__)

REGIMES = {"p_down": DOWN, "p_flat": FLAT, "p_up": UP}

# Returns beyond the exchange's daily limit reflect stock splits or bad prices, not drift.
DAILY_LIMIT = 0.105

# Minimum self-transition probability, so a regime lasts at least ten days on average.
# Shorter regimes would only model isolated large returns.
MIN_PERSISTENCE = 0.9

# EM initialisations: (drift spacing in standard deviations of the scores, persistence).
STARTS = ((0.1, 0.99), (0.8, 0.92))

# One in this many symbols is held out for validation.
HELD_OUT_ONE_IN = 5

# Each symbol's volatility estimate has a prior equivalent to ten days of 1.5% absolute returns.
_PRIOR_DAYS = 10
_PRIOR_MOVE = 0.015
_LARGEST_SCORE = 4.0
_LEAST_VARIANCE = 0.05
_SYMBOLS_AT_ONCE = 250
_COUNT = len(REGIMES)


class RegimeModel(NamedTuple):
    """HMM parameters: mean score per regime, shared variance and transition probabilities."""

    drifts: np.ndarray
    variance: float
    transitions: np.ndarray

    def numbers(self) -> np.ndarray:
        return np.concatenate([self.drifts, [self.variance], self.transitions.ravel()])


@dataclass(frozen=True)
class RegimeFit:
    """The highest-likelihood model found, with its fit diagnostics.

    `held_out_gain` is the log-likelihood gain per held-out return over a single-regime baseline.
    Unless it is positive, the regimes have no explanatory power. It is None if the training or
    held-out set has no scores.
    """

    model: RegimeModel
    passes: int
    converged: bool
    held_out_gain: float | None


class _SufficientStats(NamedTuple):
    """E-step totals, including per-regime counts and score sums, and transition counts."""

    likelihood: float
    squares: float
    weights: np.ndarray
    totals: np.ndarray
    moves: np.ndarray


def compute_return_scores(bars: DataFrame) -> DataFrame:
    """Build one series per symbol of returns normalised by the preceding mean absolute return.

    Every bar has an entry, which is null if its return is missing or exceeds the daily limit.
    """
    valid_return = F.when(F.abs("daily_return") <= DAILY_LIMIT, F.col("daily_return"))
    history_window = before(date_window())
    abs_return_sum = (
        F.zeroifnull(F.sum(F.abs(valid_return)).over(history_window))
        + _PRIOR_DAYS * _PRIOR_MOVE
    )
    volatility = abs_return_sum / (
        F.count(valid_return).over(history_window) + _PRIOR_DAYS
    )
    score = F.when(
        valid_return.isNotNull(),
        clamp(valid_return / volatility, -_LARGEST_SCORE, _LARGEST_SCORE),
    )
    return collect_series(with_daily_returns(bars).withColumn("score", score), "score")


def fit_regimes(
    series: DataFrame,
    starts: Sequence[tuple[float, float]] = STARTS,
    tolerance: float = 1e-4,
    max_passes: int = 200,
) -> RegimeFit:
    """Fit the model to the output of `compute_return_scores` from each initialisation.

    Stops when an EM step changes every parameter by less than `tolerance`, or at `max_passes`.
    """
    is_held_out = F.xxhash64("stock_code") % HELD_OUT_ONE_IN == 0
    training = series.filter(~is_held_out)
    scores = training.select(F.explode("values").alias("score"))
    mean, variance = scores.agg(F.avg("score"), F.var_pop("score")).first()
    baseline = _build_initial_model(
        mean or 0, max(variance or 0, _LEAST_VARIANCE), 0, MIN_PERSISTENCE
    )
    if mean is None:
        return RegimeFit(baseline, passes=0, converged=False, held_out_gain=None)

    # Each initialisation has a group of candidates and continues from the highest-likelihood one.
    candidates = [
        [_build_initial_model(mean, baseline.variance, *start)] for start in starts
    ]
    passes, converged = 0, False
    while not converged and passes < max(max_passes, 1):
        stats_iter = iter(
            _run_e_step(training, [model for group in candidates for model in group])
        )
        evaluated = [
            [(next(stats_iter), model) for model in group] for group in candidates
        ]
        best = [max(group, key=lambda pair: pair[0].likelihood) for group in evaluated]
        first_updates = [_run_m_step(stats) for stats, _ in best]
        second_updates = list(map(_run_m_step, _run_e_step(training, first_updates)))
        candidates = [
            _extrapolate_models(model, *updates)
            for (_, model), *updates in zip(best, first_updates, second_updates)
        ]
        deltas = (
            np.abs(first.numbers() - second.numbers()).max()
            for first, second in zip(first_updates, second_updates)
        )
        passes = passes + 2
        converged = bool(max(deltas) < tolerance)

    model = _sort_regimes_by_drift(
        second_updates[np.argmax([stats.likelihood for stats, _ in best])]
    )
    model_stats, baseline_stats = _run_e_step(
        series.filter(is_held_out), [model, baseline]
    )
    held_out_count = model_stats.weights.sum()
    gain = (
        round(
            float(
                (model_stats.likelihood - baseline_stats.likelihood) / held_out_count
            ),
            8,
        )
        if held_out_count
        else None
    )
    fit = RegimeFit(model, passes, converged, gain)
    log.log(
        logging.INFO if converged and (gain or 0) > 0 else logging.WARNING,
        "fitted %s",
        fit,
    )
    return fit


def label_regimes(series: DataFrame, model: RegimeModel) -> DataFrame:
    """Return each day's filtered regime probabilities and its most likely regime.

    Only scores up to and including that day are used. On a day without a score, the probabilities
    are just propagated through the transition matrix.
    """
    fields = ", ".join(f"{name} array<double>" for name in REGIMES)
    probabilities = series.mapInArrow(
        partial(_filter_series, model), f"stock_code string, days array<int>, {fields}"
    )
    max_probability = F.greatest(*REGIMES)
    tie_break_order = sorted(REGIMES.items(), key=lambda regime: regime[1] != FLAT)
    regime = F.coalesce(
        *(
            F.when(F.col(name) == max_probability, label)
            for name, label in tie_break_order
        )
    )
    return probabilities.select(
        "stock_code", F.inline(F.arrays_zip("days", *REGIMES))
    ).select(
        "stock_code",
        F.date_from_unix_date("days").alias("trade_date"),
        regime.alias("regime"),
        *REGIMES,
    )


def detect_regimes(bars: DataFrame) -> DataFrame:
    """Fit the model and label every bar, adding the fit's `converged` and `held_out_gain`."""
    series = checkpoint_reliably(compute_return_scores(bars))
    fit = fit_regimes(series)
    gain = F.lit(fit.held_out_gain).cast("double")
    labelled = label_regimes(series, fit.model)
    return labelled.withColumns(
        {"converged": F.lit(fit.converged), "held_out_gain": gain}
    )


def _build_initial_model(
    mean: float, variance: float, drift_spacing: float, persistence: float
) -> RegimeModel:
    drifts = mean + drift_spacing * np.sqrt(variance) * np.linspace(-1, 1, _COUNT)
    switch_probability = (1 - persistence) / (_COUNT - 1)
    return RegimeModel(
        drifts, variance, np.where(np.eye(_COUNT), persistence, switch_probability)
    )


def _build_constrained_model(
    drifts: np.ndarray, variance: float, transition_weights: np.ndarray
) -> RegimeModel:
    """Build a model from positive transition weights, enforcing persistence and variance floors."""
    persistence = np.maximum(
        transition_weights.diagonal() / transition_weights.sum(axis=1), MIN_PERSISTENCE
    )
    off_diagonal = transition_weights * (1 - np.eye(_COUNT))
    transitions = (
        np.diag(persistence)
        + off_diagonal * ((1 - persistence) / off_diagonal.sum(axis=1))[:, None]
    )
    return RegimeModel(drifts, max(float(variance), _LEAST_VARIANCE), transitions)


def _sort_regimes_by_drift(model: RegimeModel) -> RegimeModel:
    order = np.argsort(model.drifts, kind="stable")
    return RegimeModel(
        model.drifts[order], model.variance, model.transitions[np.ix_(order, order)]
    )


def _run_m_step(expected: _SufficientStats) -> RegimeModel:
    """Re-estimate the model from expected counts. Pseudocounts keep it valid on sparse data."""
    drifts = expected.totals / (expected.weights + 1)
    residual_sum_squares = (
        expected.squares - 2 * drifts @ expected.totals + drifts**2 @ expected.weights
    )
    return _build_constrained_model(
        drifts, residual_sum_squares / expected.weights.sum(), expected.moves + 0.01
    )


def _extrapolate_models(
    start: RegimeModel, first_update: RegimeModel, second_update: RegimeModel
) -> list[RegimeModel]:
    """Return the second EM update and SQUAREM extrapolations at increasing step lengths."""
    theta0, theta1, theta2 = (
        model.numbers() for model in (start, first_update, second_update)
    )
    first_diff = theta1 - theta0
    second_diff = theta2 - 2 * theta1 + theta0
    candidates = [second_update]
    for step_length in (3, 10, 30):
        theta = theta0 + 2 * step_length * first_diff + step_length**2 * second_diff
        drifts, (variance,), transition_weights = np.split(theta, [_COUNT, _COUNT + 1])
        transition_weights = np.maximum(
            transition_weights.reshape(_COUNT, _COUNT), second_update.transitions / 10
        )
        candidates.append(
            _build_constrained_model(
                drifts.clip(-_LARGEST_SCORE, _LARGEST_SCORE),
                variance,
                transition_weights,
            )
        )
    return candidates


def _run_e_step(
    series: DataFrame, models: Sequence[RegimeModel]
) -> list[_SufficientStats]:
    """Compute sufficient statistics for all models in a single pass over the series."""
    partial_stats = series.select("values").mapInArrow(
        partial(_expect, models), "cell long, amount double"
    )
    totals = np.zeros((len(models), 2 + _COUNT * (2 + _COUNT)))
    for index, total in partial_stats.groupBy("cell").sum("amount").collect():
        totals.flat[index] = total
    regime_stats = totals[:, 2:].reshape(len(models), -1, _COUNT)
    return [
        _SufficientStats(*model_totals[:2], *stats[:2], stats[2:])
        for model_totals, stats in zip(totals, regime_stats)
    ]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SYMBOLS_AT_ONCE):
            yield batch.slice(start, _SYMBOLS_AT_ONCE)


def _pack_time_major(series: pa.Array) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Pack the scores in time-major order, with the longest series first in each time step.

    Also returns each score's index in the flattened input, and the slice for each time step.
    """
    lengths = series.value_lengths().to_numpy()
    longest_first = np.argsort(-lengths)
    offsets = (np.cumsum(lengths) - lengths)[longest_first]
    active_counts = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    indices = np.concatenate(
        [offsets[:count] + step for step, count in enumerate(active_counts)]
    )
    steps = [
        slice(end - count, end)
        for count, end in zip(active_counts, np.cumsum(active_counts))
    ]
    return series.flatten().to_numpy(zero_copy_only=False)[indices], indices, steps


def _run_forward_pass(
    models: Sequence[RegimeModel], scores: np.ndarray, steps: list[slice]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the forward algorithm's filtered probabilities, emission densities and evidence.

    Arrays are indexed by model, regime and row. The evidence is marginalised over regimes.
    """
    drifts, variances, transitions = map(np.array, zip(*models))
    twice_variances = 2 * variances[:, None, None]
    densities = np.exp(
        -((scores - drifts[:, :, None]) ** 2) / twice_variances
    ) / np.sqrt(np.pi * twice_variances)
    densities[:, :, np.isnan(scores)] = 1
    forward = np.empty_like(densities)
    evidence = np.empty((len(models), 1, len(scores)))
    prior = np.full_like(densities[:, :, steps[0]], 1 / _COUNT)
    for rows in steps:
        joint = prior[:, :, : rows.stop - rows.start] * densities[:, :, rows]
        evidence[:, :, rows] = total = joint.sum(axis=1, keepdims=True)
        forward[:, :, rows] = posterior = joint / total
        prior = transitions.swapaxes(1, 2) @ posterior
    return forward, densities, evidence


def _expect(
    models: Sequence[RegimeModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run forward-backward per batch of symbols, yielding sufficient statistics by flat index."""
    transitions = np.array([model.transitions for model in models])
    for batch in _split_batches(batches):
        scores, _, steps = _pack_time_major(batch["values"])
        forward, densities, evidence = _run_forward_pass(models, scores, steps)
        densities /= evidence
        backward = np.ones_like(forward)
        transition_sums = np.zeros_like(transitions)
        for rows, previous_step in zip(steps[:0:-1], steps[-2::-1]):
            previous_rows = slice(
                previous_step.start, previous_step.start + rows.stop - rows.start
            )
            weighted_backward = densities[:, :, rows] * backward[:, :, rows]
            backward[:, :, previous_rows] = transitions @ weighted_backward
            transition_sums += forward[
                :, :, previous_rows
            ] @ weighted_backward.swapaxes(1, 2)
        posteriors = forward * backward
        filled_scores = np.nan_to_num(scores)
        stats = np.column_stack(
            [
                np.log(evidence).sum(axis=2),
                np.full(len(models), filled_scores @ filled_scores),
                posteriors @ ~np.isnan(scores),
                posteriors @ filled_scores,
                (transition_sums * transitions).reshape(len(models), -1),
            ]
        )
        yield pa.record_batch({"cell": np.arange(stats.size), "amount": stats.ravel()})


def _filter_series(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        scores, indices, steps = _pack_time_major(batch["values"])
        (forward,), _, _ = _run_forward_pass([model], scores, steps)
        offsets = np.append(0, np.cumsum(batch["values"].value_lengths())).astype(
            "int32"
        )
        columns = {
            name: pa.ListArray.from_arrays(offsets, probabilities)
            for name, probabilities in zip(REGIMES, forward[:, np.argsort(indices)])
        }
        yield pa.record_batch(
            {"stock_code": batch["stock_code"], "days": batch["days"], **columns}
        )
