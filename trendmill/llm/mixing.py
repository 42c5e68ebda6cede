"""Resample a corpus to target token shares using iterative proportional fitting (raking).

Documents are grouped into cells, one per combination of source, language and topic. Raking (Deming
and Stephan, 1940) scales the cells' sampling probabilities to match each marginal in turn until
they converge. Probabilities are capped at one, so no document is oversampled. Each document is then
sampled with its cell's probability using a hash of its id, so task retries are deterministic.

Only cell totals are shuffled. They are materialized once, with one row per value of the
highest-cardinality column (usually the source), and each sweep scans that table. Executors scale
each row to its quota, so the number of sources is unbounded. Expected tokens are summed by stratum
(a combination of the other columns' values), and the stratum factors are then scaled to those
columns' quotas.
"""

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from trendmill.llm.frames import temp_column_name
from trendmill.llm.tokens import read_piece_scores, build_segmentation_column
from trendmill.llm.topics import with_topics, build_tfidf_vectors
from trendmill.operators.skew import find_hot_keys_from_counts, salted_join
from trendmill.session import temporary_tables, written

# Either a weight for each value of a column, or an exponent applied to the current shares:
# 1 leaves them unchanged and 0 makes them uniform.
Target = Mapping[str | None, float] | float

# Above this many cells, use a salted join instead of a broadcast join.
BROADCAST_CELLS = 500_000

# Every task receives one factor per stratum (e.g. a language and topic pair): 16 MB at this limit.
MAX_STRATA = 1_000_000

# Initial factor for values that must be sampled in full, which would otherwise converge slowly.
_TAKE_ALL = 1e12

# Targets are treated as conflicting if the gap improves by less than 1% over this many sweeps.
_PATIENCE = 20

# Keeps the factors finite when conflicting targets make them diverge.
_FACTOR_RANGE = 1e-100, 1e100


@dataclass(frozen=True)
class MixConfig:
    """Target token shares per column value, and the overall share of tokens to keep.

    Null is treated as a regular value. Values missing from a mapping are never sampled, and their
    tokens do not count towards `token_share`. A value with too few tokens is sampled in full, and
    the shortfall is redistributed to the others. Raking converges once every marginal's error, as
    a fraction of the token budget, is below `tolerance`.
    """

    targets: Mapping[str, Target] = field(
        default_factory=lambda: {"source": 0.5, "lang": 0.7, "topic": 0.7}
    )
    token_share: float = 0.5
    tolerance: float = 1e-4
    max_sweeps: int = 500

    def __post_init__(self):
        if not self.targets or not 0 < self.token_share <= 1 or self.max_sweeps < 1:
            raise ValueError(
                "a mix needs a target, a sweep, and a share above 0 and at most 1"
            )


class Calibration(NamedTuple):
    """The document `count` and sampling `probability` per `cell`, plus convergence metrics."""

    cells: DataFrame
    n_cells: int
    sweeps: int
    gap: float


def with_mixing_profile(
    docs: DataFrame,
    topics: int = 8,
    piece_scores: Mapping[str, float] | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add the `n_tokens` and `topic` columns if missing. A non-numeric `n_tokens` is replaced.

    Tokens are counted with a unigram model (from `read_piece_scores` by default), and each
    language's texts are clustered into up to `topics` topics. Null and empty texts have no tokens
    and a null topic. Clustering materializes the rows, which needs far less storage when
    `keep_text` is false.
    """
    column_types = {field.name.lower(): field.dataType for field in docs.schema}
    new_columns, vector_col = {}, temp_column_name()
    if not isinstance(column_types.get("n_tokens"), NumericType):
        scores = piece_scores or read_piece_scores()
        new_columns["n_tokens"] = build_segmentation_column(docs.sparkSession, scores)[
            "n_tokens"
        ]
    if "topic" not in column_types:
        new_columns[vector_col] = build_tfidf_vectors(docs)
    df = (
        docs.withColumns(new_columns)
        if keep_text
        else docs.withColumns(new_columns).drop("text")
    )
    return (
        with_topics(written(df), vector_col, topics).drop(vector_col)
        if vector_col in new_columns
        else df
    )


def calibrate(docs: DataFrame, config: MixConfig) -> Calibration:
    """Fit per-cell sampling probabilities. `docs` must have `n_tokens` and the target columns.

    Targets can conflict, for example when a source has only one language. In that case the
    highest-cardinality column meets its target, and a warning reports the gap for the others.
    Raises ValueError if those other columns have more than `MAX_STRATA` distinct combinations.
    """
    with temporary_tables(docs.sparkSession) as keep:
        cells = written(_aggregate_cells(docs, config))
        n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        if not n_cells:
            empty_cells = cells.select("cell", "count", F.lit(0.0).alias("probability"))
            return Calibration(keep(empty_cells), n_cells, sweeps=0, gap=0.0)
        token_budget = config.token_share * total_tokens
        raking = _Raking(cells, _quotas(cells, config, token_budget))
        gaps = [raking.draw() / token_budget]
        while gaps[-1] >= config.tolerance:
            has_stalled = (
                len(gaps) > _PATIENCE and gaps[-1] > 0.99 * gaps[-1 - _PATIENCE]
            )
            if has_stalled or len(gaps) == config.max_sweeps:
                message = (
                    f"after {len(gaps)} sweeps, a marginal is off by {gaps[-1]:.2%}"
                )
                warnings.warn(message, stacklevel=2)
                break
            raking.scale()
            gaps.append(raking.draw() / token_budget)
        return Calibration(keep(raking.cells()), n_cells, len(gaps), gaps[-1])


def with_selection(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    seed: int = 0,
    broadcast_cells: int = BROADCAST_CELLS,
) -> DataFrame:
    """Add the calibrated sampling `probability`, a `selected` flag and `target_gap` to each row.

    The gap is the largest marginal error left after raking, as a fraction of the token budget. It
    reaches the configured tolerance only if the targets could not all be met.

    Documents with zero or null `n_tokens` get probability zero. Duplicate rows all count towards
    the totals. Within a cell, rows with the same `doc_id` (including null) are sampled together.
    """
    calibration = calibrate(docs, config)
    cell_col = temp_column_name()
    probability_col = temp_column_name()
    keyed_docs = docs.withColumn(cell_col, F.xxhash64(*_levels(config)))
    probabilities = calibration.cells.select("cell", "probability").toDF(
        cell_col, probability_col
    )
    if calibration.n_cells <= broadcast_cells:
        joined = keyed_docs.join(F.broadcast(probabilities), cell_col, "left")
    else:
        hot_keys = find_hot_keys_from_counts(calibration.cells, ["cell"])
        joined = salted_join(
            keyed_docs, probabilities, [cell_col], "doc_id", "left", hot_keys
        )
    probability = F.when(
        F.col("n_tokens") > 0, F.zeroifnull(probability_col)
    ).otherwise(0.0)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2**53
    flagged = joined.withColumns(
        {"probability": probability, "selected": uniform_hash < probability}
    )
    return flagged.withColumn("target_gap", F.lit(round(calibration.gap, 10))).drop(
        cell_col, probability_col
    )


def _levels(config: MixConfig) -> Iterator[Column]:
    """Hash each target column's value to a level id of fixed size, regardless of value length."""
    for column_idx, name in enumerate(config.targets):
        yield F.xxhash64(F.lit(column_idx), F.col(name).cast("string"))


def _target_weight(name: str, target: Target) -> Column:
    """Look up each value's weight in a mapping target, or return 1 for an exponent target."""
    if not isinstance(target, Mapping):
        return F.lit(1.0)
    weights_by_value = {
        str(value): float(weight)
        for value, weight in target.items()
        if value is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(weights_by_value)), F.lit(list(weights_by_value.values()))
    )
    weight = weight_map.cast("map<string, double>")[F.col(name).cast("string")]
    return F.when(F.col(name).isNull(), float(target.get(None, 0))).otherwise(weight)


def _aggregate_cells(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return cells eligible for sampling, with their `levels`, `weights`, `tokens` and `count`."""
    weights = (_target_weight(name, target) for name, target in config.targets.items())
    return (
        docs.filter(F.col("n_tokens") > 0)
        .groupBy(
            F.array(*_levels(config)).alias("levels"),
            F.array(*weights).alias("weights"),
        )
        .agg(
            F.sum("n_tokens").cast("double").alias("tokens"),
            F.count("*").alias("count"),
        )
        .filter(F.forall("weights", lambda weight: weight > 0))
        .withColumn(
            "cell",
            F.xxhash64(*(F.col("levels")[i] for i in range(len(config.targets)))),
        )
    )


def _quotas(cells: DataFrame, config: MixConfig, token_budget: float) -> DataFrame:
    """Allocate each `level` a `quota` proportional to its weight, capped at its token count."""
    exponents = [
        0.0 if isinstance(target, Mapping) else float(target)
        for target in config.targets.values()
    ]
    column_idx = F.col("column")
    available = F.col("available")
    weight = F.col("weight")
    levels = written(
        cells.select(
            "tokens", "weights", F.posexplode("levels").alias("column", "level")
        )
        .groupBy(column_idx, "level", F.col("weights")[column_idx].alias("weight"))
        .agg(F.sum("tokens").alias("available"))
        .withColumn("weight", weight * F.pow(available, F.lit(exponents)[column_idx]))
    )
    # Each pass raises a column's tokens per unit weight to cover the shortfall of capped levels.
    rates = np.zeros(len(exponents))
    while True:
        requested = F.lit(rates.tolist())[column_idx] * weight
        remaining = token_budget - F.sum(
            F.when(requested >= available, available).otherwise(0)
        )
        rate = F.zeroifnull(
            F.try_divide(remaining, F.sum(F.when(requested < available, weight)))
        )
        rates_by_column = dict(levels.groupBy(column_idx).agg(rate).collect())
        previous_rates, rates = rates, np.maximum(
            rates, [rates_by_column[i] for i in range(len(rates))]
        )
        if np.allclose(rates, previous_rates, rtol=1e-9, atol=0):
            quota = F.least(requested, available).alias("quota")
            return levels.select(
                column_idx, "level", quota, (requested >= available).alias("gives_all")
            )


class _Raking:
    """Stratum factors, fitted on a fixed table keyed by the highest-cardinality column's levels."""

    def __init__(self, cells: DataFrame, quotas: DataFrame):
        cardinalities = dict(quotas.groupBy("column").count().collect())
        primary_idx = max(cardinalities, key=lambda i: (cardinalities[i], i))
        other_levels = F.filter("levels", lambda _, i: i != primary_idx)
        cells = cells.withColumns(
            {"others": other_levels, "stratum": F.xxhash64(other_levels)}
        )

        strata = cells.select("stratum", "others").distinct()
        if strata.count() > MAX_STRATA:
            raise ValueError(
                f"all targets but one must make at most {MAX_STRATA} combinations"
            )
        strata = strata.toArrow().sort_by("stratum")
        levels = (
            quotas.filter(F.col("column") != primary_idx).toArrow().sort_by("level")
        )
        level_idx = np.searchsorted(levels["level"], pc.list_flatten(strata["others"]))
        self._strata = strata["stratum"].to_numpy()
        self._columns = level_idx.reshape(len(strata), len(cardinalities) - 1).T
        self._quotas = levels["quota"].to_numpy()
        is_fully_sampled = levels["gives_all"].to_numpy()[self._columns].any(axis=0)
        self._factors = np.where(is_fully_sampled, _TAKE_ALL, 1.0)
        self._drawn = np.zeros(len(strata))

        # A level has at most one cell per stratum, which bounds the size of the collected list.
        level_cells = F.sort_array(
            F.collect_list(F.struct("stratum", "tokens", "cell", "count"))
        )
        rows = cells.groupBy(F.col("levels")[primary_idx].alias("level")).agg(
            level_cells.alias("cells")
        )
        self._rows = written(rows.join(quotas, "level").select("quota", "cells"))

    def draw(self) -> float:
        """Recompute expected tokens per stratum and return the largest marginal error in tokens."""
        map_fn = partial(_expected_tokens_by_stratum, self._strata, self._factors)
        expected_tokens = self._rows.mapInArrow(map_fn, "place long, tokens double")
        totals = (
            expected_tokens.groupBy("place")
            .agg(F.sum("tokens").alias("tokens"))
            .toArrow()
        )
        self._drawn = totals.sort_by("place")["tokens"].to_numpy()
        residuals = (
            (self._quotas - self._marginal(levels))[np.unique(levels)]
            for levels in self._columns
        )
        return float(max((np.abs(residual).sum() for residual in residuals), default=0))

    def scale(self) -> None:
        """Scale the stratum factors to match each column's quotas in turn."""
        for levels in self._columns:
            ratios = self._quotas[levels] / self._marginal(levels)[levels]
            self._factors = np.clip(self._factors * ratios, *_FACTOR_RANGE)
            self._drawn = self._drawn * ratios

    def cells(self) -> DataFrame:
        """Return each `cell` with its `count` and its `probability` under the current factors."""
        map_fn = partial(_cell_probabilities, self._strata, self._factors)
        cells = self._rows.mapInArrow(
            map_fn, "cell long, count long, probability double"
        )
        # Round for determinism: the last digits depend on the order in which partitions are summed.
        return cells.withColumn("probability", F.bround("probability", 10))

    def _marginal(self, levels: np.ndarray) -> np.ndarray:
        return np.bincount(levels, self._drawn, len(self._quotas))


def _scale_rows(
    rows: pa.RecordBatch, strata: np.ndarray, factors: np.ndarray
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Return flattened cells, their stratum indices, and probabilities that meet each row's quota.

    Probabilities are capped at one, and the excess is redistributed to the row's other cells.
    """
    cells = rows["cells"].flatten()
    row_idx = pc.list_parent_indices(rows["cells"]).to_numpy()
    stratum_idx = np.searchsorted(strata, cells.field("stratum"))
    quotas = rows["quota"].to_numpy()
    tokens = cells.field("tokens").to_numpy()
    is_capped = np.zeros(len(cells), bool)
    while True:
        weights = np.where(is_capped, 0, factors[stratum_idx])
        remaining = np.maximum(
            quotas - np.bincount(row_idx, tokens * is_capped),
            quotas * np.finfo(float).eps,
        )
        weighted_tokens = np.bincount(row_idx, tokens * weights)
        probabilities = (
            weights
            * (remaining / np.where(weighted_tokens > 0, weighted_tokens, 1))[row_idx]
        )
        if not (probabilities > 1).any():
            return cells, stratum_idx, np.where(is_capped, 1, probabilities)
        is_capped |= probabilities > 1


def _expected_tokens_by_stratum(
    strata: np.ndarray, factors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, stratum_idx, probabilities = _scale_rows(batch, strata, factors)
        expected_tokens = cells.field("tokens").to_numpy() * probabilities
        yield pa.record_batch({"place": stratum_idx, "tokens": expected_tokens})


def _cell_probabilities(
    strata: np.ndarray, factors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, _, probabilities = _scale_rows(batch, strata, factors)
        passthrough_columns = {name: cells.field(name) for name in ("cell", "count")}
        yield pa.record_batch(passthrough_columns | {"probability": probabilities})
