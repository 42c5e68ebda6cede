"""Group symbols whose daily returns are strongly correlated.

Each pair is correlated over its own common days, so no index can prune pairs, and the exact
computation is quadratic in the number of symbols with overlapping date ranges. The work is
distributed as matrix products between blocks of symbols. Pairs are never materialised as rows: a
task compares two blocks (a tile), one batch (a strip) from each at a time, and returns a few edges
per symbol. A series is shuffled once for every block whose date range overlaps its own block's.
"""

from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.models.components import connected_components, compute_star_edges
from trendmill.models.returns import collect_series, daily_returns
from trendmill.operators.skew import salted_join, with_running_total
from trendmill.session import (
    checkpoint_reliably,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

MIN_CORRELATION = 0.8
MIN_COMMON_DAYS = 120
SYMBOLS_PER_BLOCK = 5_000

_SYMBOLS_PER_STRIP = 1_000
_DAYS_PER_PRODUCT = 2_000

# Below this fraction of the sum of squares, catastrophic cancellation makes a variance unreliable.
_CANCELLATION = 1e-4


def find_comovement_groups(
    bars: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Label each symbol with the minimum code and size of its correlation graph component."""
    series = collect_series(daily_returns(bars), "daily_return").where(
        F.size("days") >= min_days
    )
    edges = _build_correlation_edges(
        checkpoint_reliably(series), min_correlation, min_days, block_size
    )
    members = connected_components(edges).toDF("stock_code", "group_code")
    group_sizes = members.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = salted_join(
        members, group_sizes, ["group_code"], spread_by="stock_code"
    ).unionByName(group_sizes.withColumn("stock_code", F.col("group_code")))
    return (
        bars.select("stock_code")
        .distinct()
        .join(grouped, "stock_code", "left")
        .select(
            "stock_code",
            F.coalesce("group_code", "stock_code").alias("group_code"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _build_correlation_edges(
    series: DataFrame, min_correlation: float, min_days: int, block_size: int
) -> DataFrame:
    """Build a reduced edge list with the same connected components as the correlation graph."""
    # Another symbol must start by `last_start` to have `min_days` in common with this one.
    date_ranges = series.select(
        "stock_code",
        F.element_at("days", 1).alias("start"),
        F.element_at("days", -min_days).alias("last_start"),
        F.lit(1).alias("one"),
    )
    blocks = checkpoint_reliably(
        with_running_total(
            date_ranges, "one", ["start", "last_start", "stock_code"]
        ).withColumn("block", F.floor((F.col("running_total") - 1) / block_size))
    )
    tiles = (
        series.join(blocks.select("stock_code", "block"), "stock_code")
        .join(_assign_block_tiles(blocks), "block")
        .repartition(get_shuffle_partitions(series.sparkSession), "tile")
    )

    def compute_edges(tile: pd.DataFrame) -> pd.DataFrame:
        return _compute_tile_edges(tile, min_correlation, min_days)

    return tiles.groupBy("tile").applyInPandas(
        compute_edges, "member string, root string"
    )


def _assign_block_tiles(blocks: DataFrame) -> DataFrame:
    """Map each `block` to every `tile` it is in, pruning pairs with too little date overlap."""
    block_ranges = blocks.groupBy("block").agg(
        F.min("start").alias("start"), F.max("last_start").alias("last_start")
    )
    pair = F.array("earlier", "block")
    return (
        block_ranges.select(
            "block", "start", F.explode(F.sequence(F.lit(0), "block")).alias("earlier")
        )
        .join(
            block_ranges.select(F.col("block").alias("earlier"), "last_start"),
            "earlier",
        )
        .where("start <= last_start")
        .select(
            F.explode(F.array_distinct(pair)).alias("block"),
            pair.cast("string").alias("tile"),
        )
    )


def _compute_tile_edges(
    tile: pd.DataFrame, min_correlation: float, min_days: int
) -> pd.DataFrame:
    tile = tile.sort_values("stock_code", ignore_index=True)
    blocks = [_split_by_date_range(block) for _, block in tile.groupby("block")]
    pairs = (
        product(*blocks)
        if len(blocks) == 2
        else combinations_with_replacement(blocks[0], 2)
    )
    edges = []
    for left, right in pairs:
        rows, columns = np.nonzero(
            _compute_correlations(left, right, min_days) >= min_correlation
        )
        src = left.index.to_numpy()[rows]
        dst = right.index.to_numpy()[columns]
        edges.append(compute_star_edges(tile["stock_code"].to_numpy(), src, dst))
    return pd.concat(edges)


def _split_by_date_range(block: pd.DataFrame) -> list[pd.DataFrame]:
    """Split a block into strips by date range, so two strips tend to share few days or all."""
    sort_keys = np.array([(days[0], len(days)) for days in block["days"]])
    order = np.lexsort(sort_keys.T[::-1])
    starts = range(0, len(block), _SYMBOLS_PER_STRIP)
    return [block.iloc[order[start : start + _SYMBOLS_PER_STRIP]] for start in starts]


def _compute_correlations(
    left: pd.DataFrame, right: pd.DataFrame, min_days: int
) -> np.ndarray:
    """Compute Pearson correlations over each pair's common days.

    The result is NaN for pairs with fewer than `min_days` in common or with a constant series.
    """
    common_days = _find_common_days(left, right)
    count, sum_x, sum_y, sum_xx, sum_yy, sum_xy = np.zeros((6, len(left), len(right)))
    for start in range(0, len(common_days), _DAYS_PER_PRODUCT):
        days = common_days[start : start + _DAYS_PER_PRODUCT]
        (x, has_x), (y, has_y) = _build_return_matrix(left, days), _build_return_matrix(
            right, days
        )
        count += _masked_sums(has_x, has_y)
        sum_x += _masked_sums(x, has_y)
        sum_y += _masked_sums(y, has_x).T
        sum_xx += _masked_sums(x**2, has_y)
        sum_yy += _masked_sums(y**2, has_x).T
        sum_xy += x @ y.T

    with np.errstate(divide="ignore", invalid="ignore"):
        centred_xx = sum_xx - sum_x**2 / count
        centred_yy = sum_yy - sum_y**2 / count
        correlations = (sum_xy - sum_x * sum_y / count) / np.sqrt(
            centred_xx * centred_yy
        )
    correlations[count < min_days] = np.nan
    unstable = (centred_xx < _CANCELLATION * sum_xx) | (
        centred_yy < _CANCELLATION * sum_yy
    )
    unstable &= count >= min_days
    if unstable.any():
        (x, has_x), (y, has_y) = _build_return_matrix(
            left, common_days
        ), _build_return_matrix(right, common_days)
        for row in np.flatnonzero(unstable.any(axis=1)):
            column_mask = unstable[row]
            common_mask = has_x[row] * has_y[column_mask] > 0
            correlations[row, column_mask] = _centred_correlations(
                x[row], y[column_mask], common_mask
            )
    return correlations


def _masked_sums(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Sum each row of `values` under each row of `mask`, with a fast path for an all-ones mask."""
    return values.sum(axis=1, keepdims=True) if mask.all() else values @ mask.T


def _find_common_days(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Find the days on which a symbol in `left` and a different one in `right` have a return."""
    days, symbol_counts = np.unique(
        np.concatenate(left["days"].to_list()), return_counts=True
    )
    if left.index.equals(right.index):
        return days[symbol_counts > 1]
    return np.intersect1d(days, np.concatenate(right["days"].to_list()))


def _build_return_matrix(
    series: pd.DataFrame, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a zero-filled symbol-by-day return matrix and a 0/1 mask of the observed entries."""
    values, mask = np.zeros((2, len(series), len(days)))
    for row, (symbol_days, symbol_returns) in enumerate(
        zip(series["days"], series["values"])
    ):
        indices = np.searchsorted(days, symbol_days).clip(max=len(days) - 1)
        matched = days[indices] == symbol_days
        values[row, indices[matched]] = symbol_returns[matched]
        mask[row, indices[matched]] = 1
    return values, mask


def _centred_correlations(
    reference: np.ndarray, others: np.ndarray, common_mask: np.ndarray
) -> np.ndarray:
    """Correlate one series with several after mean-centring. Constant series give NaN."""

    def demean(values: np.ndarray) -> np.ndarray:
        masked = np.where(common_mask, values, np.nan)
        shifted = masked - np.nanmin(masked, axis=1, keepdims=True)
        return np.nan_to_num(shifted - np.nanmean(shifted, axis=1, keepdims=True))

    x, y = demean(reference), demean(others)
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
