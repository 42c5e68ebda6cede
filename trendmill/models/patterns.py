"""Find the symbols with the most similar recent deviations from their 20-day moving average.

Patterns are partitioned into Voronoi cells around pivots. Each query first searches its own cell to
bound the distance to its neighbours, and then every cell whose boundary is within the search
radius. The boundary test follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using
MapReduce" (2012). Within a cell, a task clusters the patterns into small balls of a fixed target
size, and compares each query only with the balls within its search radius.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.series import relative_change
from trendmill.models.returns import collect_series
from trendmill.operators.keyed import top_n_per_key
from trendmill.operators.skew import salted_join
from trendmill.operators.trend import get_latest_window
from trendmill.session import checkpoint_reliably, register_module_by_value

register_module_by_value(__name__)

PATTERN_ROWS = 20
NEIGHBOURS = 5

# Scales the radius used to search other cells; the factor is squared for balls.
# 1 gives an exact search; 0.5 gives about 97% recall.
SEARCH_RADIUS_FACTOR = 0.5

PATTERNS_PER_BALL = 32

# Cells with more patterns than this are split into shards.
PATTERNS_PER_SHARD = 16_000

_MATMUL_BATCH_ROWS = 500


def extract_chart_patterns(prices: DataFrame, length: int = PATTERN_ROWS) -> DataFrame:
    """Return each symbol's latest `length` deviations of the close from `ma20`, oldest first.

    Symbols with too few values are dropped.
    """
    deviation = relative_change("close_price", "ma20")
    latest_window = get_latest_window(
        prices.withColumn("deviation", deviation), "deviation", length
    )
    series = collect_series(latest_window, "deviation").where(
        F.size("values") == length
    )
    return series.select("stock_code", F.col("values").alias("pattern"))


def find_nearest_patterns(
    patterns: DataFrame,
    k: int = NEIGHBOURS,
    reach: float = SEARCH_RADIUS_FACTOR,
    shard_size: int = PATTERNS_PER_SHARD,
) -> DataFrame:
    """Find each symbol's `k` nearest neighbours by `pattern`, with their exact distances.

    Identical patterns are deduplicated into one query. Their symbols are also interchangeable as
    neighbours, so keeping `k + 1` of them as candidates gives every symbol a complete result.
    """
    patterns = checkpoint_reliably(patterns)
    search_k = k + 1
    pivot_index = _PivotIndex(patterns)
    capped_patterns = top_n_per_key(
        patterns, ["pattern"], ["stock_code"], search_k, "copy_no"
    )
    candidates = checkpoint_reliably(
        capped_patterns.withColumn("cell", pivot_index.own())
    )
    queries = candidates.where("copy_no = 1").withColumnRenamed("stock_code", "seeker")

    def search(cell_queries: DataFrame) -> DataFrame:
        return _search_cells(cell_queries, candidates, search_k, reach**2, shard_size)

    local_matches = search(queries.withColumn("radius", F.lit(math.inf)))
    local_matches = checkpoint_reliably(
        _select_top_neighbours(local_matches, "seeker", search_k)
    )
    radii = local_matches.where(F.col("place") == search_k).select("seeker", "distance")
    cross_cell_queries = (
        queries.join(radii, "seeker", "left")
        .withColumn("radius", F.least("distance", pivot_index.pivot_distance(search_k)))
        .withColumn(
            "cell", F.explode(pivot_index.others_within(F.col("radius") * reach))
        )
    )
    matches = local_matches.drop("place").union(
        search(checkpoint_reliably(cross_cell_queries))
    )

    top_matches = _select_top_neighbours(matches, "seeker", search_k).join(
        queries, "seeker"
    )
    neighbours = salted_join(patterns, top_matches, ["pattern"], spread_by="stock_code")
    return _select_top_neighbours(
        neighbours.where("neighbour_code <> stock_code"), "stock_code", k
    ).select("stock_code", "place", "neighbour_code", "distance")


class _PivotIndex:
    """A Voronoi index over hash-sampled pivots, with about as many cells as balls per cell.

    The pivots are broadcast. They would take under 30 MB even for a trillion patterns.
    """

    def __init__(self, patterns: DataFrame):
        num_pivots = math.isqrt(patterns.count() // PATTERNS_PER_BALL) + 1
        sample = (
            patterns.select("pattern")
            .distinct()
            .orderBy(F.xxhash64("pattern"))
            .take(num_pivots)
        )
        pivots = np.array([row.pattern for row in sample])
        self._pivots = patterns.sparkSession.sparkContext.broadcast(pivots)

    def own(self) -> Column:
        """Return the cell ID of the pivot nearest to `pattern`."""

        @F.pandas_udf("int")
        def find_nearest_pivot(pattern: pd.Series) -> pd.Series:
            sq_distances = (
                _squared_distances(batch, self._pivots.value)
                for batch in _parts(pattern)
            )
            return pd.Series(
                np.concatenate([batch.argmin(axis=1) for batch in sq_distances])
            )

        return find_nearest_pivot("pattern")

    def pivot_distance(self, k: int) -> Column:
        """Return the distance to the `k`-th nearest pivot, or infinity if there are too few.

        Pivots are patterns too, so this radius covers `k` patterns even if `cell` has fewer.
        """

        @F.pandas_udf("double")
        def compute_kth_distance(pattern: pd.Series) -> pd.Series:
            if len(self._pivots.value) < k:
                return pd.Series(math.inf, pattern.index)
            sq_distances = (
                _squared_distances(batch, self._pivots.value)
                for batch in _parts(pattern)
            )
            kth_sq_distances = [
                np.partition(batch, k - 1)[:, k - 1] for batch in sq_distances
            ]
            return pd.Series(np.sqrt(np.concatenate(kth_sq_distances)))

        return compute_kth_distance("pattern")

    def others_within(self, radius: Column) -> Column:
        """Return the other cells whose boundary with the pattern's `cell` is within `radius`."""

        @F.pandas_udf("array<int>")
        def find_nearby_cells(
            pattern: pd.Series, cell: pd.Series, reach: pd.Series
        ) -> pd.Series:
            pivots, nearby_cells = self._pivots.value, []
            for points, cell_ids, radii in zip(
                _parts(pattern), _parts(cell), _parts(reach)
            ):
                sq_distances = _squared_distances(points, pivots)
                excess = sq_distances - sq_distances.min(axis=1, keepdims=True)
                pivot_distances = (
                    np.sqrt(_squared_distances(pivots[cell_ids], pivots))
                    + np.finfo(float).eps
                )
                within_radius = excess <= 2 * pivot_distances * radii[:, None]
                within_radius[np.arange(len(cell_ids)), cell_ids] = False
                nearby_cells.extend(
                    np.flatnonzero(row).astype("int32") for row in within_radius
                )
            return pd.Series(nearby_cells)

        return find_nearby_cells("pattern", "cell", radius)


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, reach: float, shard_size: int
) -> DataFrame:
    """Find the nearest candidates in each queried cell.

    A cell's candidates and queries are both hash-partitioned into shards, and each task gets one
    shard of each. This bounds the task size when either side is skewed.
    """

    def count_shards(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / shard_size).alias(alias))

    shard_counts = F.broadcast(
        count_shards(queries, "visitors").join(
            count_shards(candidates, "residents"), "cell"
        )
    )

    def assign_shards(
        df: DataFrame, key: str, shard_column: str, replica_column: str
    ) -> DataFrame:
        return (
            df.join(shard_counts, "cell")
            .withColumn(shard_column, F.pmod(F.xxhash64(key), shard_column))
            .withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1)),
            )
        )

    def search_shard(shard: pd.DataFrame) -> pd.DataFrame:
        is_query = shard["seeker"].notna()
        return _search_shard(shard[is_query], shard[~is_query], k, reach)

    sharded_candidates = assign_shards(
        candidates.drop("copy_no"), "stock_code", "residents", "visitors"
    )
    queries = queries.select("cell", "seeker", "pattern", "radius")
    return (
        assign_shards(queries, "seeker", "visitors", "residents")
        .unionByName(sharded_candidates, allowMissingColumns=True)
        .groupBy("cell", "visitors", "residents")
        .applyInPandas(
            search_shard, "seeker string, neighbour_code string, distance double"
        )
    )


def _select_top_neighbours(matches: DataFrame, key: str, k: int) -> DataFrame:
    return top_n_per_key(matches, [key], ["distance", "neighbour_code"], k, "place")


def _search_shard(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int, reach: float
) -> pd.DataFrame:
    """Search each query's nearest ball, then those within `reach` times its shrinking radius."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    query_points = np.stack(queries["pattern"])
    candidate_points = np.stack(candidates["pattern"])
    centroids, balls = _build_ball_index(candidate_points)
    centroid_distances = np.sqrt(_squared_distances(centroids, query_points))
    nearest_ball = centroid_distances.argmin(axis=0)
    radius = queries["radius"].to_numpy(copy=True)
    sq_distances = np.full((len(query_points), k), np.inf)
    nearest = np.zeros((len(query_points), k), int)

    def update_neighbours(rows: np.ndarray, ball: np.ndarray) -> None:
        merged_sq_distances = np.hstack(
            [
                sq_distances[rows],
                _squared_distances(query_points[rows], candidate_points[ball]),
            ]
        )
        merged_indices = np.hstack([nearest[rows], np.tile(ball, (len(rows), 1))])
        top_k = (
            np.arange(len(rows))[:, None],
            np.argpartition(merged_sq_distances, k - 1)[:, :k],
        )
        sq_distances[rows], nearest[rows] = (
            merged_sq_distances[top_k],
            merged_indices[top_k],
        )
        radius[rows] = np.minimum(radius[rows], np.sqrt(sq_distances[rows].max(axis=1)))

    for ball_id, ball in enumerate(balls):
        update_neighbours(np.flatnonzero(nearest_ball == ball_id), ball)
    for ball_id, ball in enumerate(balls):
        lower_bounds = (
            centroid_distances[ball_id]
            - np.linalg.norm(candidate_points[ball] - centroids[ball_id], axis=1).max()
        )
        update_neighbours(
            np.flatnonzero(
                (nearest_ball != ball_id) & (lower_bounds <= reach * radius)
            ),
            ball,
        )
    query_indices = np.nonzero(sq_distances < np.inf)[0]
    neighbour_indices = nearest[sq_distances < np.inf]
    return pd.DataFrame(
        {
            "seeker": queries["seeker"].to_numpy()[query_indices],
            "neighbour_code": candidates["stock_code"].to_numpy()[neighbour_indices],
            "distance": np.linalg.norm(
                query_points[query_indices] - candidate_points[neighbour_indices],
                axis=1,
            ),
        }
    )


def _build_ball_index(points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the centroids and member indices of small clusters from three k-means iterations."""
    centroids = points[np.argsort(points[:, -1])[::PATTERNS_PER_BALL]]
    for _ in range(3):
        clusters = pd.DataFrame(points).groupby(
            _squared_distances(points, centroids).argmin(axis=1)
        )
        centroids = clusters.mean().to_numpy()
    return centroids, [members for _, members in sorted(clusters.indices.items())]


def _parts(values: pd.Series) -> list[np.ndarray]:
    return np.array_split(np.stack(values), math.ceil(len(values) / _MATMUL_BATCH_ROWS))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_norm_sums = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return (sq_norm_sums - 2 * left @ right.T).clip(min=0)
