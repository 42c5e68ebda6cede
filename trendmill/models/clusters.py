"""K-means clustering of symbols by price behaviour relative to their 20-day moving average."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.series import date_window
from trendmill.session import checkpoint_reliably

CLUSTERS = 4
MIN_ROWS = 60
FEATURE_COLUMNS = ("above_share", "flip_share", "rise_share")

# Retry with a different seed if a fit leaves more than this fraction of the variance unexplained.
_POOR_FIT_THRESHOLD = 0.5
_MAX_FIT_ATTEMPTS = 8


def compute_behaviour_features(
    prices: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Compute how often each symbol closes above `ma20`, crosses it, and has a rising `ma20`."""
    is_above = F.col("close_price") > F.col("ma20")
    moving_avg = F.col("ma20")
    daily_flags = prices.filter(moving_avg.isNotNull()).select(
        "stock_code",
        is_above.alias("above_share"),
        (is_above != F.lag(is_above).over(date_window())).alias("flip_share"),
        (moving_avg > F.lag(moving_avg).over(date_window())).alias("rise_share"),
    )
    return (
        daily_flags.groupBy("stock_code")
        .agg(
            *(F.avg(F.col(name).cast("int")).alias(name) for name in FEATURE_COLUMNS),
            F.count("*").alias("rows"),
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )


def cluster_symbols(symbols: DataFrame, n_clusters: int = CLUSTERS) -> DataFrame:
    """Add a zero-based k-means `cluster_id` to the output of `compute_behaviour_features`."""
    features = checkpoint_reliably(
        symbols.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))
    )
    n_distinct_points, total_sum_squares = features.agg(
        F.count_distinct(*FEATURE_COLUMNS),
        F.count("*") * sum(F.var_pop(name) for name in FEATURE_COLUMNS),
    ).first()
    n_clusters = min(n_clusters, n_distinct_points)
    if n_clusters < 2:
        return features.select(*symbols.columns, F.lit(0).alias("cluster_id"))
    return (
        _fit_kmeans(features, n_clusters, total_sum_squares)
        .transform(features)
        .drop("features")
    )


def _fit_kmeans(
    features: DataFrame, n_clusters: int, total_sum_squares: float
) -> KMeansModel:
    candidates = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster_id"
        ).fit(features)
        n_empty_clusters = n_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        cost = model.summary.trainingCost
        if not n_empty_clusters and cost <= _POOR_FIT_THRESHOLD * total_sum_squares:
            return model
        candidates.append((n_empty_clusters, cost, seed, model))
    return min(candidates)[-1]
