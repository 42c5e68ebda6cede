"""Queries that train models on price history or measure similarity between symbols."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.models import clusters, comovement, outlook, patterns, regimes, suspects
from trendmill.models.signal_outcomes import train_outcome_model
from trendmill.models.trend_labels import train_label_model
from trendmill.operators.averages import with_ma20
from trendmill.schemas import BAR_KEY, SIGNAL_KEY
from trendmill.session import new_scratch_path
from trendmill.sources.tables import read_table


def _read_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_price")


def trend_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's trend probabilities 1, 5 and 20 days ahead from its label history."""
    return outlook.trend_outlook(_read_price_history(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of correlated symbols, whose signals are therefore not independent."""
    return comovement.find_comovement_groups(_read_price_history(spark, data_dir))


def similar_chart_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five nearest neighbours by its last 20 days of prices relative to MA20."""
    return patterns.find_nearest_patterns(
        patterns.extract_chart_patterns(with_ma20(_read_price_history(spark, data_dir)))
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters, ranging from steadily trending to choppy."""
    return clusters.cluster_symbols(
        clusters.compute_behaviour_features(
            with_ma20(_read_price_history(spark, data_dir))
        )
    )


def trend_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of the stored trend labels, and return a prediction for every day."""
    training_result = train_label_model(
        _read_price_history(spark, data_dir), new_scratch_path(spark, "label_model")
    )
    return training_result.predictions.select(
        *BAR_KEY, "stored_trend", "data_split", "predicted_trend"
    )


def signal_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a signal outcome model, and return each signal's 20-day hit probability."""
    model_path = new_scratch_path(spark, "outcome_model")
    training_result = train_outcome_model(
        _read_price_history(spark, data_dir), model_path
    )
    return training_result.predictions.select(
        *SIGNAL_KEY, "hit", "data_split", "hit_chance"
    )


def hidden_trend_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily probabilities of rising, sideways and falling regimes from returns alone."""
    return regimes.detect_regimes(_read_price_history(spark, data_dir))


def suspect_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score price updates for anomalies against their symbol's history and flag likely errors."""
    updates = read_table(spark, data_dir, "price_updates")
    return suspects.score_anomalies(_read_price_history(spark, data_dir), updates)
