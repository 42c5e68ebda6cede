"""Shared helpers for the supervised models: the time-based split and training artifacts.

A run writes `model`, `predictions` and `report` to a location that must not already contain them.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.series import DATE_WINDOW_SQL
from trendmill.sources.tables import read_parquet

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
DEFAULT_TEST_START = date(2025, 7, 1)

# Magnitude of a typical daily return, used to normalize return features.
_DAILY_RETURN_SCALE = 0.03


@dataclass(frozen=True)
class TrainingResult:
    """A training run's saved predictions and the metrics comparing them with a baseline."""

    predictions: DataFrame
    report: dict[str, float | None]


def _relative_close_feature(base_price: str, lag_rows: int) -> Column:
    """Return the close's change relative to a price from `lag_rows` ago, scaled to [-1, 1].

    The bounded scale limits the influence of bad prices. A missing price counts as no change.
    """
    change = f"try_divide(double(close_price), double({base_price})) - 1"
    return F.expr(
        f"zeroifnull(tanh(({change}) / ({_DAILY_RETURN_SCALE} * sqrt({lag_rows}))))"
    )


def momentum_feature(lag_rows: int) -> Column:
    """Return the scaled change in the close over the last `lag_rows` rows."""
    return _relative_close_feature(
        f"lag(close_price, {lag_rows}) OVER ({DATE_WINDOW_SQL})", lag_rows
    )


def ma_deviation_feature() -> Column:
    """Return the close's scaled deviation from `ma20`, which lags it by about ten rows."""
    return _relative_close_feature("ma20", 10)


def fit_and_save(
    estimator: LogisticRegression, examples: DataFrame, location: str
) -> LogisticRegressionModel:
    """Fit, save and reload the model, so the result matches what later runs will load."""
    estimator.fit(examples).save(f"{location}/model")
    return load_model(location)


def save_predictions(
    location: str, predictions: DataFrame, **metrics: Column
) -> TrainingResult:
    """Save the predictions and a one-line JSON report of metrics aggregated over them."""
    spark = predictions.sparkSession
    predictions.write.parquet(f"{location}/predictions")
    stored = read_parquet(spark, f"{location}/predictions", predictions.schema)
    metrics_df = stored.agg(*(metric.alias(name) for name, metric in metrics.items()))
    metrics_df.write.json(f"{location}/report")
    report = spark.read.json(f"{location}/report", metrics_df.schema).first().asDict()
    log.info("trained %s: %s", location, report)
    return TrainingResult(stored, report)


def load_model(location: str) -> LogisticRegressionModel:
    """Load the model saved by a training run."""
    return LogisticRegressionModel.load(f"{location}/model")
