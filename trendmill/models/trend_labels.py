"""A classifier trained on the stored trend labels to impute labels for unlabelled days."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.labels import DOWN, TRENDS, UP
from trendmill.models.training import (
    DEFAULT_TEST_START,
    TEST,
    TRAIN,
    TrainingResult,
    fit_and_save,
    load_model,
    momentum_feature,
    save_predictions,
    ma_deviation_feature,
)
from trendmill.operators.averages import with_ma20
from trendmill.operators.trend import with_trend
from trendmill.schemas import BAR_KEY
from trendmill.session import written

MOMENTUM_ROWS = (1, 2, 3, 5, 8, 12, 19)


def train_label_model(
    bars: DataFrame, location: str, test_start: date = DEFAULT_TEST_START
) -> TrainingResult:
    """Fit one model on the labels before `test_start`, and label every row that has `ma20`.

    The report compares its test accuracy with the rule-based baseline. If the training set has
    fewer than two classes, predictions fall back to the trend rule and no model is saved.
    """
    stored_trend = F.col("stored_trend")
    split = F.col("data_split")
    time_split = F.when(F.col("trade_date") < test_start, TRAIN).otherwise(TEST)
    assigned_split = F.when(stored_trend.isin(*TRENDS), time_split).otherwise(
        "unlabelled"
    )
    examples = written(_with_features(bars).withColumn("data_split", assigned_split))
    model = _fit(examples.filter(split == TRAIN), location)

    def accuracy(prediction_col: str) -> Column:
        return F.avg(
            F.when(split == TEST, (F.col(prediction_col) == stored_trend).cast("int"))
        )

    return save_predictions(
        location,
        _predict(model, examples),
        train_rows=F.count_if(split == TRAIN),
        test_rows=F.count_if(split == TEST),
        test_accuracy=accuracy("predicted_trend"),
        rule_test_accuracy=accuracy("rule_trend"),
    )


def predict_labels(bars: DataFrame, location: str) -> DataFrame:
    """Predict trend labels from closes alone, using the model saved at `location`."""
    examples = _with_features(bars.withColumn("trend", F.lit(None)))
    return _predict(load_model(location), examples).select(*BAR_KEY, "predicted_trend")


def _with_features(bars: DataFrame) -> DataFrame:
    """Build momentum, `ma20` deviation and rule-based trend features without look-ahead."""
    closes = bars.select(*BAR_KEY, "close_price", F.col("trend").alias("stored_trend"))
    features = [
        *(momentum_feature(lag_rows) for lag_rows in MOMENTUM_ROWS),
        ma_deviation_feature(),
        (F.col("rule_trend") == UP).cast("double"),
        (F.col("rule_trend") == DOWN).cast("double"),
    ]
    return (
        with_trend(with_ma20(closes))
        .withColumnRenamed("trend", "rule_trend")
        .select(
            *BAR_KEY, "stored_trend", "rule_trend", F.array(*features).alias("features")
        )
        .filter("rule_trend IS NOT NULL")
    )


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("features")))


def _fit(examples: DataFrame, location: str) -> LogisticRegressionModel | None:
    if examples.select("stored_trend").distinct().count() < 2:
        return None
    label = F.array_position(F.lit(list(TRENDS)), F.col("stored_trend")) - 1
    estimator = LogisticRegression(
        family="multinomial",
        tol=1e-3,
        regParam=1e-5,
        probabilityCol="",
        rawPredictionCol="",
    )
    return fit_and_save(
        estimator, _vectorize_features(examples).withColumn("label", label), location
    )


def _predict(model: LogisticRegressionModel | None, examples: DataFrame) -> DataFrame:
    if model is None:
        return examples.withColumn("predicted_trend", F.col("rule_trend")).drop(
            "features"
        )
    label = F.get(F.lit(list(TRENDS)), F.col("prediction").cast("int"))
    scored = model.transform(_vectorize_features(examples))
    return scored.withColumn("predicted_trend", label).drop("features", "prediction")
