"""Predict the probability that a signal is correct after a fixed number of trading days."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.numbers import clamp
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
from trendmill.operators.outcomes import compute_signal_forward_returns, is_buy
from trendmill.schemas import SIGNAL_KEY
from trendmill.session import checkpoint_reliably

HORIZON = 20
MOMENTUM_ROWS = (1, 5, 20, 60)

# Outcomes are mostly noise, so regularisation shrinks the weights toward zero until the training
# set is well above these sizes. Months are counted separately from signals, because signals in the
# same month are correlated through the market return.
_PRIOR_SIGNALS = 200
_PRIOR_MONTHS = 20

# Round probabilities to hide floating-point noise from the summation order across training tasks.
_DECIMAL_PLACES = 8


def train_outcome_model(
    bars: DataFrame, location: str, test_start: date = DEFAULT_TEST_START
) -> TrainingResult:
    """Fit on the signals whose outcome was known before `test_start`, and score every signal.

    The report compares the model's log loss with a baseline that always predicts the training hit
    rate. If the training set lacks either class, every probability is 0.5 and no model is saved.
    """
    hit, split = F.col("hit"), F.col("data_split")
    split_assignment = (
        F.when(hit.isNull(), "unscored")
        .when(F.col("exit_date") < test_start, TRAIN)
        .when(F.col("signal_date") >= test_start, TEST)
        .otherwise("overlap")
    )
    examples = checkpoint_reliably(
        _with_features(bars).withColumn("data_split", split_assignment)
    )
    training = examples.filter(split == TRAIN).withColumn("label", hit.cast("double"))
    num_signals, num_months, hit_rate = training.agg(
        F.count("*"), F.count_distinct(F.trunc("signal_date", "month")), F.avg("label")
    ).first()
    model = None
    if num_signals and 0 < hit_rate < 1:
        estimator = LogisticRegression(
            regParam=_PRIOR_SIGNALS / num_signals + _PRIOR_MONTHS / num_months
        )
        model = fit_and_save(estimator, training, location)

    def log_loss(probability: Column, split_name: str) -> Column:
        return F.avg(
            F.when(
                split == split_name,
                -F.log(F.when(hit, probability).otherwise(1 - probability)),
            )
        )

    baseline = F.lit(hit_rate).cast("double")
    return save_predictions(
        location,
        _score(model, examples),
        train_log_loss=log_loss(F.col("hit_chance"), TRAIN),
        baseline_train_log_loss=log_loss(baseline, TRAIN),
        test_log_loss=log_loss(F.col("hit_chance"), TEST),
        baseline_test_log_loss=log_loss(baseline, TEST),
    )


def score_signals(bars: DataFrame, location: str) -> DataFrame:
    """Predict `hit_chance` for each signal in `bars` using the model saved at `location`."""
    return _score(load_model(location), _with_features(bars))


def _with_features(bars: DataFrame) -> DataFrame:
    """Build features from the signal type and direction-adjusted price moves as of its date.

    The buy/sell side is excluded, because the model would only learn past market drift from it.
    """
    price_features = {
        f"_move{lookback}": momentum_feature(lookback) for lookback in MOMENTUM_ROWS
    }
    price_features["_stretch"] = ma_deviation_feature()
    direction = F.when(is_buy(), 1.0).otherwise(-1.0)
    features = F.array(
        F.col("tolerance_days").isNull().cast("double"),
        F.zeroifnull("tolerance_days").cast("double"),
        *(direction * F.col(name) for name in price_features),
    )
    return compute_signal_forward_returns(
        with_ma20(bars).withColumns(price_features), [HORIZON]
    ).select(
        *SIGNAL_KEY, "exit_date", "hit", array_to_vector(features).alias("features")
    )


def _score(model: LogisticRegressionModel | None, examples: DataFrame) -> DataFrame:
    if model is None:
        return examples.withColumn("hit_chance", F.lit(0.5)).drop("features")
    epsilon = 10.0**-_DECIMAL_PLACES
    probability = clamp(
        F.round(vector_to_array(F.col("probability"))[1], _DECIMAL_PLACES),
        epsilon,
        1 - epsilon,
    )
    scored = model.transform(examples).select(
        *examples.columns, probability.alias("hit_chance")
    )
    return scored.drop("features")
