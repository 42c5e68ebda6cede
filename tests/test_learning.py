"""Tests for the trained models, using held-out rows or synthetic series with known ground truth."""

from datetime import date
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_bar_rows,
    bars,
    column,
    make_df,
    to_price,
    collect_sorted_tuples,
)
from trendmill.labels import DOWN, FLAT, TRENDS, UP
from trendmill.models import regimes
from trendmill.models.signal_outcomes import score_signals, train_outcome_model
from trendmill.models.suspects import score_anomalies
from trendmill.models.training import DEFAULT_TEST_START
from trendmill.models.trend_labels import predict_labels, train_label_model
from trendmill.queries import models
from trendmill.schemas import BAR_KEY, DAILY_PRICE, PRICE_UPDATES, SIGNAL_KEY
from trendmill.sources.tables import read_table


@pytest.fixture
def history(spark, sample_dir):
    return read_table(spark, sample_dir, "daily_price")


def overwrite_in_test_period(history_df, column_name, value):
    in_test_period = F.col("trade_date") >= DEFAULT_TEST_START
    return history_df.withColumn(
        column_name, F.when(in_test_period, value).otherwise(F.col(column_name))
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_outlook_matches_transition_matrix_power(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labelled_df = read_table(spark, data_dir, "daily_price").where(
        F.col("trend").isin(*TRENDS)
    )
    expected = []
    for code, rows in groupby(
        collect_sorted_tuples(labelled_df, *BAR_KEY, "trend"), key=lambda row: row[0]
    ):
        states = [TRENDS.index(row[2]) for row in rows]
        transition_counts = np.zeros((3, 3))
        for transition in pairwise(states):
            transition_counts[transition] += 1
        transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
        for days in (1, 5, 20):
            probs = np.linalg.matrix_power(
                transition_counts / transition_counts.sum(axis=1)[:, None], days
            )[states[-1]]
            approx_probs = (pytest.approx(prob, rel=1e-10, abs=0) for prob in probs)
            expected.append((code, days, TRENDS[states[-1]], *approx_probs))
    assert collect_sorted_tuples(models.trend_outlook(spark, data_dir)) == expected


def test_label_model_beats_rule_baseline_without_label_leakage(history, tmp_path):
    result = train_label_model(history, str(tmp_path / "first"))
    test_pdf = result.predictions.where("data_split = 'test'").toPandas()
    accuracy = (test_pdf.predicted_trend == test_pdf.stored_trend).mean()
    assert result.report["test_accuracy"] == pytest.approx(accuracy)
    assert accuracy > result.report["rule_test_accuracy"] + 0.05

    predictions = collect_sorted_tuples(result.predictions, *BAR_KEY, "predicted_trend")
    reloaded_df = predict_labels(history.drop("trend"), str(tmp_path / "first"))
    assert (
        collect_sorted_tuples(reloaded_df, *BAR_KEY, "predicted_trend") == predictions
    )
    modified_df = overwrite_in_test_period(history, "trend", FLAT)
    retrained = train_label_model(modified_df, str(tmp_path / "second"))
    assert (
        collect_sorted_tuples(retrained.predictions, *BAR_KEY, "predicted_trend")
        == predictions
    )


def test_outcome_model_is_calibrated_without_test_period_leakage(history, tmp_path):
    result = train_outcome_model(history, str(tmp_path / "first"))
    report = result.report
    assert report["train_log_loss"] < report["baseline_train_log_loss"]
    assert report["test_log_loss"] <= 1.03 * report["baseline_test_log_loss"]

    predictions = collect_sorted_tuples(result.predictions, *SIGNAL_KEY, "hit_chance")
    assert all(0 < row[-1] < 1 for row in predictions)
    reloaded_df = score_signals(history, str(tmp_path / "first"))
    assert collect_sorted_tuples(reloaded_df, *SIGNAL_KEY, "hit_chance") == predictions
    modified_df = overwrite_in_test_period(history, "close_price", to_price(1))
    retrained_df = train_outcome_model(
        modified_df, str(tmp_path / "second")
    ).predictions
    train_period_df = retrained_df.where(F.col("signal_date") < DEFAULT_TEST_START)
    assert collect_sorted_tuples(train_period_df, *SIGNAL_KEY, "hit_chance") == [
        row for row in predictions if row[1] < DEFAULT_TEST_START
    ]


def test_models_fall_back_without_training_data(spark, history, tmp_path):
    labels_df = train_label_model(
        bars(spark, A=range(1, 25)), str(tmp_path / "labels")
    ).predictions
    assert column(labels_df, "predicted_trend") == [FLAT] * 3 + [UP] * 2
    outcome_result = train_outcome_model(
        history, str(tmp_path / "outcomes"), date(2000, 1, 1)
    )
    assert collect_sorted_tuples(
        outcome_result.predictions.select("hit_chance").distinct()
    ) == [(0.5,)]


def test_synthetic_regimes_are_recovered_on_unseen_symbols(spark, monkeypatch):
    monkeypatch.setattr(regimes, "_SYMBOLS_AT_ONCE", 4)
    rng = np.random.default_rng(5)
    true_regimes = rng.integers(-1, 2, size=(24, 16)).repeat(40, axis=1)
    price_paths = 500 * np.exp(
        (0.01 * (true_regimes + rng.normal(size=true_regimes.shape))).cumsum(axis=1)
    )
    closes = [(f"S{i:02d}", path) for i, path in enumerate(price_paths)]
    scores_df = (
        regimes.compute_return_scores(bars(spark, **dict(closes[:18])))
        .coalesce(2)
        .cache()
    )
    first_fit, second_fit = (
        regimes.fit_regimes(scores_df, [initial_params])
        for initial_params in [(0.05, 0.995), (1.5, 0.9)]
    )
    np.testing.assert_allclose(
        first_fit.model.numbers(), second_fit.model.numbers(), atol=0.01
    )
    assert (
        first_fit.converged and second_fit.converged and first_fit.held_out_gain > 0.1
    )
    assert not regimes.fit_regimes(scores_df, max_passes=2).converged
    model = first_fit.model
    assert (
        model.drifts[0] < -0.5 and abs(model.drifts[1]) < 0.2 and model.drifts[2] > 0.5
    )

    unseen_df = regimes.label_regimes(
        regimes.compute_return_scores(bars(spark, **dict(closes[18:]))), model
    )
    predicted_regimes = [
        (DOWN, FLAT, UP).index(row[2]) - 1 for row in collect_sorted_tuples(unseen_df)
    ]
    assert np.mean(predicted_regimes == true_regimes[18:].ravel()) > 0.75


def test_regime_model_has_negligible_held_out_gain_on_noise(spark):
    price_paths = 500 * np.exp(
        np.random.default_rng(6).normal(0, 0.01, (20, 150)).cumsum(axis=1)
    )
    history_df = bars(
        spark, **{f"S{i:02d}": path for i, path in enumerate(price_paths)}
    )
    scores_df = regimes.compute_return_scores(history_df).coalesce(1).cache()
    assert regimes.fit_regimes(scores_df, max_passes=20).held_out_gain < 0.002


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_regime_probabilities_sum_to_one(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    regimes_pdf = models.hidden_trend_regimes(spark, data_dir).toPandas()
    assert len(regimes_pdf) == read_table(spark, data_dir, "daily_price").count()
    np.testing.assert_allclose(regimes_pdf[list(regimes.REGIMES)].sum(axis=1), 1)
    assert (
        set(regimes_pdf.regime) <= set(TRENDS)
        and not regimes_pdf.duplicated(list(BAR_KEY)).any()
    )


def test_flags_injected_anomalies_but_not_adjacent_rows(spark):
    closes = 100 * np.exp(np.random.default_rng(2).normal(0, 0.015, 90).cumsum())
    stored_rows = [
        row
        | {"high_price": to_price(close + 1), "low_price": to_price(close - 1)}
        | {"open_price": to_price(close)}
        | {"capacity": 1000, "volume": to_price(1000 * close), "trade_count": 20}
        for row, close in zip(make_bar_rows("A", closes), closes)
    ]
    anomalies = {
        30: {"close_price": stored_rows[30]["close_price"] * 10},
        40: {"close_price": to_price(0)},
        50: {
            "high_price": stored_rows[50]["low_price"],
            "low_price": stored_rows[50]["high_price"],
        },
        60: {"capacity": -1000},
        70: {"volume": to_price(closes[70])},
    }
    updates = [
        row | anomalies.get(i, {}) | {"stock_code": code, "update_id": id_offset + i}
        for code, id_offset in [("A", 0), ("NEW", 1000)]
        for i, row in enumerate(stored_rows)
    ]
    empty_update = {
        "update_id": -1,
        "stock_code": "A",
        "trade_date": stored_rows[0]["trade_date"],
    }
    updates_df = make_df(
        spark, [*updates, *updates[:3], empty_update, {"update_id": -2}], PRICE_UPDATES
    )

    scores_pdf = score_anomalies(
        make_df(spark, stored_rows, DAILY_PRICE), updates_df
    ).toPandas()
    assert len(scores_pdf) == len(updates) + 1
    assert sorted(scores_pdf.update_id[scores_pdf.is_suspect]) == [
        *anomalies,
        *(1000 + n for n in anomalies),
    ]


def test_anomaly_rate_is_low_on_sample_data(spark, sample_dir):
    assert (
        0
        < models.suspect_bar_scores(spark, sample_dir).toPandas().is_suspect.mean()
        < 0.02
    )
