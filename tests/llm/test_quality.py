"""Tests for the decision list and rule ensemble on synthetic ground truth and held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    held_out_accuracy,
    table,
    words,
)
from trendmill.llm import queries
from trendmill.llm.quality_classifier import (
    fit_rule_ensemble,
    fit_lasso_logistic,
    with_quality_scores,
)
from trendmill.llm.quality_rules import learn_rules, with_quality_verdicts
from trendmill.llm.tables import read_corpus_table
from trendmill.llm.text_statistics import Condition, labelled_sample, rule_mask
from trendmill.sources.tables import table_path


def planted(spark, count=240):
    """Build synthetic documents, labelled bad if they have symbols or both capitals and digits."""
    texts, labels = [], []
    for doc_id in range(count):
        is_upper, has_digits, has_symbols = doc_id % 2, doc_id // 2 % 2, doc_id % 7 == 0
        text = " ".join(
            word + "7" * has_digits + "#" * has_symbols for word in words(doc_id, 40)
        )
        texts.append(text.upper() if is_upper else text)
        labels.append((doc_id, int(not (has_symbols or is_upper and has_digits))))
    return documents(spark, texts), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return [
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    ]


def test_sequential_covering_recovers_known_threshold_and_conjunction(spark):
    docs, labels = planted(spark)
    rules = learn_rules(docs, labels.filter("doc_id < 160"))
    assert 2 <= len(rules) <= 3 and max(map(len, rules)) >= 2
    predictions = with_quality_verdicts(docs, rules).selectExpr(
        "doc_id", "int(kept) AS good"
    )
    assert held_out_accuracy(predictions, labels.filter("doc_id >= 160")) >= 0.97


def test_rules_generalize_to_held_out_documents(sample):
    docs, labels = sample
    result_df = with_quality_verdicts(
        docs, learn_rules(docs, labels.filter("doc_id % 3 > 0"))
    )
    predictions = result_df.filter("NOT base_failed").selectExpr(
        "doc_id", "int(kept) AS good"
    )
    assert held_out_accuracy(predictions, labels.filter("doc_id % 3 = 0")) >= 0.97


def test_random_or_missing_labels_produce_no_rules(sample):
    docs, labels = sample
    random_labels = docs.select(
        "doc_id", (F.xxhash64("text") % 5 != 0).cast("int").alias("quality")
    )
    assert learn_rules(docs, random_labels) == learn_rules(docs, labels.limit(0)) == []


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        (Condition("digit_share", True, 0.5),),
        (Condition("word_length", False, 2),),
    ]
    texts = [
        "0 1 2 3 4 5 6 7 8 9",
        "a b c d e f g h i j",
        "1 2 3",
        " ".join(words(1, 10)),
        None,
    ]
    assert collect_column_by_id(
        with_quality_verdicts(documents(spark, texts), rules), "rejected_by"
    ) == [
        "digit_share > 0.5",
        "word_length <= 2",
        "words <= 9",
        None,
        "words <= 9",
    ]


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(sample):
    docs, labels = sample
    sampled = labelled_sample(docs, labels, 50)
    assert len(sampled) == 50
    assert sampled.equals(
        labelled_sample(docs.union(docs).repartition(3), labels.union(labels), 50)
    )


def test_ensemble_is_sparse_and_spark_scores_match_fitted_model(spark):
    docs, labels = planted(spark)
    model = fit_rule_ensemble(docs, labels.filter("doc_id < 160"))
    assert 2 <= len(model.weights) <= 10 and " and " in str(model)
    scored = with_quality_scores(docs, model)
    predictions = scored.selectExpr("doc_id", "predicted AS good")
    assert held_out_accuracy(predictions, labels.filter("doc_id >= 160")) >= 0.97

    rows = labelled_sample(docs, labels)
    terms = (weight * rule_mask(rule, rows) for rule, weight in model.weights.items())
    probabilities = 1 / (1 + np.exp(-model.intercept - sum(terms)))
    assert sorted(collect_column_by_id(scored, "score")) == pytest.approx(
        sorted(probabilities)
    )


def test_lasso_satisfies_optimality_conditions():
    rng, penalty = np.random.default_rng(3), 0.01
    features = rng.random((2000, 25)) < 0.3
    labels = rng.random(2000) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1])
    )
    intercept, weights = fit_lasso_logistic(features, labels.astype(float), penalty)
    residuals = labels - 1 / (1 + np.exp(-intercept - features @ weights))
    gradients = residuals @ features / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradients[:2] == pytest.approx([penalty, -penalty], rel=0.05)
    assert (
        np.abs(gradients[2:]).max() < penalty and abs(residuals.mean()) < 0.05 * penalty
    )


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(0, 1), (1, 1), (2, None)], 0.75)]
)
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(spark, rows, score):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored = with_quality_scores(
        docs, fit_rule_ensemble(docs, table(spark, rows, LABELS_SCHEMA))
    )
    assert collect_column_by_id(scored, "score") == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, sample_dir, tmp_path):
    scores = queries.quality_scores(spark, sample_dir)
    predictions = scores.filter("held_out").selectExpr("doc_id", "predicted AS good")
    assert held_out_accuracy(predictions, sample[1]) >= 0.97

    flipped_labels = [
        row
        | {
            "quality": row["quality"]
            ^ (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        }
        for row in sample[1].toArrow().to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels), table_path(str(tmp_path), "labels")
    )
    pq.write_table(sample[0].toArrow(), table_path(str(tmp_path), "documents"))
    assert collect_column_by_id(
        queries.quality_scores(spark, str(tmp_path)), "score"
    ) == collect_column_by_id(scores, "score")
