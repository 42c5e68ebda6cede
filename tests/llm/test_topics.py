"""Tests for topic assignment against known subjects. All texts are synthetic."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_text,
    table,
    words,
)
from trendmill.llm.topics import with_topics, build_tfidf_vectors
from trendmill.session import written

SUBJECT_SIZES = 400, 200, 100, 50


@pytest.fixture(scope="module")
def planted(spark):
    """Build a labeled corpus of two languages with four subjects each.

    Two thirds of each document's words come from its language's shared vocabulary.
    """
    rng, rows = random.Random(1), []
    for language in ("en", None):
        common_words = words(f"{language}", 150)
        for subject, size in enumerate(SUBJECT_SIZES):
            subject_words = words(f"{language}/{subject}", 60)
            for _ in range(size):
                text = " ".join(
                    rng.choices(common_words, k=80) + rng.choices(subject_words, k=40)
                )
                rows.append((len(rows), text, language, subject))
    return table(spark, rows, "doc_id long, text string, lang string, subject long")


def assign_topics(docs, **options):
    vectorized_df = written(docs.withColumn("words", build_tfidf_vectors(docs)))
    return collect_column_by_id(with_topics(vectorized_df, "words", **options), "topic")


def test_topics_match_known_subjects_per_language(planted):
    assert assign_topics(planted, topics=4) == collect_column_by_id(planted, "subject")


def test_assignment_is_independent_of_partitioning_with_more_topics_than_subjects(
    planted,
):
    assert assign_topics(planted.repartition(7), topics=9) == assign_topics(
        planted, topics=9
    )


def test_edge_case_texts_have_no_topic_and_long_text_is_not_truncated(spark):
    first = generate_text("first")
    second = generate_text("second")
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *[first] * 3, second, "." * 3_000_000 + second]
    )
    assert assign_topics(docs.drop("lang")) == [None] * len(EDGE_CASE_TEXTS) + [
        0,
        0,
        0,
        1,
        1,
    ]


def test_empty_input_returns_no_topics(planted):
    assert assign_topics(planted.limit(0)) == []
