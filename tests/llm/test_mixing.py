"""Tests that raking satisfies its invariants and sampling follows the fitted probabilities."""

from collections import Counter
from itertools import product

import pytest

from tests.llm.support import collect_column_by_id, documents, table
from trendmill.llm import mixing
from trendmill.llm.mixing import (
    MixConfig,
    calibrate,
    with_mixing_profile,
    with_selection,
)

PROFILES_SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


def corpus(spark, sizes):
    """Build ten-token documents, with `sizes` giving the count per (source, language, topic)."""
    cells = [cell for cell, size in sizes.items() for _ in range(size)]
    return table(
        spark,
        [(doc_id, *cell, 10) for doc_id, cell in enumerate(cells)],
        PROFILES_SCHEMA,
    )


def sum_tokens_by(rows, column, weight_col="probability"):
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * row[weight_col]
    return dict(totals)


def test_probabilities_and_sample_match_all_three_target_marginals(spark):
    cells = product(["web", "books", None], ["en", "fr"], ["art", "law"])
    sizes = {
        cell: 400 + 370 * (n * 7 % 5) + 4000 * (n < 2) for n, cell in enumerate(cells)
    }
    targets = {
        "source": {"web": 2, "books": 1, None: 1},
        "lang": {"en": 0.7, "fr": 0.3},
        "topic": {"art": 1, "law": 1},
    }
    rows = with_selection(
        corpus(spark, sizes), MixConfig(targets, 0.3, tolerance=1e-9)
    ).collect()
    budget = 3 * sum(sizes.values())
    for column, weights in targets.items():
        expected = {
            key: budget * weight / sum(weights.values())
            for key, weight in weights.items()
        }
        assert sum_tokens_by(rows, column) == pytest.approx(expected)
        assert sum_tokens_by(rows, column, "selected") == pytest.approx(
            expected, rel=0.06
        )

    probabilities = {
        (row.source, row.lang): row.probability for row in rows if row.topic == "art"
    }
    ratios = [
        probabilities[source, "en"] / probabilities[source, "fr"]
        for source in targets["source"]
    ]
    assert ratios == pytest.approx(ratios[:1] * 3)


def test_fully_samples_scarce_source_and_excludes_unlisted_source(spark):
    sizes = {"large": 150, "middle": 45, "small": 5, "unlisted": 30}
    docs = corpus(
        spark, {(source, "en", "art"): size for source, size in sizes.items()}
    )
    config = MixConfig(
        {"source": {"large": 3, "middle": 2, "small": 5, "absent": 9}}, tolerance=1e-9
    )
    actual = sum_tokens_by(with_selection(docs, config).collect(), "source")
    assert actual == pytest.approx(
        {"large": 570, "middle": 380, "small": 50, "unlisted": 0}
    )


def test_exponent_smooths_observed_distribution(spark):
    docs = corpus(spark, {("a", "en", None): 90, ("b", "en", None): 10})
    actual = sum_tokens_by(
        with_selection(docs, MixConfig(token_share=0.2)).collect(), "source"
    )
    assert actual == pytest.approx({"a": 150, "b": 50})


def test_contradictory_targets_are_reported(spark):
    docs = corpus(spark, {("a", "en", "art"): 50, ("b", "fr", "art"): 50})
    config = MixConfig(
        {"source": {"a": 1, "b": 1}, "lang": {"en": 3, "fr": 1}}, max_sweeps=20
    )
    with pytest.warns(UserWarning, match="after 20 sweeps, a marginal is off by 50"):
        result_df = with_selection(docs, config)
    assert set(collect_column_by_id(result_df, "probability")) == {0.25, 0.75}
    assert set(collect_column_by_id(result_df, "target_gap")) == {0.5}


def test_raking_with_provided_topics_and_counts_matches_reference(spark):
    cells = list(product("abc", ["en", "fr"], ["art", "law"]))
    sizes = {cell: 3 + i * 7 % 11 for i, cell in enumerate(cells)}
    factors = dict.fromkeys(cells, 1.0)
    budget = sum(sizes.values()) / 2
    for _, (column, exponent) in product(range(300), enumerate([0.5, 0.7, 0.7])):
        observed, sampled = Counter(), Counter()
        for cell, size in sizes.items():
            observed[cell[column]] += size
            sampled[cell[column]] += size * min(factors[cell], 1)
        for cell in cells:
            share = observed[cell[column]] ** exponent / sum(
                n**exponent for n in observed.values()
            )
            factors[cell] *= budget * share / sampled[cell[column]]
    rows = with_selection(
        with_mixing_profile(corpus(spark, sizes)), MixConfig(tolerance=1e-9)
    ).collect()
    assert {row[1:4]: row.probability for row in rows} == pytest.approx(factors)


def test_sampling_is_independent_of_partitioning_and_join_strategy(spark):
    cells = product("ab", ["en", None], ["art"])
    docs = corpus(spark, dict(zip(cells, [60, 20, 14, 6])))
    config = MixConfig({"source": 0.5, "lang": 0.5}, tolerance=0.02)
    broadcast = with_selection(docs, config)
    salted = with_selection(docs.repartition(5), config, 0, 3)
    assert collect_column_by_id(salted, "probability") == pytest.approx(
        collect_column_by_id(broadcast, "probability")
    )
    assert collect_column_by_id(salted, "selected") == collect_column_by_id(
        broadcast, "selected"
    )


def test_many_sources_are_raked_on_executors_and_only_strata_are_limited(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_STRATA", 2)
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id",
        "id % 30000 AS source",
        "if(id < 30000, 'fr', 'en') AS lang",
        "id % 7 AS topic",
        "10 + id % 11 AS n_tokens",
    )
    rows = with_selection(docs, MixConfig({"source": 0.0, "lang": 0.0}, 0.2)).collect()
    budget = 0.2 * sum(row.n_tokens for row in rows)
    assert list(sum_tokens_by(rows, "source").values()) == pytest.approx(
        [budget / 30_000] * 30_000
    )
    assert list(sum_tokens_by(rows, "lang").values()) == pytest.approx(
        [budget / 2] * 2, rel=1e-4
    )
    with pytest.raises(ValueError, match="at most 2 combinations"):
        calibrate(docs, MixConfig())


def test_profile_counts_model_tokens_and_zero_token_texts_are_not_sampled(spark):
    texts = ["zebras gallop zebras", "zebras", "a b c", "", None]
    docs = documents(spark, texts).selectExpr("*", "'own' AS n_pretokens")
    profiled = with_mixing_profile(
        docs, piece_scores={"▁zebra": -1, "s": -1, "▁gallop": -1}
    )
    first, second, *others = collect_column_by_id(profiled, "topic")
    assert first == second is not None and others == [None] * 3
    assert collect_column_by_id(profiled, "n_tokens") == [5, 2, 6, 0, 0]
    assert collect_column_by_id(profiled, "n_pretokens") == ["own"] * 5
    assert collect_column_by_id(
        with_selection(profiled, MixConfig(token_share=1)), "selected"
    ) == [1, 1, 1, 0, 0]


def test_edge_case_rows_without_topic_preserve_input_columns(spark):
    extra_columns = ["language", "vector", "stratum", "others", "level", "cells"]
    # Simulate corrupt data with invalid UTF-8 bytes.
    values_sql = "(1, 'a b', 'en'), (1, 'a b', 'en'), (2, string(X'61FF20C3'), NULL), (NULL, NULL, NULL)"
    docs = spark.sql(
        f"SELECT *, lang AS source FROM VALUES {values_sql} AS docs(doc_id, text, lang)"
    )
    docs = docs.selectExpr("*", *(f"'own' AS {name}" for name in extra_columns))
    rows = with_selection(with_mixing_profile(docs), MixConfig(token_share=1)).collect()
    assert Counter((row.doc_id, row.selected) for row in rows) == {
        (1, True): 2,
        (2, True): 1,
        (None, False): 1,
    }
    assert {row[name] for row in rows for name in extra_columns} == {"own"}
    assert with_selection(with_mixing_profile(docs.limit(0))).isEmpty()
