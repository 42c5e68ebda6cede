"""Tests for data skew handling, using low thresholds to trigger hot-key logic on small tables."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, column, collect_sorted_tuples
from trendmill.operators.deliveries import build_revision_history
from trendmill.operators.skew import find_hot_keys, salted_join, with_running_total
from trendmill.queries import deliveries, outcomes, storage
from trendmill.sources.tables import read_table


@pytest.fixture(autouse=True)
def shuffles_as_for_large_tables(spark):
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture
def skewed(spark):
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )


def test_find_hot_keys_returns_only_keys_above_threshold(skewed):
    assert collect_sorted_tuples(
        find_hot_keys(skewed, ["key"], hot_rows=900), "_parts"
    ) == [(3,), (3,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(5000).selectExpr("id DIV 2 AS key", "id AS found")
    hot_keys_df = find_hot_keys(skewed, ["key"], hot_rows=20)
    joined_df = salted_join(skewed, lookup_df, ["key"], "id", how, hot_keys_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )

    partition_sizes = joined_df.rdd.glom().map(len).collect()
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_running_totals_accumulate_across_slices(spark):
    df = spark.range(1000).selectExpr("id", "id < 900 AS is_large")
    totals_df = with_running_total(df, "id", ["id"], ["is_large"])
    expected = [*accumulate(range(900)), *accumulate(range(900, 1000))]
    assert column(totals_df, "running_total", "id") == expected
    assert set(column(totals_df, "group_total", "id")) == {expected[899], expected[-1]}


def test_running_totals_are_unchanged_after_shuffle_output_loss(spark):
    totals_df = with_running_total(spark.range(1000), "id", ["id"]).select(
        "id", "running_total"
    )
    expected = sorted(totals_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted(totals_df.collect())
        == expected
        == list(enumerate(accumulate(range(1000))))
    )


@pytest.mark.parametrize("hot_rows", [1, 50])
def test_revision_history_merges_hot_key_versions_across_slices(
    spark, awkward_dir, hot_rows
):
    history_df = build_revision_history(
        read_table(spark, awkward_dir, "price_updates"), hot_rows
    )
    assert_matches_sql(history_df, deliveries.BAR_REVISION_HISTORY_SQL, awkward_dir)


def test_duplicate_updates_across_slices_collapse_to_one_version(spark, awkward_dir):
    first_df = (
        read_table(spark, awkward_dir, "price_updates")
        .dropna()
        .orderBy("update_id")
        .limit(1)
    )
    duplicates_df = first_df.withColumn(
        "update_id", F.explode(F.sequence(F.lit(1), F.lit(500)))
    )
    assert collect_sorted_tuples(
        build_revision_history(duplicates_df, 10),
        "version_no",
        "deliveries",
        "valid_to",
    ) == [(1, 500, None)]


def test_medians_and_row_numbers_match_sql_across_slices(spark, sample_dir):
    scorecard_df = outcomes.signal_scorecard(spark, sample_dir)
    assert_matches_sql(scorecard_df, outcomes.SIGNAL_SCORECARD_SQL, sample_dir)
    numbered_df = storage.write_clustered_history(spark, sample_dir)
    assert_matches_sql(numbered_df, storage.WRITE_CLUSTERED_HISTORY_SQL, sample_dir)
