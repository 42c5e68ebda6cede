"""Tests for Spark SQL access to the live price table and the five table-valued functions."""

import re
import uuid

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    bars,
    get_bucket,
    day,
    get_physical_plan,
    collect_sorted_tuples,
    unreadable,
)
from trendmill.labels import DOWN, FLAT, UP
from trendmill.operators.signals import breakout_signals
from trendmill.plans.merges import merge_bars, publish_history
from trendmill.plans.requests import register_store_in_sql
from trendmill.sources.store import PriceStore

# Synthetic stock code that would alter a SQL statement if interpolated without escaping.
SQL_INJECTION_PAYLOAD = "' OR ''='"


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = PriceStore(
        spark.newSession(), str(tmp_path_factory.mktemp("live") / "it's a store")
    )
    closes = {
        code: [1, 2, 3, 4, 5, 6, 7, 3, 0]
        for code in [*"ABCDEFGH", SQL_INJECTION_PAYLOAD]
    }
    publish_history(store.prices, bars(store.spark, **closes))
    register_store_in_sql(store, "live_prices")
    return store


def test_default_store_prunes_buckets_and_detects_signals_without_shuffle(store):
    target_bucket = get_bucket(store, "A")
    with unreadable(store, lambda partition: partition.bucket == target_bucket):
        assert (
            store.spark.sql("SELECT * FROM live_prices WHERE stock_code = 'A'").count()
            == 9
        )
        assert (
            store.spark.sql("SELECT * FROM calculate_trend('A', 'MA5', 2, 1)").count()
            == 5
        )
        assert store.spark.sql("SELECT * FROM breakout_signals('A')").count() == 0
    # Refresh the table because Spark cached the file sizes while the files were corrupted.
    store.spark.catalog.refreshTable("live_prices")
    assert "Exchange" not in get_physical_plan(
        breakout_signals(store.spark.table("live_prices"))
    )


def test_calculate_trend_returns_latest_rows_with_window_counts(store):
    trend_df = store.spark.sql(
        "SELECT * FROM calculate_trend(?, ' ma5', 3, 2)",
        [f" {SQL_INJECTION_PAYLOAD}\t"],
    )
    assert collect_sorted_tuples(
        trend_df, "recency", "trade_date", "up_days", "down_days", "trend"
    ) == [
        (1, day(8), 0, 1, FLAT),
        (2, day(7), 1, 0, FLAT),
        (3, day(6), 2, 0, UP),
        (4, day(5), 1, 0, FLAT),
        (5, day(4), 0, 0, FLAT),
    ]
    assert (
        collect_sorted_tuples(trend_df.distinct(), "stock_code", "moving_average")
        == [(SQL_INJECTION_PAYLOAD, "MA5")] * 5
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("' ', 'MA5', 3, 2", "must not be empty"),
        ("NULL, 'MA5', 3, 2", "must not be empty"),
        ("'unknown', 'MA30', 3, 2", "choose an average"),
        ("'unknown', 'MA5', 3, 4", "decision <= lookback"),
        ("'A', 'MA5', 3, 0", "decision <= lookback"),
    ],
)
def test_calculate_trend_rejects_invalid_arguments(store, arguments, complaint):
    with pytest.raises(PySparkException, match=complaint):
        store.spark.sql(f"SELECT * FROM calculate_trend({arguments})").collect()


@pytest.mark.parametrize(
    "call",
    [
        "calculate_trend(c, 'MA' || n, n, n)",
        "breakout_buys(c)",
        "false_break_signals(c, n)",
    ],
)
def test_lateral_calls_use_equi_joins_and_single_scan(store, call):
    args_subquery = "(SELECT string(id) AS c, int(id) AS n FROM range(9)) calls"
    plan = get_physical_plan(
        store.spark.sql(f"SELECT * FROM {args_subquery}, LATERAL {call}")
    )
    assert not re.search("Cartesian|NestedLoop", plan) and plan.count("FileScan") == 1


def test_table_and_functions_reflect_writes_after_registration(store):
    writer_store = PriceStore.open(store.spark, store.location)
    merge_bars(writer_store.prices, bars(store.spark, LATE=[9, 8, 7, 6, 5, 4]))
    assert collect_sorted_tuples(
        store.spark.table("live_prices").drop("month", "bucket")
    ) == collect_sorted_tuples(writer_store.prices.read())
    trend_df = store.spark.sql("SELECT * FROM calculate_trend('LATE', 'MA5', 2, 1)")
    assert collect_sorted_tuples(trend_df, "recency", "ma_value", "trend") == [
        (1, 6, DOWN),
        (2, 7, FLAT),
    ]


def test_attach_rejects_name_conflict_and_preserves_existing_table(store):
    table_name = f"t{uuid.uuid4().hex}"
    store.spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="is taken"):
        store.prices.attach(table_name)
    assert store.spark.table(table_name).count() == 3
