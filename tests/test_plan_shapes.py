"""Tests for the physical plan properties needed to scale to large tables."""

import re

import pytest

from tests.support import get_physical_plan
from trendmill.operators.averages import with_ma20
from trendmill.operators.deliveries import get_latest_deliveries
from trendmill.operators.signals import breakout_signals, compute_signals_from_bars
from trendmill.operators.sql_functions import register_detectors
from trendmill.queries import catalog
from trendmill.sources.tables import read_table

SINGLE_SHUFFLE_QUERIES = [
    "moving_averages",
    "ma_crossovers",
    "classify_trend",
    "trend_board",
    "trend_summary",
    "trend_spells",
    "trend_outlook",
    "breakout_buys",
    "false_break_signals",
    "recent_signals",
    "signal_evidence",
    "signal_forward_returns",
    "signal_round_trips",
    "bar_quality_audit",
    "pullback_stretch_signals",
    "fit_trend_settings",
    "tune_tolerance",
]


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_per_symbol_queries_use_one_shuffle_and_no_python_udfs(spark, sample_dir, name):
    plan = get_physical_plan(catalog()[name](spark, sample_dir))
    assert re.findall(r"Exchange (\w+)", plan) == ["hashpartitioning"]
    assert not re.search("Python|Pandas|Arrow|Join", plan)


def test_signal_computation_sorts_once_and_reads_three_columns(spark, sample_dir):
    plan = get_physical_plan(
        compute_signals_from_bars(read_table(spark, sample_dir, "daily_price"))
    )
    assert plan.count("Sort [") == 1
    assert "struct<trade_date:date,stock_code:string,close_price:decimal(10,2)>" in plan


def test_symbol_filter_is_pushed_down_from_python_and_sql(spark, sample_dir):
    prices_df = with_ma20(read_table(spark, sample_dir, "daily_price"))
    register_detectors(prices_df)
    sql_df = spark.sql("SELECT * FROM breakout_signals('A')")
    for signals_df in (breakout_signals(prices_df, "A"), sql_df):
        assert "EqualTo(stock_code,A)" in get_physical_plan(signals_df)


def test_deliveries_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        get_latest_deliveries(read_table(spark, sample_dir, "price_updates"))
    )
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


@pytest.mark.parametrize("name", ["dedupe_bars", "load_counts"])
def test_feed_summaries_use_one_scan_and_no_join(spark, sample_dir, name):
    plan = get_physical_plan(catalog()[name](spark, sample_dir))
    assert re.findall("FileScan|Join", plan) == ["FileScan"]
