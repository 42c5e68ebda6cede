"""Tests for incremental jobs that use per-symbol state: partition reads, writes and results."""

import random
import shutil
from datetime import date
from fractions import Fraction
from itertools import groupby, pairwise
from pathlib import Path

import pytest

from tests.support import (
    FIRST_DAY,
    make_bar_rows,
    get_bucket,
    day,
    make_df,
    collect_sorted_tuples,
    unreadable,
)
from trendmill.arguments import DEFAULT_TREND, TrendSettings
from trendmill.labels import DOWN, FLAT, UP
from trendmill.operators.signals import detect_all_signals
from trendmill.operators.trend import get_latest_window
from trendmill.plans import signals, trends
from trendmill.plans.end_of_day import run_end_of_day
from trendmill.plans.merges import merge_bars, publish_history
from trendmill.plans.newest import newest_rows
from trendmill.schemas import (
    AVERAGES,
    BAR_KEY,
    DAILY_PRICE,
    PRICE_UPDATES,
    SIGNALS,
    SPANS,
)
from trendmill.sources.store import PriceStore
from trendmill.sources.versioned import Table

# The history ends on 30 November, so the next day starts a new month partition.
TODAY = (date(2025, 12, 1) - FIRST_DAY).days
TREND_SETTINGS_SCHEMA = "stock_code string, span int, lookback int, decision int"


def generate_random_closes(seed, count):
    rng = random.Random(seed)
    return [100 + rng.randint(-300, 300) / 100 for _ in range(count)]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Create a price store and return its path.

    It contains symbols with full histories, a recently listed symbol, a long-halted symbol
    and a symbol with a long run of null closes.
    """
    rows = [
        row
        for n in range(24)
        for row in make_bar_rows(f"S{n}", generate_random_closes(n, TODAY))
    ]
    rows += make_bar_rows("YOUNG", generate_random_closes("young", 19), TODAY - 19)
    rows += make_bar_rows("HALTED", generate_random_closes("halted", 260))
    rows += make_bar_rows(
        "IDLE",
        generate_random_closes("idle", 80)
        + [None] * (TODAY - 99)
        + generate_random_closes("back", 19),
    )
    store = PriceStore(spark, str(tmp_path_factory.mktemp("market")))
    publish_history(store.prices, make_df(spark, rows, DAILY_PRICE), DEFAULT_TREND)
    return store.location


@pytest.fixture
def store(spark, market, tmp_path):
    return PriceStore.open(spark, shutil.copytree(market, str(tmp_path / "store")))


def get_written_partitions(store):
    return {partition[:2] for partition in store.prices.manifest().written}


def reference_indicators(closes, settings):
    """Yield each row's six moving averages (in cents) and trend label, computed in plain Python."""
    cents = [None if close is None else int(close * 100) for close in closes]
    ma_values = []
    for end in range(1, len(cents) + 1):
        windows = {span: cents[end - span : end] for span in SPANS if span <= end}
        means = {
            n: round(Fraction(sum(window), n))
            for n, window in windows.items()
            if None not in window
        }
        label = None
        if settings.span in means:
            ma_values.append(means[settings.span])
            diffs = [
                curr - prev for prev, curr in pairwise(ma_values[-settings.lookback :])
            ]
            up_days = sum(diff > 0 for diff in diffs)
            down_days = sum(diff < 0 for diff in diffs)
            label = DOWN if down_days >= settings.decision else FLAT
            label = UP if up_days >= settings.decision else label
        yield *map(means.get, SPANS), label


def assert_indicators_match_reference(store, **own_settings):
    rows = collect_sorted_tuples(
        store.prices.read(), *BAR_KEY, "close_price", *AVERAGES, "trend"
    )
    for code, symbol_rows in groupby(rows, lambda row: row[0]):
        symbol_rows, settings = list(symbol_rows), own_settings.get(code, DEFAULT_TREND)
        actual = [
            (*(mean and int(mean * 100) for mean in row[3:-1]), row[-1])
            for row in symbol_rows
        ]
        assert actual == list(
            reference_indicators([row[2] for row in symbol_rows], settings)
        ), code


def make_daily_bars_df(spark, day_offset):
    codes = [*(f"S{n}" for n in range(1, 24)), "YOUNG", "HALTED", "IDLE", "NEW"]
    rows = (
        make_bar_rows(
            code, generate_random_closes(f"{code} {day_offset}", 1), day_offset
        )[0]
        for code in codes
    )
    return make_df(spark, rows, DAILY_PRICE)


def test_end_of_day_skips_earlier_month_partitions_for_all_symbols(spark, store):
    with unreadable(store, lambda partition: False):
        for day_offset in (TODAY, TODAY + 1):
            report_df = run_end_of_day(
                spark, store.location, make_daily_bars_df(spark, day_offset)
            )
            assert {month for month, _ in get_written_partitions(store)} == {202512}
        files_before = set(Path(store.location).rglob("*"))
        assert (
            run_end_of_day(
                spark, store.location, make_daily_bars_df(spark, TODAY)
            ).count()
            == 28
        )
        assert set(Path(store.location).rglob("*")) == files_before
    assert_indicators_match_reference(store)

    coverage = collect_sorted_tuples(
        report_df, "stock_code", "first_date", "last_date", "bar_count"
    )
    assert ("HALTED", day(0), day(TODAY + 1), 262) in coverage
    assert ("NEW", day(TODAY), day(TODAY + 1), 2) in coverage
    assert ("S0", day(0), day(TODAY - 1), TODAY) in coverage
    expected_df = detect_all_signals(store.prices.read()).filter(
        f"signal_date >= '{day(TODAY)}'"
    )
    assert (
        collect_sorted_tuples(store.signals.read())
        == collect_sorted_tuples(expected_df, *SIGNALS.names)
        != []
    )
    with pytest.raises(ValueError, match="exactly one day"):
        run_end_of_day(spark, store.location, store.prices.read())


def test_failed_state_write_leaves_store_unchanged(spark, store, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    manifest_before = store.prices.manifest()
    monkeypatch.setattr(Table, "_write_summaries", raise_disk_full)
    with pytest.raises(OSError):
        run_end_of_day(spark, store.location, make_daily_bars_df(spark, TODAY))
    assert store.prices.manifest() == manifest_before and not store.signals.exists()
    assert store.prices.read().count() == manifest_before.row_count


def test_merge_preserves_symbol_settings_and_refresh_writes_only_stale_partitions(
    spark, store
):
    overrides = {
        "S1": TrendSettings("MA60", 200, 90),
        "S2": TrendSettings("MA5", 1, 1),
        "IDLE": TrendSettings("MA10", 40, 19),
        "NEW": TrendSettings("MA5", 2, 1),
    }
    settings_rows = [
        (code, s.span, s.lookback, s.decision) for code, s in overrides.items()
    ]
    trends.choose_trends(
        store, spark.createDataFrame(settings_rows, TREND_SETTINGS_SCHEMA)
    )
    new_rows = [
        row
        for code in [*overrides, "S3"]
        for row in make_bar_rows(code, generate_random_closes(code, 8), TODAY)
    ]
    with unreadable(store, lambda partition: False):
        trends.update_trend(store, overrides["S1"], "S1")
        assert get_written_partitions(store) == set()
        merge_bars(store.prices, make_df(spark, new_rows, DAILY_PRICE))
        stale_df = trends.get_symbol_settings(store).filter("stale_from IS NOT NULL")
        assert collect_sorted_tuples(stale_df, "stale_from") == [(day(TODAY),)] * 5
        trends.refresh_trends(spark, store.location)
        assert {month for month, _ in get_written_partitions(store)} == {202512}
        trends.refresh_trends(spark, store.location)
        assert get_written_partitions(store) == set()
    assert_indicators_match_reference(store, **overrides)

    late_rows = [
        row for code in overrides for row in make_bar_rows(code, [90, 110], TODAY - 40)
    ]
    merge_bars(store.prices, make_df(spark, late_rows, DAILY_PRICE), DEFAULT_TREND)
    assert_indicators_match_reference(store, **overrides)
    trends.update_trend(store, DEFAULT_TREND)
    assert_indicators_match_reference(store)


def test_newest_rows_matches_full_scan_and_prunes_old_months_for_active_symbol(store):
    for ma_column, window_size in [("ma20", 10), ("ma5", 300)]:
        actual_df = newest_rows(store.prices, ma_column, window_size)
        expected_df = get_latest_window(store.prices.read(), ma_column, window_size)
        assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
            expected_df, *actual_df.columns
        )
    target_bucket = get_bucket(store, "S1")
    with unreadable(store, lambda partition: partition[:2] == (202511, target_bucket)):
        assert newest_rows(store.prices, "MA240", 30, "S1").count() == 30
