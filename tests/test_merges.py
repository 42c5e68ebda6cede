"""Tests for incremental merges: partitions read and written, and upsert results."""

import random
from pathlib import Path

import pytest

from tests.support import (
    make_bar_rows,
    day,
    make_df,
    collect_sorted_tuples,
)
from trendmill.arguments import DEFAULT_TREND, TrendSettings
from trendmill.operators.trend import with_indicators
from trendmill.plans import loads
from trendmill.plans.merges import merge_bars, publish_history, prepare_merge
from trendmill.schemas import (
    DAILY_PRICE,
    PRICE_UPDATES,
    RAW_PAYLOAD,
    SPANS,
    STAGED_BARS,
)
from trendmill.sources.folders import ManifestLog
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import conform_to_schema, read_table
from trendmill.sources.versioned import Table


@pytest.fixture
def store(spark, tmp_path):
    return PriceStore(spark, str(tmp_path))


def month(number):
    return int(f"{day(number):%Y%m}")


def get_written_months(store):
    return {partition.month for partition in store.prices.manifest().written}


def assert_matches_full_recompute(store, settings=DEFAULT_TREND):
    stored_df = store.prices.read()
    assert stored_df.exceptAll(with_indicators(stored_df, settings)).isEmpty()
    assert stored_df.count() == store.prices.manifest().row_count


def test_market_wide_daily_merge_reads_bounded_history_and_rewrites_one_month(
    spark, store
):
    market_df = spark.range(1001 * 700).selectExpr(
        "string(id % 1001) AS stock_code",
        f"DATE '{day(0)}' + int(id DIV 1001) AS trade_date",
        "100 + hash(id) % 50 AS close_price",
    )
    market_df = conform_to_schema(market_df, DAILY_PRICE, DAILY_PRICE.names)
    publish_history(
        store.prices, market_df.filter(market_df.trade_date < day(699)), DEFAULT_TREND
    )
    old_files = list(Path(store.prices.location).glob("*/month=20240?/*/*.parquet"))
    original_contents = [file.read_bytes() for file in old_files]
    for file in old_files:
        # Corrupt the first nine months so that the merge fails if it reads them.
        file.write_bytes(b"damaged")
    pending_merge = prepare_merge(
        store.prices, market_df.filter(market_df.trade_date == day(699)), DEFAULT_TREND
    )
    assert pending_merge.rows.count() == 1001 * 9 and len(old_files) >= 9
    result = pending_merge.publish()
    for file, content in zip(old_files, original_contents):
        file.write_bytes(content)

    assert (result.updated, result.inserted, result.kept) == (0, 1001, 1001 * 699)
    assert get_written_months(store) == {month(699)}
    initial_manifest = store.prices.manifest(1)
    replaced = [
        partition
        for partition in initial_manifest.parts
        if partition.month == month(699)
    ] + initial_manifest.summaries
    assert store.prices.manifest().obsolete == [
        partition.folder for partition in replaced
    ]
    assert_matches_full_recompute(store)


def closes(spark, *bars):
    df = spark.createDataFrame(
        bars, "stock_code string, trade_date date, close_price int"
    )
    return conform_to_schema(df, DAILY_PRICE, DAILY_PRICE.names)


def test_merge_lists_unchanged_partitions_lazily(spark, store, monkeypatch):
    publish_history(
        store.prices, closes(spark, *(("A", day(n), 10) for n in range(700)))
    )
    original_scan, listed_folders = Table._scan, set()

    def scan_spy(table, folders, schema):
        listed_folders.update(folders)
        return original_scan(table, folders, schema)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    initial_manifest = store.prices.manifest()
    result = merge_bars(store.prices, closes(spark, ("A", day(700), 20)))
    assert listed_folders and listed_folders.isdisjoint(
        {initial_manifest.folder, initial_manifest.parts[0].folder}
    )
    store.prices.clear()
    assert collect_sorted_tuples(result.rows.groupBy("merge_action").count()) == [
        ("inserted", 1),
        ("kept", 700),
    ]


def test_merge_with_null_trade_date_fails_without_publishing(spark, store):
    with pytest.raises(Exception, match="null or repeated key"):
        merge_bars(store.prices, closes(spark, ("A", day(0), 10), ("A", None, 10)))
    assert not store.prices.exists()


def test_merge_matches_full_recompute_with_late_corrections_nulls_and_gaps(
    spark, store
):
    rng = random.Random(3)
    close_prices = [rng.uniform(50, 150) for _ in range(1000)]
    closes_with_nulls = [
        None if n > 100 and n % 15 == 0 and n < 985 else close
        for n, close in enumerate(close_prices)
    ]
    rows = (
        make_bar_rows("FULL", close_prices)
        + make_bar_rows("HALTED", close_prices[:300])
        + make_bar_rows("PATCHY", closes_with_nulls)
    )
    publish_history(store.prices, make_df(spark, rows, DAILY_PRICE), DEFAULT_TREND)
    # A null close on day 3 delays the first value of each moving average by four days.
    delayed_days = [span - 1 + offset for span in SPANS for offset in range(4)]
    batches = [
        (make_bar_rows("FULL", [900], 500), {month(n) for n in range(500, 740)}),
        (
            make_bar_rows("HALTED", [70], 999) + make_bar_rows("PATCHY", [70], 996),
            {month(999)},
        ),
        (
            make_bar_rows("FULL", [None], 3) + make_bar_rows("NEW", [1], -40),
            {*map(month, [-40, *delayed_days])},
        ),
    ]
    for updates, expected_months in batches:
        merge_bars(store.prices, make_df(spark, updates, DAILY_PRICE), DEFAULT_TREND)
        assert get_written_months(store) == expected_months
        assert_matches_full_recompute(store)

    new_settings = TrendSettings("MA5", 3, 2)
    merge_bars(store.prices, make_df(spark, [], DAILY_PRICE), new_settings)
    assert_matches_full_recompute(store, new_settings)


def test_manifests_are_counted_without_listing_and_never_overwritten(spark, tmp_path):
    manifests = ManifestLog(spark, str(tmp_path))
    for version in range(1, 20):
        assert manifests.count() == version - 1
        manifests.add(version, {"name": "ｚ"})
    with pytest.raises(FileExistsError):
        manifests.add(19, {})
    assert manifests.read(19) == {"name": "ｚ"}
