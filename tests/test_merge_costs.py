"""Tests for the shuffle cost of a merge."""

import pytest

from tests.costs import counted_rows
from tests.support import make_bar_rows, make_df, collect_sorted_tuples, write_parquet
from trendmill.arguments import DEFAULT_TREND
from trendmill.operators.trend import with_indicators
from trendmill.plans import merges
from trendmill.schemas import DAILY_PRICE
from trendmill.sources import versioned
from trendmill.sources.store import PriceStore

HISTORY = [row for code in "ABCDEFGHIJ" for row in make_bar_rows(code, range(1, 61))]


@pytest.mark.parametrize(("broadcast_symbols", "most_shuffles"), [(100, 1.6), (0, 4.6)])
def test_merge_shuffle_volume_is_bounded(
    spark, tmp_path, monkeypatch, broadcast_symbols, most_shuffles
):
    monkeypatch.setattr(merges, "BROADCAST_SYMBOLS", broadcast_symbols, raising=False)
    monkeypatch.setattr(versioned, "TASK_ROWS", 100, raising=False)
    write_parquet(tmp_path / "bars.parquet", HISTORY, DAILY_PRICE)
    table = PriceStore(spark, str(tmp_path / "store"), buckets=3).prices
    merges.publish_history(
        table, spark.read.parquet(str(tmp_path / "bars.parquet")), DEFAULT_TREND
    )
    corrections = [
        row for code in "ABCDEFGHI" for row in make_bar_rows(code, [500], 20)
    ]
    with counted_rows(spark) as row_counts:
        result = merges.merge_bars(
            table, make_df(spark, corrections, DAILY_PRICE), DEFAULT_TREND
        )
    assert row_counts["shuffled"] < most_shuffles * len(HISTORY)
    assert (result.updated, result.inserted, result.kept) == (9, 0, 591)
    stored_df = table.read()
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        with_indicators(stored_df)
    )
    assert len(collect_sorted_tuples(stored_df)) == len(HISTORY)
