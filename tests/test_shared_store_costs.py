"""Tests that jobs on a shared store avoid redundant shuffles and parsing."""

from tests.costs import counted_rows
from tests.support import make_bar_rows, make_df, collect_sorted_tuples
from trendmill.arguments import DEFAULT_TREND
from trendmill.operators import payloads
from trendmill.operators.trend import with_indicators
from trendmill.plans import merges, replay
from trendmill.schemas import DAILY_PRICE
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table


def test_market_settings_change_shuffles_once_for_labels_and_once_for_state(
    spark, tmp_path
):
    history = [row for code in "ABCDE" for row in make_bar_rows(code, range(1, 61))]
    table = PriceStore(spark, str(tmp_path)).prices
    merges.publish_history(table, make_df(spark, history, DAILY_PRICE))
    with counted_rows(spark) as row_counts:
        merges.refresh_labels(table, merges.RelabelOptions(market=DEFAULT_TREND))
    assert row_counts["shuffled"] < 2.2 * len(history)
    assert merges.market_settings(table) == DEFAULT_TREND
    stored_rows = collect_sorted_tuples(table.read())
    assert stored_rows == collect_sorted_tuples(with_indicators(table.read()))
    assert len(stored_rows) == len(history)


def test_load_validation_reuses_bars_parsed_for_merge(
    spark, tmp_path, awkward_dir, monkeypatch
):
    responses_df = read_table(spark, awkward_dir, "raw_payload")
    expected = collect_sorted_tuples(payloads.validate_loads(responses_df))
    original_typed_bars = payloads.typed_bars
    calls = []

    def typed_bars_spy(df):
        calls.append(df)
        return original_typed_bars(df)

    monkeypatch.setattr(payloads, "typed_bars", typed_bars_spy)
    store = PriceStore(spark, str(tmp_path))
    replay.replay_loads(store, responses_df)
    assert len(calls) == 1
    assert collect_sorted_tuples(store.load_ledger.read()) == expected
