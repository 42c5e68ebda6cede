"""Tests for the cost of loading price history into the store used by the end-of-day job."""

from datetime import datetime

from tests.costs import counted_rows
from tests.support import make_bar_rows, column, day, to_price, write_parquet
from trendmill.plans import end_of_day
from trendmill.queries.upkeep import run_end_of_day
from trendmill.schemas import DAILY_PRICE, PRICE_UPDATES
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import empty_table


def test_history_is_merged_and_stored_in_one_pass(spark, tmp_path, monkeypatch):
    history = make_bar_rows("A", range(1, 201))
    calls = []
    updates = [
        *make_bar_rows("A", [7], 0, update_id=1, loaded_at=datetime(2025, 1, 1)),
        *make_bar_rows("A", [8], 200, update_id=2, loaded_at=datetime(2025, 1, 1)),
        *make_bar_rows(None, [9], 201, update_id=3, loaded_at=datetime(2025, 1, 1)),
    ]
    write_parquet(tmp_path / "daily_price.parquet", history, DAILY_PRICE)
    write_parquet(tmp_path / "price_updates.parquet", updates, PRICE_UPDATES)

    def fake_run_end_of_day(_, location, bars):
        calls.append((location, [row.trade_date for row in bars.collect()]))
        return empty_table(spark, end_of_day.CLOSING_SHEET)

    monkeypatch.setattr(end_of_day, "run_end_of_day", fake_run_end_of_day)
    with counted_rows(spark) as counts:
        run_end_of_day(spark, str(tmp_path))
    assert counts["written"] < 1.1 * len(history)
    assert [days for _, days in calls] == [[day(198)], [day(199)], [day(200)]]
    stored_df = PriceStore.open(spark, calls[0][0]).prices.read()
    assert column(stored_df, "close_price") == [
        to_price(close) for close in (7, *range(2, 199))
    ]
