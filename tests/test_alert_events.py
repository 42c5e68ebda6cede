"""Tests for partition pruning in incremental alert log batches, checked against a full replay."""

import random
from datetime import datetime, time
from itertools import accumulate, count
from types import SimpleNamespace

import pytest

from tests.support import (
    make_bar_rows,
    day,
    make_df,
    collect_sorted_tuples,
    unreadable,
    write_parquet,
)
from trendmill.operators.alert_history import (
    replay_alert_events,
    get_latest_daily_deliveries,
    find_replay_starts,
    collect_bar_versions,
)
from trendmill.schemas import DAILY_PRICE, PRICE_UPDATES
from trendmill.streaming.prices import ALERT_EVENTS_SCHEMA, AlertEvents

# The history ends on 20 November 2025.
TODAY = 690
ACTIVE_SYMBOLS = [f"S{index}" for index in range(40)]


def generate_random_walk(seed, length):
    rng = random.Random(seed)
    return list(
        accumulate((rng.uniform(-3, 3) for _ in range(length - 1)), initial=500)
    )


def test_incremental_batches_read_only_recent_months_and_match_full_replay(
    spark, tmp_path
):
    closes = {code: generate_random_walk(code, TODAY + 30) for code in ACTIVE_SYMBOLS}
    for code in ACTIVE_SYMBOLS[::4]:
        closes[code][TODAY - 25] = closes[code][TODAY - 40] = None
    history = [
        row
        for code in ACTIVE_SYMBOLS
        for row in make_bar_rows(code, closes[code][:TODAY])
    ]
    history += make_bar_rows(
        "YOUNG", generate_random_walk("young", 9), TODAY - 9
    ) + make_bar_rows("GONE", [7] * 50)
    history_path = tmp_path / "history.parquet"
    update_ids = count()
    write_parquet(history_path, history, DAILY_PRICE)

    def make_updates(code, values, start, load_day):
        rows = make_bar_rows(
            code, values, start, loaded_at=datetime.combine(day(load_day), time(18))
        )
        return [{**row, "update_id": next(update_ids)} for row in rows]

    def make_market_updates(start, end, load_day, price_offset=0):
        values = {
            code: [close + price_offset for close in closes[code][start:end]]
            for code in ACTIVE_SYMBOLS
        }
        return [
            row
            for code in ACTIVE_SYMBOLS
            for row in make_updates(code, values[code], start, load_day)
        ]

    batches = [
        make_market_updates(TODAY, TODAY + 10, TODAY + 10),
        make_market_updates(TODAY - 24, TODAY - 21, TODAY + 40, 25)
        + make_updates("NEW", [5] * 25, TODAY, TODAY + 40),
        [],
        # This batch arrives late, so the October correction with a later load date is also replayed.
        make_market_updates(TODAY + 12, TODAY + 30, TODAY + 30)
        + make_updates("YOUNG", [9], TODAY, TODAY),
    ]
    job = AlertEvents(spark, str(tmp_path / "job"), str(history_path))
    job.apply(make_df(spark, batches[0], PRICE_UPDATES), 0)
    history_path.write_bytes(b"made-up damage")
    with unreadable(
        SimpleNamespace(prices=job.closes), lambda part: part.month >= 202508
    ):
        for batch_id, batch in enumerate(batches[1:], 1):
            job.apply(make_df(spark, batch, PRICE_UPDATES), batch_id)
    assert {part.month for part in job.closes.manifest().written} == {202511, 202512}

    deliveries = get_latest_daily_deliveries(
        make_df(spark, sum(batches, []), PRICE_UPDATES)
    )
    history_df = make_df(spark, history, DAILY_PRICE)
    all_bars = deliveries.unionByName(history_df, allowMissingColumns=True)
    expected_events = replay_alert_events(
        collect_bar_versions(all_bars), find_replay_starts(deliveries)
    )
    logged_events = collect_sorted_tuples(job.table.read(), *ALERT_EVENTS_SCHEMA.names)
    assert logged_events == collect_sorted_tuples(
        expected_events, *ALERT_EVENTS_SCHEMA.names
    )
    assert {event[4] for event in logged_events} == {"raised", "changed", "withdrawn"}


def test_resume_fails_without_earlier_closes(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks its earlier closes"):
        AlertEvents(spark, str(tmp_path)).apply(make_df(spark, [], PRICE_UPDATES), 3)
