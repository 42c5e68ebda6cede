"""Tests for batch job validation, quarantining and idempotency."""

import json
from pathlib import Path

import pytest

from tests.support import (
    make_bar_rows,
    body,
    column,
    day,
    make_feed_row,
    make_df,
    to_price,
    make_response,
    collect_sorted_tuples,
)
from trendmill.arguments import TrendSettings
from trendmill.labels import DOWN, UP
from trendmill.operators.trend import with_indicators
from trendmill.plans import loads, replay, requests, signals, trends
from trendmill.plans.merges import publish_history
from trendmill.schemas import AVERAGES, BAR_KEY, DAILY_PRICE, RAW_PAYLOAD, WATCHLIST
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table
from trendmill.sources.versioned import Table

VALID_RESPONSE = make_response(1, body(make_feed_row("113/01/06", "6")))
INVALID_DATE_RESPONSE = make_response(
    2, body(make_feed_row("113/02/30"), make_feed_row("113/01/06", "7")), load_id=2
)
NO_ANSWER_RESPONSE = make_response(3, None, http_status=None, load_id=3)


class SimulatedCrash(Exception):
    """Simulates the process being killed."""


def crash_on_publish(monkeypatch, table_name):
    original_publish = Table.publish

    def publish_or_crash(table, *args, **kwargs):
        if table.location.endswith(table_name):
            raise SimulatedCrash
        return original_publish(table, *args, **kwargs)

    monkeypatch.setattr(Table, "publish", publish_or_crash)


def version_count(table):
    return table.manifest().number


def read_lines(directory):
    files = sorted(Path(directory).rglob("part-*.txt"))
    return [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]


@pytest.fixture
def store(spark, tmp_path):
    return PriceStore(spark, str(tmp_path))


@pytest.fixture
def rising_store(spark, tmp_path):
    rows = [
        row for code in "AB" for row in make_bar_rows(code, range(1, 21), trend=DOWN)
    ]
    return PriceStore(spark, str(tmp_path), make_df(spark, rows, DAILY_PRICE))


@pytest.fixture
def awkward_store(spark, awkward_dir, tmp_path):
    return PriceStore(
        spark, str(tmp_path), read_table(spark, awkward_dir, "daily_price")
    )


def load(store, responses, **kwargs):
    watchlist_df = make_df(
        store.spark, [{"entry_id": 1, "stock_code": " A"}], WATCHLIST
    )
    responses = make_df(store.spark, responses, RAW_PAYLOAD)
    return loads.load_history(store, responses, watchlist_df, None, day(40), **kwargs)


def test_load_quarantines_invalid_records_and_is_idempotent(store):
    for _ in range(2):
        assert load(
            store, [VALID_RESPONSE, INVALID_DATE_RESPONSE, NO_ANSWER_RESPONSE]
        ) == loads.LoadReport(1, 1, 2)
        assert collect_sorted_tuples(store.prices.read(), *BAR_KEY, "close_price") == [
            ("A", day(5), 7)
        ]
        assert collect_sorted_tuples(store.constituents.read()) == [
            (day(40), "A", None, "watchlist")
        ]
    assert collect_sorted_tuples(
        store.quarantined("raw_payload"), "response_id", "reason", "cells"
    ) == [
        (2, "bad_date", make_feed_row("113/02/30")),
        (3, "unanswered", None),
    ]


@pytest.mark.parametrize(
    ("responses", "strict"),
    [([VALID_RESPONSE, NO_ANSWER_RESPONSE], True), ([make_response(1, body())], False)],
)
def test_rejected_load_leaves_tables_unchanged(store, responses, strict):
    with pytest.raises(loads.LoadRejected):
        load(store, responses, strict=strict)
    assert not store.prices.exists() and not store.constituents.exists()


def test_partial_reload_preserves_trends_and_recomputes_later_averages(
    spark, rising_store
):
    correction_df = make_df(
        spark, [make_response(1, body(make_feed_row("113/01/06", "11")))], RAW_PAYLOAD
    )
    result = loads.reload_history(rising_store, correction_df)
    assert (result.updated, result.inserted, result.kept) == (1, 0, 39)
    assert column(result.rows.filter("stock_code = 'A'"), "ma5")[4:11] == [
        3,
        5,
        6,
        7,
        8,
        9,
        9,
    ]
    assert set(column(result.rows, "trend")) == {DOWN}


def test_replay_resumes_after_crash_and_skips_completed_loads(
    spark, store, monkeypatch
):
    late_response = make_response(
        4,
        body(make_feed_row("113/01/06", "8"), make_feed_row("113/01/07", "9")),
        load_id=0,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_publish(patch, "load_ledger")
        replay.replay_loads(
            store, make_df(spark, [VALID_RESPONSE, INVALID_DATE_RESPONSE], RAW_PAYLOAD)
        )
    replay.replay_loads(
        store, make_df(spark, [VALID_RESPONSE, INVALID_DATE_RESPONSE], RAW_PAYLOAD)
    )

    all_responses_df = make_df(
        spark,
        [VALID_RESPONSE, INVALID_DATE_RESPONSE, NO_ANSWER_RESPONSE, late_response],
        RAW_PAYLOAD,
    )
    assert column(replay.replay_loads(store, all_responses_df), "close_price") == [6, 9]
    verdicts = column(store.load_ledger.read(), "verdict", "load_id")
    assert verdicts == ["accepted", "accepted", "bad_rows", "unreachable"]
    errors = collect_sorted_tuples(
        replay.get_rejected_load_errors(store), "load_id", "reason"
    )
    assert errors == [(2, "bad_date"), (3, "unanswered")]

    versions_before = version_count(store.prices)
    replay.replay_loads(store, all_responses_df)
    assert version_count(store.prices) == versions_before


def test_restarted_run_skips_published_tables(spark, store, monkeypatch):
    responses_df = make_df(spark, [VALID_RESPONSE], RAW_PAYLOAD)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_publish(patch, "signals")
        loads.payloads_to_signals(store, responses_df, "monday")
    loads.payloads_to_signals(store, responses_df, "monday")
    loads.payloads_to_signals(store, responses_df, "monday")
    assert (version_count(store.prices), version_count(store.signals)) == (1, 1)


def test_relabelling_updates_only_trend_of_selected_symbol(rising_store):
    before_df = rising_store.prices.read()
    trends.update_trend(rising_store, TrendSettings("MA5", 2, 1), " A ")
    after_df = rising_store.prices.read()
    assert collect_sorted_tuples(after_df.drop("trend")) == collect_sorted_tuples(
        before_df.drop("trend")
    )
    assert column(after_df.filter("stock_code = 'A'"), "trend")[5:] == [UP] * 15
    assert column(after_df.filter("stock_code = 'B'"), "trend") == [DOWN] * 20


def test_trend_report_writes_summary_and_latest_rows(rising_store):
    trends.trend_report(rising_store, TrendSettings("ma5", 3, 2), "A")
    (summary,) = read_lines(rising_store.path("reports/trend_summary"))
    assert UP in summary
    assert json.loads(summary) == {
        "StockCode": "A",
        "MovingAverage": "MA5",
        "SelectedDate": "2024-01-20",
        "LookbackPeriod": 3,
        "DecisionDays": 2,
        "StartDate": "2024-01-18",
        "TotalDays": 3,
        "UpDays": 2,
        "DownDays": 0,
        "NoChangeDays": 0,
        "Trend": UP,
    }
    assert read_lines(rising_store.path("reports/trend_lines")) == [
        f"日期: {day(n)}, 股票: A, MA5: {to_price(n - 1)}, 趨勢: {UP}"
        for n in range(19, 9, -1)
    ]
    with pytest.raises(ValueError, match="empty"):
        trends.trend_report(rising_store, code="")


def test_signal_reports_are_partitioned_by_detector_and_sorted_newest_first(
    awkward_store, tmp_path
):
    lines_df = signals.write_signal_lines(
        awkward_store.prices.read(), str(tmp_path / "out")
    )
    for name in ("rule1", "rule1_5", "rule2", "rule2_6"):
        (partition_dir,) = (tmp_path / "out").glob(f"*/detector={name}")
        detector_rows = collect_sorted_tuples(
            lines_df.filter(lines_df.detector == name),
            "stock_code",
            "recency",
            "report_line",
        )
        written_lines = read_lines(partition_dir)
        assert len(written_lines) == len(detector_rows)
        positions = [
            (code, written_lines.index(line)) for code, _, line in detector_rows
        ]
        assert positions == sorted(positions)


def test_invalid_requests_are_quarantined_with_verdict(
    spark, awkward_dir, awkward_store
):
    requests_df = read_table(spark, awkward_dir, "analysis_requests")
    requests.answer_trend_requests(awkward_store, requests_df)
    verdicts = column(
        awkward_store.quarantined("analysis_requests"), "verdict", "request_id"
    )
    assert set(verdicts) == {
        "unknown_job",
        "not_integer",
        "empty_code",
        "bad_average",
        "bad_days",
        "bad_tolerance",
    }
