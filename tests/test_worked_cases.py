"""Query tests on small tables with hand-computed expected results, including ties and nulls."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tests.support import (
    make_bar_rows,
    body,
    day,
    make_feed_row,
    to_price,
    make_response,
    collect_sorted_tuples,
    write_parquet,
)
from trendmill.labels import BREAKOUT_BUY, DOWN, FALSE_BREAK_BUY, FLAT, UP
from trendmill.queries import catalog
from trendmill.sources.tables import INPUT_SCHEMAS

# Day     0-19  20  21  22  23  24  25   26  27   28   29   30  31
# Close    100  80  80  80  80  80  80  120  80  120  120  100  60
# ma20     100  99  98  97  96  95  94   95  94   95   96   96  94
# The stored trend turns up on day 26 (a breakout); day 29 confirms day 27's one-day false break.
CLOSES = [100] * 20 + [80] * 6 + [120, 80, 120, 120, 100, 60]
TRENDS = [FLAT] * 26 + [UP] * 4 + [None, DOWN]
HISTORY = [
    row | {"trend": trend} for row, trend in zip(make_bar_rows("A", CLOSES), TRENDS)
]
NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. daily_price defaults to HISTORY."""

    def run_query(name, columns="", where="true", **tables):
        for table, schema in INPUT_SCHEMAS.items():
            rows = ({"daily_price": HISTORY} | tables).get(table, [])
            write_parquet(tmp_path / f"{table}.parquet", rows, schema)
        return collect_sorted_tuples(
            catalog()[name](spark, str(tmp_path)).filter(where), *columns.split()
        )

    return run_query


def update(update_id, day_offset, close, hours=0, code="A"):
    (bar,) = make_bar_rows(code, [close], day_offset)
    return bar | {"update_id": update_id, "loaded_at": NOON + timedelta(hours=hours)}


def members(*entries):
    return [
        {"snapshot_date": day(day_offset), "stock_code": code, "stock_name": name}
        for day_offset, code, name in entries
    ]


def action(action_id, day_offset, ratio=None, dividend=None, code="A"):
    values = {
        "split_ratio": to_price(ratio),
        "cash_dividend": to_price(dividend),
        "announced_at": NOON,
    }
    return values | {
        "action_id": action_id,
        "stock_code": code,
        "ex_date": day(day_offset),
    }


def test_transitions_skip_nulls_and_leave_direct_reversals_unclassified(run):
    assert run("trend_transitions") == [
        ("A", day(26), FLAT, UP, "bullish"),
        ("A", day(31), UP, DOWN, None),
    ]


def test_trend_spells_exclude_unlabelled_rows(run):
    assert run("trend_spells") == [
        ("A", day(0), day(25), FLAT, 26, 100, 80, 80, 100, UP),
        ("A", day(26), day(29), UP, 4, 120, 120, 80, 120, DOWN),
        ("A", day(31), day(31), DOWN, 1, 60, 60, 60, 60, None),
    ]


def test_evidence_lags_start_null_and_close_equal_to_ma_sets_neither_flag(run):
    columns = "trade_date below_flag above_flag prev8_below prev8_above prev_close_1 prev_ma20_7"
    rows = run("signal_evidence", columns)
    assert [rows[n] for n in (0, 1, 7, 12)] == [
        (day(19), 0, 0, None, None, None, None),
        (day(20), 1, 0, 0, 0, 100, None),
        (day(26), 0, 1, 6, 0, 80, 100),
        (day(31), 1, 0, 4, 4, 100, 95),
    ]


def test_crossover_is_reported_when_averages_cross_not_when_equal(run):
    assert run("ma_crossovers") == [("A", day(28), 5, 10, 96, 90, "golden")]


def test_trend_board_labels_each_non_null_average(run):
    rows = run(
        "trend_board", "trade_date trend_ma5 trend_ma10 trend_ma20 trend_ma60 alignment"
    )
    assert [rows[n][1:] for n in (4, 26, 29)] == [
        (FLAT, None, None, None, None),
        (FLAT, DOWN, DOWN, None, None),
        (UP, UP, UP, None, None),
    ]


def test_break_profile_excludes_run_after_close_equal_to_ma(run):
    assert set(run("break_length_profile")) == {
        ("above", FLAT, 1, 1, 0, 1),
        ("below", UP, 1, 1, 1, 1),
        ("above", UP, 3, 1, 0, 1),
        ("below", "unknown", 1, 1, 0, 1),
    }


def test_every_detector_reports_and_exports_its_signal(run):
    expected = [("rule1", 26), ("rule1_5", 26), ("rule2", 29), ("rule2_6", 29)]
    actual = run("recent_signals", "detector signal_date recency")
    assert actual == [
        (detector, day(day_offset), 1) for detector, day_offset in expected
    ]
    ((json_text,),) = run("export_signals_json", "json_text", "detector = 'rule2'")
    assert list(json.loads(json_text).items()) == [
        *[("StockCode", "A"), ("BuyDate", "2024-01-30"), ("Close", 120), ("MA20", 96)],
        *[("Trend", UP), ("ToleranceDays", 1)],
    ]


def test_requests_are_deduplicated_and_use_their_own_arguments(run):
    requests = [
        {"job_name": "rule1"},
        {"job_name": "rule2", "tolerance_days": "1"},
        {"job_name": "rule2", "tolerance_days": "2"},
        {
            "job_name": "trend",
            "ma_type": "ma20",
            "lookback_days": "5",
            "decision_days": "1",
        },
        {
            "job_name": "trend",
            "ma_type": "MA60",
            "lookback_days": "5",
            "decision_days": "1",
        },
    ]
    queue = [
        req | {"request_id": n, "stock_code": " A"} for n, req in enumerate(requests)
    ] * 2
    assert run("answer_signal_requests", analysis_requests=queue) == [
        (0, 1, "A", day(26), 120, 95, UP, BREAKOUT_BUY),
        (1, 1, "A", day(29), 120, 96, UP, FALSE_BREAK_BUY),
    ]
    assert run("answer_trend_requests", analysis_requests=queue) == [
        (3, "A", "MA20", day(31), 5, 1, day(27), 5, 2, 1, 1, UP)
    ]


def test_only_horizons_within_the_history_are_scored(run):
    assert run("signal_forward_returns", where="horizon_days = 5") == [
        ("A", day(26), BREAKOUT_BUY, 5, 120, day(31), 60, -0.5, False),
        ("A", day(29), FALSE_BREAK_BUY, 5, 120, None, None, None, None),
    ]
    assert run("signal_scorecard", where="horizon_days = 5") == [
        (BREAKOUT_BUY, 2024, 5, 1, 1, 0, 0, -0.5, -0.5, approx(4 / 27)),
        (FALSE_BREAK_BUY, 2024, 5, 1, 0, 0, None, None, None, approx(4 / 27)),
    ]


def test_sweep_counts_labels_and_signals_and_returns_zeros_for_null_average(run):
    predicate = "decision_days = 3 AND moving_average IN ('MA20', 'MA60')"
    assert run("trend_setting_sweep", where=predicate) == [
        ("MA20", 5, 3, 1, 6, 6, 2, 0, 1, 0),
        ("MA60", 5, 3, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_corrections_change_and_withdraw_signals(run):
    assert run("signal_revisions", price_updates=[update(1, 29, 140)]) == [
        ("A", day(29), BREAKOUT_BUY, "changed", 120, 140, 96, 97, None, None),
        ("A", day(29), FALSE_BREAK_BUY, "changed", 120, 140, 96, 97, 1, 1),
    ]
    close_by_hour = {0: 140, 24: None, 48: 120, 72: None, 73: 120}
    updates = [
        update(-hours, 29, close, hours) for hours, close in close_by_hour.items()
    ]
    columns = "load_day alert_event close_price ma20"
    assert run(
        "stream_alert_events", columns, "tolerance_days = 1", price_updates=updates
    ) == [
        (date(2024, 3, 1), "changed", 140, 97),
        (date(2024, 3, 2), "withdrawn", 140, 97),
        (date(2024, 3, 3), "raised", 120, 96),
    ]


def test_fit_trend_settings_breaks_ties_by_smallest_settings(run):
    labels = [UP, "", None, None, FLAT, FLAT, UP, UP]
    rising_bars = [
        row | {"trend": label}
        for row, label in zip(make_bar_rows("A", range(1, 9)), labels)
    ]
    assert run("fit_trend_settings", daily_price=rising_bars) == [
        ("A", "MA5", 3, 2, 5, 4)
    ]


def test_tolerance_is_tuned_on_prior_years_only(run):
    closes = [100] * 20 + [120, 80, 80, 120, 120] + [130] * 20
    history = make_bar_rows("A", closes, trend=UP) + make_bar_rows("A", [130], 400)
    actual = run("tune_tolerance", daily_price=history)
    assert actual == [("A", 2024, 1, 0, 0, 0, 0), ("A", 2025, 2, 1, 1, 0, 0)]


def test_weekly_bars_ignore_nulls_and_do_not_fill_missing_weeks(run):
    history = make_bar_rows("A", [1, 2, None], 4, capacity=5) + make_bar_rows(
        "A", [None], 14
    )
    actual = run(
        "weekly_bars", "week_start day_count close_price capacity", daily_price=history
    )
    assert actual == [(day(0), 3, 2, 15), (day(14), 1, None, None)]


def test_breadth_counts_null_and_zero_changes_as_neither_advance_nor_decline(run):
    changes = [("B", 0, 1), ("C", 0, 0), ("B", 26, -1), ("C", 26, -2)]
    other_bars = [
        make_bar_rows(code, [5], n, price_change=to_price(change))[0]
        for code, n, change in changes
    ]
    assert run(
        "market_breadth", where="symbol_count > 1", daily_price=HISTORY + other_bars
    ) == [
        (day(0), 3, 1, 0, 1, 0, 0, 0, None, 0, 0, 1),
        (day(26), 3, 0, 2, -1, 1, 1, 0, 1, 1, 0, 0),
    ]


def test_deviation_leaders_break_ties_by_code_and_keep_top_ten(run):
    history = [
        row for code in "aJIHGFEDCBA" for row in make_bar_rows(code, [100] * 19 + [120])
    ]
    actual = run(
        "deviation_leaders", "place stock_code deviation_pct", daily_price=history
    )
    assert actual == [
        (n, code, Decimal("18.8119")) for n, code in enumerate("ABCDEFGHIJ", 1)
    ]


def test_constituent_queries_use_as_of_snapshot_and_skip_null_names(run):
    snapshots = members(
        (0, "A", "old"), (26, "A", None), (28, "B", "b"), (40, "A", None)
    )
    assert run("constituent_signals", constituents=snapshots) == [
        ("A", day(26), BREAKOUT_BUY, 120, 95, day(26), None)
    ]
    assert run("constituent_spells", constituents=snapshots) == [
        ("A", day(0), day(28), 2, "old"),
        ("A", day(40), None, 1, None),
        ("B", day(28), day(40), 1, "b"),
    ]
    assert run("symbol_screener", constituents=snapshots) == [
        ("A", "old", day(31), 60, 94, DOWN, day(29), FALSE_BREAK_BUY, 2)
    ]


def test_quality_audit_compares_with_last_non_null_close(run):
    history = make_bar_rows(
        "A", [10, None, 11, 0], price_change=to_price(1), high_price=to_price(10)
    )
    assert run("bar_quality_audit", daily_price=history) == [
        ("A", day(1), "missing_close", None, 10),
        ("A", day(2), "outside_range", 11, 10),
        ("A", day(3), "change_mismatch", 0, 11),
        ("A", day(3), "nonpositive_price", 0, 11),
    ]


def test_gaps_include_only_trading_days_within_symbol_date_range(run):
    closes = [("A", 1, None), ("A", 9, 7), ("B", 0, 1), ("C", 3, 1), ("C", 6, 1)]
    history = [
        make_bar_rows(code, [close], day_offset)[0]
        for code, day_offset, close in closes
    ]
    assert run("trading_gaps", daily_price=history) == [
        ("A", day(3), day(6), 2, None, 7)
    ]


def test_deduplication_breaks_timestamp_ties_by_id_and_preserves_nulls(run):
    updates = [
        update(2, 0, None),
        update(3, 0, 5),
        update(3, 0, 5),
        update(1, 0, 6, hours=1),
    ]
    updates += [
        update(0, 0, 7, hours=1),
        update(8, 1, None),
        update(9, 0, 1, code=None),
    ]
    actual = run(
        "dedupe_bars",
        "trade_date update_id close_price deliveries",
        price_updates=updates,
    )
    assert actual == [(day(0), 2, None, 4), (day(1), 8, None, 1)]
    actual = run(
        "stream_price_upsert",
        "trade_date update_id close_price trend",
        price_updates=updates,
    )
    assert actual[:3] == [
        (day(0), 1, 6, FLAT),
        (day(1), 8, None, FLAT),
        (day(2), None, 100, FLAT),
    ]


def test_most_resent_symbols_counts_duplicates(run):
    counts = {"A": 2996, "B": 3, "C": 1, None: 50}
    updates = [
        update(0, 0, 1, code=code)
        for code, count in counts.items()
        for _ in range(count)
    ]
    assert run("most_resent_symbols", price_updates=updates) == [
        ("A", 2996, 3000),
        ("B", 3, 3000),
    ]


def test_load_counts_assigns_first_matching_status(run):
    valid_row = make_feed_row("113/01/02")
    invalid_row = make_feed_row("never")
    responses = [
        *[make_response(1, body(valid_row, valid_row, valid_row[:8]))] * 2,
        make_response(2, body(valid_row), stock_code=" A"),
        make_response(3, body(stat="BUSY"), load_id=2),
        make_response(4, body(valid_row, invalid_row), load_id=3),
        make_response(5, body(invalid_row), load_id=4),
        make_response(6, None, load_id=4, request_date="20240201"),
    ]
    assert run("load_counts", raw_payload=responses) == [
        (1, 2, 2, 0, 0, 1, "accepted"),
        (2, 1, 1, 0, 0, 0, "empty"),
        (3, 1, 1, 0, 1, 1, "bad_rows"),
        (4, 1, 2, 1, 1, 0, "unreachable"),
    ]


def test_refused_request_counts_as_answered_and_reconciliation_is_null_safe(run):
    sparse_cells = ["--"] * 5 + ["100", None, " ? "]
    feed_rows = [
        ["113/01/01", *sparse_cells],
        ["113/01/21", *sparse_cells],
        make_feed_row("113/01/02", "100"),
    ]
    responses = [
        make_response(1, body(*feed_rows, make_feed_row("113/03/01"))),
        make_response(2, body(stat="BUSY"), request_date="20240201"),
        *[make_response(3, "<html>", request_date="20240301")] * 2,
    ]
    tables = {
        "raw_payload": responses,
        "watchlist": [{"entry_id": 1, "stock_code": "A "}],
    }
    assert run("month_coverage", "request_date attempts coverage", **tables)[24:28] == [
        ("20240101", 1, "answered"),
        ("20240201", 1, "answered"),
        ("20240301", 1, "failed"),
        ("20240401", 0, "missing"),
    ]
    assert run("reconcile_store", **tables) == [
        ("A", date(2024, 1, 1), 1, 2, 1, 0, 28),
        ("A", date(2024, 2, 1), 0, 0, 0, 0, 1),
        ("A", date(2024, 3, 1), 0, 0, 0, 1, 0),
    ]
    assert run("unparsed_cell_profile", where="cell_text <> '--'", **tables) == [
        ("price_change", "", 2, 1, True),
        ("trade_count", "?", 2, 1, False),
    ]


def test_constraints_flag_all_duplicate_key_rows_and_ignore_non_numeric_text(run):
    raw_rows = [
        ("A", "2024-01-02", "1e9"),
        (" A", "2024-01-02", "junk"),
        ("", "2024-02-30", "1"),
    ]
    staged_rows = [
        {
            "row_id": n,
            "batch_id": n,
            "stock_code": code,
            "trade_date": date_str,
            "close_price": close,
        }
        for n, (code, date_str, close) in enumerate(raw_rows)
    ]
    entries = [{"entry_id": 7, "stock_code": "X" * 10, "stock_name": " " * 101}]
    assert run("constraint_violations", staged_bars=staged_rows, watchlist=entries) == [
        ("staged_bars", 0, "close_price", "overflow"),
        ("staged_bars", 0, "stock_code", "repeated_key"),
        ("staged_bars", 1, "stock_code", "repeated_key"),
        ("staged_bars", 2, "stock_code", "missing_code"),
        ("staged_bars", 2, "trade_date", "bad_date"),
        ("watchlist", 7, "stock_name", "too_long"),
    ]


def test_fallback_matches_within_60_seconds_inclusive_and_responses_are_deduplicated(
    run,
):
    def make_timed_response(response_id, payload, seconds, **fields):
        return make_response(
            response_id, payload, fetched_at=NOON + timedelta(seconds=seconds), **fields
        )

    responses = [
        *[
            make_timed_response(1, None, -1, http_status=None),
            make_timed_response(2, body(), 0, http_status=500),
        ]
        * 2,
        make_timed_response(4, body(), 60, endpoint_rank=1),
        make_timed_response(3, body(stat="BUSY"), 60, endpoint_rank=1),
        make_timed_response(5, "<html>", 1, endpoint_rank=1),
    ]
    columns = "response_id fallback_id wait_micros"
    actual = run("stream_fallback_matches", columns, raw_payload=responses)
    assert actual == [(1, None, None), (2, 3, 60_000_000)]
    assert run("stream_fetch_health", raw_payload=responses) == [
        (NOON - timedelta(hours=1), 0, 1, 1, 0, 0, 0, 0),
        (NOON, 0, 1, 0, 1, 0, 0, 0),
        (NOON, 1, 3, 0, 0, 1, 1, 1),
    ]


def test_latest_corporate_action_announcement_adjusts_all_prior_closes(run):
    history = make_bar_rows("A", [100, None, 50]) + make_bar_rows("A", [45], 5)
    actions = [action(1, 2, ratio=4), action(2, 2, ratio=2), action(3, 4, dividend=5)]
    actions += [action(4, 0, ratio=3), action(5, 6, ratio=3), action(6, 3, dividend=50)]
    tables = {"daily_price": history, "corporate_actions": actions}
    assert run(
        "split_adjusted_prices", "trade_date adjust_factor adjusted_close", **tables
    ) == [
        (day(0), 0.45, 45),
        (day(1), 0.45, None),
        (day(2), 0.9, 45),
        (day(5), 1, 45),
    ]


def test_backtest_returns_start_day_after_buy_and_are_split_adjusted(run):
    tables = {
        "daily_price": HISTORY + make_bar_rows("B", [10, 20]),
        "corporate_actions": [action(1, 31, ratio=2)],
    }
    rows = run("portfolio_backtest", **tables)
    assert [rows[n][1:] for n in (0, 25, 26, 27, 31)] == [
        approx((0, 1, 1, 1)),
        approx((0, 1, 1.4, 1)),
        approx((1, 1, 1.6, 1)),
        approx((1, 5 / 6, 1.4, 5 / 6)),
        approx((1, 1, 1.6, 1)),
    ]


def test_pullback_threshold_is_inclusive_and_stretch_threshold_is_exclusive(run):
    # The close on day 18 makes ma20 exactly 100 on the pivot day.
    cases = {
        "near": (UP, 105, 102),
        "far": (UP, 105, 102.01),
        "rally": (DOWN, 95, 98),
        "limit": (DOWN, 95, 90),
        "low": (DOWN, 95, 89.99),
        "high": (UP, 105, 110.01),
    }
    history = [
        row
        for code, (trend, adjacent, pivot) in cases.items()
        for row in make_bar_rows(
            code,
            [*[100] * 18, 300 - adjacent - pivot, adjacent, pivot, adjacent],
            trend=trend,
        )
    ]
    assert run(
        "pullback_stretch_signals", "buy_or_sell stock_code", daily_price=history
    ) == [
        ("Buy_Granville3", "near"),
        ("Buy_Granville4", "low"),
        ("Sell_Granville7", "rally"),
        ("Sell_Granville8", "high"),
    ]


def test_momentum_windows_use_valid_bars_only(run):
    price_range = {"low_price": to_price(9), "high_price": to_price(11)}
    history = make_bar_rows("A", [None, 12, *[9, 11] * 10], **price_range)
    history += make_bar_rows(
        "B", [9] * 15, low_price=to_price(9), high_price=to_price(9)
    )
    rows = [row[2:] for row in run("momentum_indicators", daily_price=history)]
    assert rows[7] == (None,) * 5
    assert rows[8] == (None, approx(100 / 3), approx(400 / 9), None, None)
    assert [row[0] for row in rows[13:16]] == [None, 50, approx(1500 / 28)]
    assert [row[3:] for row in rows[18:20]] == [(None, None), (12, 8)]
    assert rows[-1][:3] == approx((50, 50, 50))
