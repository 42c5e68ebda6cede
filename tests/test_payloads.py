"""Tests for response selection and parsing. The malformed bodies are synthetic."""

import json
from datetime import date
from decimal import Decimal

from tests.support import (
    body,
    column,
    make_feed_row,
    make_df,
    make_response,
    collect_sorted_tuples,
)
from trendmill.arguments import MonthRange
from trendmill.operators import payloads
from trendmill.schemas import RAW_PAYLOAD, WATCHLIST

VALID_BODY = body(make_feed_row("113/01/02"))


def make_responses_df(spark, bodies):
    return make_df(
        spark,
        [make_response(n, payload) for n, payload in enumerate(bodies)],
        RAW_PAYLOAD,
    )


def test_body_must_be_exactly_one_json_object(spark):
    expected = {
        VALID_BODY: "ok",
        f" {VALID_BODY}\n": "ok",
        '{"stat":"OK","data":7}': "ok",
        '{"stat":"NO","stat":"OK"}': "ok",
        **dict.fromkeys(["{}", '{"stat":"ok"}', '{"stat":["OK"]}'], "refused"),
        **dict.fromkeys(
            [None, "", "null", "7", '""', "<p>", VALID_BODY[:-1], f"[{VALID_BODY}]"],
            "bad_body",
        ),
        **{
            VALID_BODY + suffix: "bad_body"
            for suffix in [" x", "}", "]", VALID_BODY, f",{VALID_BODY}"]
        },
        VALID_BODY + ',{"stat":"end of body"}]<html>': "bad_body",
        **dict.fromkeys(
            ["{'stat':'OK'}", '{"stat":"OK",}', '{"stat":"OK","n":NaN}'], "bad_body"
        ),
    }
    status_df = payloads.with_status(make_responses_df(spark, expected))
    assert dict(zip(expected, column(status_df, "status", "response_id"))) == expected


def test_fallback_response_is_used_only_after_failure(spark):
    rows = [
        make_response(1, VALID_BODY, stock_code="rescued", http_status=404),
        make_response(2, VALID_BODY, stock_code="rescued", endpoint_rank=1),
        make_response(4, body(stat="BUSY"), stock_code="refused"),
        make_response(3, VALID_BODY, stock_code="refused", endpoint_rank=1),
        make_response(5, None, stock_code="failed", http_status=None),
        make_response(5, None, stock_code="failed", http_status=None),
        make_response(6, body(), stock_code="empty"),
    ]
    outcomes_df = payloads.summarize_month_outcomes(make_df(spark, rows, RAW_PAYLOAD))
    assert collect_sorted_tuples(
        outcomes_df, "stock_code", "response_id", "attempts", "outcome"
    ) == [
        ("empty", 6, 1, "empty"),
        ("failed", None, 1, "failed"),
        ("refused", 4, 2, "refused"),
        ("rescued", 2, 2, "data"),
    ]


def test_skipping_incomplete_rows_preserves_row_positions(spark):
    row = make_feed_row("113/01/02")
    payload = body(row[:8], "no list", None, [*row, "extra"], {"a": 1}, row)
    assert collect_sorted_tuples(
        payloads.parsed_bars(make_responses_df(spark, [payload])), "row_pos"
    ) == [(3,), (5,)]


def test_json_numbers_are_parsed_without_precision_loss(spark):
    cells = '"113/01/02",7,123456789012345678.91,1,1,1,0.125000000000000001,0,1'
    payload = f'{{"stat":"OK","data":[[{cells}]]}}'
    parsed_df = payloads.parsed_bars(make_responses_df(spark, [payload]))
    assert collect_sorted_tuples(parsed_df, "capacity", "volume", "close_price") == [
        (7, Decimal("123456789012345678.91"), Decimal("0.13"))
    ]


def test_reports_first_validation_error_per_row(spark):
    payload = body(
        make_feed_row("x", "1e9"),
        make_feed_row("113/01/02", "1e9"),
        make_feed_row("113/01/02"),
    )
    responses_df = make_df(
        spark, [make_response(1, payload, stock_code=" ")], RAW_PAYLOAD
    )
    errors = column(payloads.parsed_bars(responses_df), "fault", "row_pos")
    assert errors == ["bad_date", "overflow", "bad_code"]


def test_deduplication_keeps_first_occurrence_in_latest_load(spark):
    rows = [
        make_response(
            1, body(make_feed_row("113/01/02", "1"), make_feed_row("113/01/03", "2"))
        ),
        make_response(
            2,
            body(make_feed_row("113/01/02", "--"), make_feed_row("113/01/02", "4")),
            load_id=2,
        ),
        make_response(3, body(make_feed_row("113/01/03", "1e9")), load_id=3),
    ]
    deduplicated_df = payloads.deduplicate_bars(
        payloads.parse_load_candidates(make_df(spark, rows, RAW_PAYLOAD))
    )
    assert column(deduplicated_df, "close_price") == [None, 2]


def test_request_grid_is_inclusive_and_empty_for_reversed_range(spark):
    symbols_df = make_df(
        spark, [{"stock_code": code} for code in ["A", " A", "", None]], WATCHLIST
    )
    start_date = date(2023, 12, 31)
    end_date = date(2024, 2, 1)
    grid_df = payloads.build_request_grid(symbols_df, MonthRange(start_date, end_date))
    assert collect_sorted_tuples(grid_df) == [
        ("A", "20231201"),
        ("A", "20240101"),
        ("A", "20240201"),
    ]
    assert payloads.build_request_grid(
        symbols_df, MonthRange(end_date, start_date)
    ).isEmpty()


def test_quoted_and_unquoted_numbers_parse_identically(spark):
    numbers = ["123456789012345678e0", "1e400", "-12E-1"]
    cells = [template % number for number in numbers for template in ("%s", '"%s"')]
    bodies = [
        VALID_BODY.replace('"1,200"', cell).replace('"34"', r'"34", "\"1e5,"')
        for cell in cells
    ]
    bars_df = payloads.parsed_bars(make_responses_df(spark, bodies))
    expected = [(123456789012345678, None), (None, "overflow"), (-1, None)]
    actual = [
        row[1:]
        for row in collect_sorted_tuples(bars_df, "response_id", "capacity", "fault")
    ]
    assert actual[::2] == actual[1::2] == expected


def test_malformed_elements_do_not_drop_valid_rows(spark):
    row = make_feed_row("113/01/02")
    payload = body("odd", json.dumps(row), row, "x" * 100_000).replace(
        '"odd"', '{"a":1,"a":2}'
    )
    responses_df = make_responses_df(spark, [payload])
    assert collect_sorted_tuples(payloads.parsed_bars(responses_df), "row_pos") == [
        (2,)
    ]
    assert collect_sorted_tuples(
        payloads.summarize_month_outcomes(responses_df), "outcome"
    ) == [("data",)]
