"""Generate input tables with a high rate of edge cases and invalid values.

All rows are synthetic, and much of the text is deliberately malformed.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import to_price, write_parquet
from trendmill.labels import TRENDS
from trendmill.schemas import BAR_VALUE_COLUMNS
from trendmill.sources.tables import INPUT_SCHEMAS

# Maps each symbol to (days of history, baseline close price).
SYMBOLS = {
    "0050": (700, 100),
    "50": (330, 0.05),
    "0050 ": (90, 20),
    "a\"b'c%s": (150, 8),
    "ｚ": (60, -3),
    "𩸽": (120, 9_000_000),
    "ELEVEN_LONG": (40, 50),
    "": (25, 10),
    "FEW": (3, 99_999_990),
}
PADDED_CODES = [
    "0050",
    "0050",
    "0050",
    " 0050\t",
    "50",
    "　50",
    "𩸽",
    "ELEVEN_LONG",
    " ",
]
INPUT_CODES = [
    *PADDED_CODES,
    None,
    "0050.TW",
    "50.TWO",
    "50 .TW",
    "50.tw",
    "..TWTW",
    "FEW",
]
NAMES = [None, "", " name ", "𩸽" * 100, "x" * 101, 'a,"b"']
EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        " ",
        "--",
        "X0.00",
        "除息",
        "nan",
        "inf",
        "1_000",
        "12.5.0",
        "1d",
        "0x10",
        "١٢",
    ],
    *[
        "▲1.5",
        "▽ 2.005",
        "▼-1",
        "+7",
        "-12.9",
        "-0.004",
        ".5",
        "5.",
        "1,234.565",
        "1 200",
        ",",
    ],
    *[
        "0.125",
        "0.135",
        "0.12500000001",
        "1e3",
        "1.25E-1",
        "1e+2",
        "\t7\n",
        "\xa07　",
        "7\n+",
    ],
    *[
        "99999999.994",
        "99999999.995",
        "9223372036854775807.9",
        "9223372036854775808",
        "1e25",
    ],
    *['say "1"', "1\r\n2", "back\\slash\\"],
]
EDGE_CASE_BODIES = [
    *[
        None,
        "",
        "<html></html>",
        "null",
        "[]",
        '"OK"',
        "{}",
        '{"stat":"OK"',
        '{"stat":"OK"} x',
    ],
    *[
        '{"stat":"OK"}',
        '{"stat":"OK","data":null}',
        '{"stat":"OK","data":[]}',
        '{"stat":"BUSY"}',
    ],
    *['{"stat":"OK","data":"none"}', '{"stat":"OK","data":[[]]}'],
    *['{"stat":"OK "}', "{'stat':'OK'}"],
]

START_DATE = date(2023, 10, 1)

# Daylight saving time starts in New York on this date (02:00 jumps to 03:00).
BASE_TIMESTAMP = datetime(2024, 3, 10, 1, 58)


def write_tables(output_dir, seed=7):
    rng = random.Random(seed)
    history = list(_generate_history(rng))
    tables = {
        "daily_price": history,
        "price_updates": _with_duplicates(rng, _generate_updates(rng, history)),
        "raw_payload": _with_duplicates(rng, _generate_responses(rng)),
        "staged_bars": _generate_staged_rows(rng),
        "constituents": _generate_constituents(rng),
        "watchlist": _generate_watchlist(rng),
        "analysis_requests": _with_duplicates(rng, _generate_requests(rng)),
        "corporate_actions": _with_duplicates(rng, _actions(rng)),
    }
    for name, rows in tables.items():
        shuffled = list(rows)
        rng.shuffle(shuffled)
        write_parquet(output_dir / f"{name}.parquet", shuffled, INPUT_SCHEMAS[name])


def _with_duplicates(rng, rows):
    return [row for row in rows for _ in range(rng.choice([1, 1, 1, 3]))]


def _maybe_edge_case(rng, default, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_history(rng):
    for code, (num_days, base_price) in SYMBOLS.items():
        drift_cents, trend = 0, None
        for offset in range(num_days):
            drift_cents += rng.randint(-4, 4) - round(drift_cents / 8)
            trend = _maybe_edge_case(rng, trend, TRENDS, 0.3)
            close = to_price(base_price) + Decimal(drift_cents) / 100
            if offset % 7 != 6 and rng.random() > 0.03:
                yield {
                    "stock_code": code,
                    "trade_date": START_DATE + timedelta(days=offset),
                    **{
                        name: _maybe_edge_case(rng, close, [None, 0, -close])
                        for name in BAR_VALUE_COLUMNS
                    },
                    "capacity": _maybe_edge_case(rng, 1000, [None, -1, 2**63 - 1]),
                    "trade_count": _maybe_edge_case(rng, 10, [None, 0]),
                    "close_price": None if offset in (30, 400, 401) else close,
                    "trend": _maybe_edge_case(rng, trend, [None, "", "other"]),
                }


def _generate_updates(rng, history):
    for update_id in range(2500):
        bar = dict(rng.choice(history[:2] if update_id % 3 == 0 else history))
        bar["close_price"] = _maybe_edge_case(
            rng, bar["close_price"], [None, to_price(1)], 0.01
        )
        bar["trade_count"] = rng.choice([None, 1])
        bar["stock_code"] = _maybe_edge_case(
            rng, bar["stock_code"], [None, "NEW"], 0.05
        )
        trade_date = bar["trade_date"]
        bar["trade_date"] = _maybe_edge_case(
            rng, trade_date, [None, trade_date + timedelta(days=1)]
        )
        loaded_at = BASE_TIMESTAMP + timedelta(
            minutes=rng.choice([0, 30, 70, 90, 2000, 50_000])
        )
        yield {**bar, "update_id": update_id - 100, "loaded_at": loaded_at}


def _generate_feed_row(rng, month, error_rate):
    roc_date = f"113/{month:02d}/{rng.randint(1, 28):02d}"
    invalid_dates = [None, "", "113-01-02", "112/02/29", "113/1/2/3", "小計"]
    amounts = (f"{rng.randint(990, 1010):,}.50" for _ in BAR_VALUE_COLUMNS)
    cells = [
        _maybe_edge_case(rng, amount, EDGE_CASE_NUMBERS, error_rate)
        for amount in amounts
    ]
    row = [
        _maybe_edge_case(
            rng,
            _maybe_edge_case(rng, roc_date, [" 113/1/9　", "99/12/31"]),
            invalid_dates,
            error_rate,
        )
    ]
    row += cells
    return _maybe_edge_case(
        rng, row, [row[:8], [*row, "extra"], [*row[:8], 12], [], None, "text"], 0.03
    )


def _generate_responses(rng):
    for response_id in range(500):
        load_id, month = rng.choice([1, 1, 1, 2, *range(3, 12)]), rng.randint(1, 4)
        error_rate = 0.1 if load_id < 4 else 0
        rows = [
            _generate_feed_row(rng, month, error_rate)
            for _ in range(rng.randint(1, 12))
        ]
        body = json.dumps(
            {"data": rows, "stat": "OK"},
            ensure_ascii=rng.choice([True, False]),
            indent=rng.choice([None, 1]),
        )
        yield {
            "response_id": response_id,
            "load_id": load_id,
            "fetched_at": BASE_TIMESTAMP
            + timedelta(seconds=rng.choice([0, 30, 60, 60.000001, 150, 3750])),
            "stock_code": rng.choice(PADDED_CODES if error_rate else PADDED_CODES[:-2]),
            "request_date": _maybe_edge_case(
                rng, f"2024{month:02d}01", ["20211201", "soon"], 0.05
            ),
            "endpoint_rank": rng.choice([0, 0, 1, 1, 2]),
            "http_status": _maybe_edge_case(
                rng, 200, [None, 399, 400, 503], 3 * error_rate
            ),
            "body": _maybe_edge_case(rng, body, EDGE_CASE_BODIES, 4 * error_rate),
        }


def _generate_staged_rows(rng):
    edge_case_dates = [
        None,
        "",
        "NaT",
        "2023-02-29",
        "2024-1-2",
        " 2024-01-02\n",
        "2024-01-02T00",
    ]
    for row_id in range(600):
        yield {
            "row_id": row_id,
            "batch_id": rng.randint(1, 4),
            "trade_date": _maybe_edge_case(
                rng, f"2024-01-{rng.randint(1, 31):02d}", edge_case_dates
            ),
            "stock_code": rng.choice(INPUT_CODES),
            **{
                name: _maybe_edge_case(
                    rng, f"{rng.randint(1, 99)}.0", EDGE_CASE_NUMBERS
                )
                for name in BAR_VALUE_COLUMNS
            },
        }


def _generate_constituents(rng):
    for offset in (40, 70, 71, 200, 290, 500):
        for code in [*SYMBOLS, "GONE"]:
            if rng.random() < 0.7:
                yield {
                    "snapshot_date": START_DATE + timedelta(days=offset),
                    "stock_code": code,
                    "stock_name": rng.choice(NAMES),
                }
    yield {
        "snapshot_date": date(2026, 3, 31),
        "stock_code": "50",
        "source_note": "early",
    }


def _generate_watchlist(rng):
    for entry_id in range(40):
        yield {
            "entry_id": entry_id,
            "stock_code": rng.choice(INPUT_CODES),
            "stock_name": rng.choice(NAMES),
        }


def _generate_requests(rng):
    edge_cases = [
        None,
        "",
        "0",
        "-1",
        "+02",
        " 3\t",
        "2.0",
        "三",
        "1234567890",
        "999999999",
    ]
    jobs = [
        "trend",
        "trend",
        "trend",
        "rule1",
        "rule1_5",
        "rule2",
        "rule2_6",
        "TREND",
        None,
    ]
    for request_id in range(500):
        yield {
            "request_id": request_id,
            "requested_at": BASE_TIMESTAMP,
            "job_name": rng.choice(jobs),
            "stock_code": rng.choice(INPUT_CODES),
            "ma_type": rng.choice(["MA5", "ma20", " Ma60 ", "MA240", "MA30", None]),
            "lookback_days": _maybe_edge_case(
                rng, str(rng.choice([1, 2, 9, 14, 15, 300])), edge_cases, 0.3
            ),
            "decision_days": _maybe_edge_case(
                rng, str(rng.randint(1, 3)), edge_cases, 0.2
            ),
            "tolerance_days": _maybe_edge_case(
                rng, str(rng.randint(1, 7)), edge_cases, 0.3
            ),
        }


def _actions(rng):
    for action_id in range(150):
        ratio = rng.choice([None, None, "1", "2", "0.5", "1.03", "0", "-2"])
        dividend = rng.choice([None, None, "0", "0.01", "0.05", "3", "-1", "9000"])
        yield {
            "action_id": action_id,
            "announced_at": BASE_TIMESTAMP + timedelta(hours=rng.randrange(3)),
            "stock_code": rng.choice([*SYMBOLS, "0050", "50", "UNKNOWN", None]),
            "ex_date": _maybe_edge_case(
                rng, START_DATE + timedelta(days=30 * rng.randint(-1, 9)), [None]
            ),
            "split_ratio": ratio and Decimal(ratio),
            "cash_dividend": dividend and Decimal(dividend),
        }
