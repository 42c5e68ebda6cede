"""Tests for parsing numbers, dates and stock codes. The malformed inputs are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df
from trendmill.functions.dates import epoch_micros, parse_iso_date, parse_roc_date
from trendmill.functions.numbers import (
    FEED_FORMAT,
    GROUPED_FORMAT,
    PLAIN_FORMAT,
    divide_half_even,
    parse_small_integer,
)
from trendmill.functions.text import strip, remove_market_suffix
from trendmill.schemas import BIGINT, PRICE, TEXT, TIMESTAMP, VALUE_TYPES, schema_of


def evaluate(spark, expression, cells, data_type=TEXT):
    df = make_df(
        spark, [{"cell": cell} for cell in cells], schema_of(cell=data_type)
    ).repartition(1)
    return dict(df.select("cell", expression).collect())


def to_decimals(text_by_cell):
    return {
        cell: None if text is None else Decimal(text)
        for cell, text in text_by_cell.items()
    }


def test_feed_amounts(spark):
    expected = to_decimals(
        {
            "1,234.50": "1234.50",
            "+5.00": "5",
            "▲1.5": "1.5",
            "△1.5": "1.5",
            "▼2.00": "-2",
            "▽ 2.00": "-2",
            " 0.00": "0",
            "0.125": "0.12",
            "0.135": "0.14",
            "0.125" + "0" * 60 + "1": "0.13",
            "1e3": "1000",
            "\t7\n": "7",
            "1e-999999999": "0",
            "0e999999999999": "0",
            "0" * 60 + "1.5": "1.5",
            **dict.fromkeys(
                [None, "", "--", "X0.00", "X1.50", "除權息", "None", "nan", "inf"]
            ),
            **dict.fromkeys(["▼-1", "1_000", "١٢", "1d", "7\n+", "."]),
        }
    )
    assert evaluate(spark, FEED_FORMAT.read("cell", PRICE), expected) == expected


def test_feed_counts_truncate_toward_zero(spark):
    expected = {
        "1,234.50": 1234,
        "-12.9": -12,
        "▼2.00": -2,
        "-0.5": 0,
        "0." + "9" * 40: 0,
        "1e3": 1000,
        "9223372036854775807.999": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    }
    assert evaluate(spark, FEED_FORMAT.read("cell", BIGINT), expected) == expected


def test_staged_commas_are_allowed_in_counts_only(spark):
    cells = ["1,200", "1 200", "▲5"]
    counts = evaluate(spark, GROUPED_FORMAT.read("cell", BIGINT), cells)
    assert counts == dict(zip(cells, [1200, None, None]))
    assert evaluate(spark, PLAIN_FORMAT.read("cell", PRICE), cells) == dict.fromkeys(
        cells
    )


def test_overflow_is_checked_after_rounding(spark):
    expected = {
        "99999999.994": False,
        "99999999.995": True,
        "1e99999999999": True,
        "n/a": False,
    }
    df = make_df(spark, [{"cell": cell} for cell in expected], schema_of(cell=TEXT))
    parsed_df = df.withColumn("amount", PLAIN_FORMAT.read("cell", PRICE))
    assert (
        dict(
            parsed_df.select("cell", PLAIN_FORMAT.overflows("cell", "amount")).collect()
        )
        == expected
    )


def exactly(text, data_type):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
        return None
    if data_type == BIGINT:
        integer_part = int(Fraction(text))
        return integer_part if -(2**63) <= integer_part < 2**63 else None
    cents = round(Fraction(text) * 100)
    return Decimal(cents).scaleb(-2) if abs(cents) < 10**data_type.precision else None


NUMBER_LIKE = st.from_regex(
    r"[+-]?[0159]{0,21}\.?[0459]{0,25}([eE][+-]?[012]?[0-9])?", fullmatch=True
)


@pytest.mark.parametrize("name", ["capacity", "volume", "close_price"])
@settings(max_examples=5, deadline=None, derandomize=True)
@given(texts=st.sets(NUMBER_LIKE, min_size=40, max_size=60))
def test_number_parsing_matches_exact_arithmetic(spark, name, texts):
    data_type = VALUE_TYPES[name]
    expected = {text: exactly(text, data_type) for text in texts}
    assert evaluate(spark, PLAIN_FORMAT.read("cell", data_type), texts) == expected


def test_division_rounds_half_even(spark):
    pairs = [
        {"top": numerator, "bottom": denominator}
        for numerator in range(30)
        for denominator in range(1, 9)
    ]
    df = make_df(spark, pairs, schema_of(top=BIGINT, bottom=BIGINT))
    result_df = df.select("*", divide_half_even(df.top, df.bottom))
    for numerator, denominator, quotient in result_df.collect():
        assert quotient == round(Fraction(numerator, denominator))


def test_small_integers(spark):
    expected = {"+05": 5, " -3\t": -3, "999999999": 999999999}
    expected |= dict.fromkeys(["5.0", "1234567890", "三", "", None])
    assert evaluate(spark, parse_small_integer("cell"), expected) == expected


def test_roc_dates(spark):
    expected = {
        "111/01/03": date(2022, 1, 3),
        " 99/1/4\N{IDEOGRAPHIC SPACE}": date(2010, 1, 4),
        "113/02/29": date(2024, 2, 29),
        "0113/002/009": date(2024, 2, 9),
        "8088/12/31": date(9999, 12, 31),
        **dict.fromkeys(
            ["112/02/29", "111-01-03", "111/01/03/9", "111/13/01", "8089/1/1"]
        ),
        **dict.fromkeys(["2147483647/1/1", "1/99999999999/1", "-1/1/1", "", None]),
    }
    assert evaluate(spark, parse_roc_date("cell"), expected) == expected


def test_iso_dates(spark):
    expected = {" 2024-02-29\n": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    expected |= dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-09 10:00", "0000-01-01", None]
    )
    assert evaluate(spark, parse_iso_date("cell"), expected) == expected


def test_elapsed_time_ignores_daylight_saving(spark):
    timestamps = [datetime(2024, 3, 10, hour, 30, 0, 1) for hour in (1, 2, 3)]
    micros = evaluate(spark, epoch_micros("cell"), timestamps, TIMESTAMP)
    elapsed = [micros[timestamp] - micros[timestamps[0]] for timestamp in timestamps]
    assert elapsed == [0, 3_600_000_000, 7_200_000_000]


def test_strip_removes_all_unicode_whitespace(spark):
    spaces = "".join(filter(str.isspace, map(chr, range(32, 0x3001)))) + "\t\n\v\f\r"
    assert list(evaluate(spark, strip("cell"), [f"{spaces}a b{spaces}"]).values()) == [
        "a b"
    ]


def test_market_suffix(spark):
    expected = {
        " 0050.TW ": "0050",
        "50.TWO": "50O",
        "50 .TW": "50 ",
        "50.tw": "50.tw",
        None: None,
    }
    assert evaluate(spark, remove_market_suffix("cell"), expected) == expected
