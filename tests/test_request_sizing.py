"""Tests that trend requests scale partition count, not partition size, with the price data."""

import re

from tests.support import make_df, get_physical_plan
from trendmill.operators.requests import (
    parse_and_validate_requests,
    build_trend_responses,
)
from trendmill.schemas import ANALYSIS_REQUESTS
from trendmill.session import checkpoint_reliably


def test_trend_request_partition_count_scales_linearly_with_input_size(spark):
    request_row = {
        "request_id": 1,
        "job_name": "trend",
        "stock_code": "1",
        "ma_type": "MA5",
    }
    request_row |= {"lookback_days": "3", "decision_days": "2"}
    validated_df = checkpoint_reliably(
        parse_and_validate_requests(make_df(spark, [request_row], ANALYSIS_REQUESTS))
    )

    def get_partition_count(row_count):
        market_df = spark.range(row_count).selectExpr(
            "string(id DIV 500) AS stock_code",
            "DATE '2024-01-01' + int(id % 500) AS trade_date",
            "id % 7 AS close_price",
        )
        plan = get_physical_plan(build_trend_responses(validated_df, market_df))
        (partition_count,) = set(
            re.findall(r"hashpartitioning\(stock_code#\d+, (\d+)\)", plan)
        )
        return int(partition_count)

    assert get_partition_count(3 * 10**9) == 10 * get_partition_count(3 * 10**8)
