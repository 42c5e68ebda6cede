"""Tests that call replay scales partition count, not partition size, with the price data."""

import re
from datetime import datetime

from tests.support import make_df, get_physical_plan
from trendmill.operators.call_replay import replay_call_results
from trendmill.operators.requests import parse_and_validate_requests
from trendmill.schemas import ANALYSIS_REQUESTS
from trendmill.session import checkpoint_reliably


def test_replay_partition_count_scales_linearly_with_input_size(spark):
    request_row = {
        "request_id": 1,
        "requested_at": datetime(2025, 1, 1),
        "job_name": "rule1",
    }
    requests_df = make_df(spark, [request_row | {"stock_code": "1"}], ANALYSIS_REQUESTS)
    validated_df = checkpoint_reliably(parse_and_validate_requests(requests_df))

    def get_partition_count(row_count):
        market_df = spark.range(row_count).selectExpr(
            "string(id DIV 500) AS stock_code",
            "DATE '2024-01-01' + int(id % 500) AS trade_date",
            "id % 7 AS close_price",
            "string(NULL) AS trend",
        )
        plan = get_physical_plan(replay_call_results(validated_df, market_df))
        return max(
            map(int, re.findall(r"hashpartitioning\(stock_code#\d+, (\d+)\)", plan))
        )

    assert get_partition_count(3 * 10**9) == 10 * get_partition_count(3 * 10**8)
