"""Tests that fitting trend settings scales by adding partitions rather than enlarging them."""

import re

from tests.support import get_physical_plan
from trendmill.operators.averages import with_moving_averages
from trendmill.operators.tuning import fit_trend_settings
from trendmill.schemas import DAILY_PRICE
from trendmill.sources.tables import conform_to_schema


def test_partition_count_scales_linearly_with_input_size(spark):
    def get_partition_count(row_count):
        df = spark.range(row_count).selectExpr(
            "id AS stock_code", "string(id) AS trend"
        )
        history = conform_to_schema(df, DAILY_PRICE, DAILY_PRICE.names)
        settings_df = fit_trend_settings(with_moving_averages(history))
        return int(
            re.search(
                r"hashpartitioning\(stock_code#\d+, (\d+)\)",
                get_physical_plan(settings_df),
            )[1]
        )

    assert get_partition_count(3 * 10**9) == 10 * get_partition_count(3 * 10**8)
