"""Tests that approximate aggregates stay within their documented error bounds."""

import math

import numpy as np
import pytest

from tests.support import run_sql, collect_sorted_tuples
from trendmill.operators.market import QUANTILES
from trendmill.queries import sql_parts
from trendmill.queries.deliveries import update_distinct_counts
from trendmill.queries.market import deviation_quantiles


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def spans(pdf, time_col, *date_formats):
    groups = {"all": pdf}
    for date_format in date_formats:
        groups |= dict(list(pdf.groupby(pdf[time_col].dt.strftime(date_format))))
    return groups


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    updates = run_sql("FROM price_updates", data_dir).to_pandas()
    valid_updates = updates.dropna(subset=["stock_code", "trade_date"])
    groups = spans(valid_updates, "loaded_at", "%Y-%m-%d", "%Y-%m")
    estimates = collect_sorted_tuples(update_distinct_counts(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(groups)
    for period, row_count, symbol_count, bar_count in estimates:
        group = groups[period]
        assert row_count == len(group)
        assert symbol_count == pytest.approx(group.stock_code.nunique(), rel=0.05)
        assert bar_count == pytest.approx(
            len(set(zip(group.stock_code, group.trade_date))), rel=0.05
        )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    prices = run_sql(f"FROM {sql_parts.PRICES}", data_dir).to_pandas(
        date_as_object=False
    )
    close = prices.close_price.astype(float)
    average = prices.ma20.astype(float)
    deviations = prices.assign(deviation=close / average - 1)[
        (close > 0) & (average > 0)
    ]
    groups = spans(deviations, "trade_date", "%Y-%m")
    estimates = collect_sorted_tuples(deviation_quantiles(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(groups)
    for period, count, *quantiles in estimates:
        sorted_values = np.sort(groups[period].deviation)
        assert count == len(sorted_values) and quantiles == sorted(quantiles)
        for probability, estimate in zip(QUANTILES.values(), quantiles):
            min_rank = max(math.floor((probability - 0.002) * count), 1)
            max_rank = min(math.ceil((probability + 0.002) * count) + 1, count)
            assert (
                sorted_values[min_rank - 1] - 1e-12
                <= estimate
                <= sorted_values[max_rank - 1] + 1e-12
            )
