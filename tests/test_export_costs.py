"""Tests for the number of rows written by a legacy-format export."""

from tests.costs import counted_rows
from tests.support import bars, collect_sorted_tuples
from trendmill.plans.legacy_export import export_changes
from trendmill.sources.store import PriceStore


def test_export_writes_each_changed_row_once(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path / "store"))
    export_dir = tmp_path / "exports"
    for closes, expected in [([1, 2], (2, 0, 2)), ([1, None, 3], (1, 1, 2))]:
        store.prices.publish(bars(spark, A=closes, LONGER_THAN_TEN=closes))
        with counted_rows(spark) as counts:
            assert (
                export_changes(spark, store.location, str(export_dir))["prices"]
                == expected
            )
        assert counts["written"] == sum(expected)
    rejected_df = spark.read.parquet(
        str(max(export_dir.glob("v*")) / "set_aside" / "prices")
    )
    reason = "stock_code: too_long"
    assert collect_sorted_tuples(rejected_df, "close_price", "reason") == [
        (3, reason),
        (None, reason),
    ]
