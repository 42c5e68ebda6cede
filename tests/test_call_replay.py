"""Tests for replaying a call queue in which trend calls update the labels that later calls read."""

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import make_bar_rows, column, day, make_df, collect_sorted_tuples
from trendmill.labels import DOWN, FALSE_BREAK_BUY, FLAT, UP
from trendmill.operators.skew import forward_fill
from trendmill.plans.merges import publish_history
from trendmill.plans.requests import replay_calls
from trendmill.schemas import ANALYSIS_REQUESTS, DAILY_PRICE
from trendmill.sources.store import PriceStore


def test_detector_calls_use_labels_from_preceding_trend_call(spark, tmp_path):
    # A steady rise with a one-day dip, which signals a buy on day 32 only if that day's label is UP.
    closes = [*range(100, 130), 110, 131, 132]
    history = make_bar_rows("A", closes, trend=DOWN) + make_bar_rows(
        "B", closes, trend=UP
    )
    store = PriceStore(spark, str(tmp_path))
    publish_history(store.prices, make_df(spark, history, DAILY_PRICE))
    before = store.prices.read()
    calls = [
        (9, 0, "rule2", "A", None, None, None, "1"),
        (2, 1, "trend", " A", "ma20", "3", "2", None),
        (3, 1, "rule2", "A", None, None, None, "1"),
        (4, 2, "trend", "A", "MA30", "3", "2", None),
        (5, 3, "trend", "A", "MA5", "3", "3", None),
        (1, 4, "rule2_6", "A", None, None, None, "1"),
        (6, 4, "rule2", "B", None, None, None, "1"),
        (7, 4, "trend", "unknown", "MA5", "3", "3", None),
    ]
    timestamped_calls = [
        (call[0], datetime(2024, 3, 1, call[1]), *call[2:]) for call in calls * 2
    ]
    queue = make_df(
        spark,
        [dict(zip(ANALYSIS_REQUESTS.names, call)) for call in timestamped_calls],
        ANALYSIS_REQUESTS,
    )
    assert collect_sorted_tuples(replay_calls(spark, store.location, queue)) == [
        (1, "rule2_6", "A", 5, 0, None, None),
        (2, "trend", "A", 2, 14, day(32), UP),
        (3, "rule2", "A", 2, 1, day(32), FALSE_BREAK_BUY),
        (5, "trend", "A", 5, 29, day(32), FLAT),
        (6, "rule2", "B", None, 1, day(32), FALSE_BREAK_BUY),
        (7, "trend", "unknown", 7, 0, None, None),
        (9, "rule2", "A", None, 0, None, None),
    ]
    after = store.prices.read()
    assert collect_sorted_tuples(after.drop("trend")) == collect_sorted_tuples(
        before.drop("trend")
    )
    assert column(after.filter("stock_code = 'A'"), "trend") == [None] * 4 + [FLAT] * 29
    assert set(column(after.filter("stock_code = 'B'"), "trend")) == {UP}
    assert collect_sorted_tuples(store.quarantined("analysis_requests"), "verdict") == [
        ("bad_average",)
    ]


def test_forward_fill_propagates_across_partitions_of_skewed_key(spark):
    df = spark.range(5000).selectExpr(
        "id",
        "if(id % 10 = 0, id % 7, 0) AS own",
        "if(id % 1700 = 900, id, NULL) AS value",
    )
    expected_value = F.last("value", True).over(Window.partitionBy("own").orderBy("id"))
    filled_df = forward_fill(df, "value", ["id"], ["own"])
    assert collect_sorted_tuples(filled_df, *df.columns) == collect_sorted_tuples(
        df.withColumn("value", expected_value)
    )
