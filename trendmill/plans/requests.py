"""Process queued analysis requests against the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.operators import requests
from trendmill.operators.averages import with_moving_averages
from trendmill.operators.call_replay import replay_call_results
from trendmill.operators.sql_functions import register_procedures
from trendmill.plans.merges import is_maintained
from trendmill.plans.trends import choose_trends
from trendmill.session import checkpoint_reliably
from trendmill.sources.store import PriceStore


def answer_signal_requests(store: PriceStore, queue: DataFrame) -> DataFrame:
    """Quarantine invalid requests and answer signal requests from the stored prices."""
    return requests.build_signal_responses(
        _validate_queued_requests(store, queue), store.prices.read()
    )


def answer_trend_requests(store: PriceStore, queue: DataFrame) -> DataFrame:
    """Quarantine invalid requests and answer trend requests from the stored prices."""
    return requests.build_trend_responses(
        _validate_queued_requests(store, queue), store.prices.read()
    )


def replay_calls(spark: SparkSession, location: str, queue: DataFrame) -> DataFrame:
    """Replay requests as if in time order; a trend request relabels its symbol for later requests.

    Invalid requests are quarantined. The store is written once, with each symbol's latest settings.
    """
    store = PriceStore.open(spark, location)
    parsed_requests = _validate_queued_requests(store, queue)
    responses = replay_call_results(parsed_requests, store.prices.read())
    choose_trends(store, requests.get_latest_trend_settings(parsed_requests))
    return responses


def register_store_in_sql(store: PriceStore, table_name: str) -> None:
    """Register the live prices in SQL as `table_name`, along with the five procedures on them.

    Both reflect later writes. Call this again only if the number of buckets changes.
    """
    prices = store.prices.attach(table_name)
    register_procedures(
        prices if is_maintained(store.prices) else with_moving_averages(prices)
    )


def _validate_queued_requests(store: PriceStore, queue: DataFrame) -> DataFrame:
    parsed_requests = checkpoint_reliably(requests.parse_and_validate_requests(queue))
    store.quarantine(
        "analysis_requests", parsed_requests.filter(F.col("verdict") != requests.VALID)
    )
    return parsed_requests
