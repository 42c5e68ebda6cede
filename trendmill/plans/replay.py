"""Apply landed loads atomically, using a ledger to resume interrupted runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.operators import payloads
from trendmill.operators.skew import salted_join
from trendmill.plans.merges import merge_bars
from trendmill.session import written
from trendmill.sources.store import PriceStore


def replay_loads(store: PriceStore, responses: DataFrame) -> DataFrame:
    """Apply loads not yet in the ledger and return the prices with their `load_id`.

    A load is rejected entirely if it has a month without a usable response, an invalid bar, or no
    bars. The last accepted load wins for each bar, so all loads can be applied in a single merge.
    The ledger is written last, so an interrupted run just repeats the same idempotent merge.
    Each load is validated only once, so all of its responses must have landed by then.
    """
    processed_loads = store.load_ledger.read()
    pending_loads = (
        responses.select("load_id").distinct().join(processed_loads, "load_id", "anti")
    )
    (first_pending_id,) = pending_loads.agg(F.min("load_id")).first()
    if first_pending_id is not None:
        recent_responses = responses.filter(F.col("load_id") >= first_pending_id)
        candidates = written(payloads.parse_load_candidates(recent_responses))
        store.quarantine("cancelled_loads", payloads.faults(candidates))
        validation_results = payloads.validate_loads_from_candidates(
            recent_responses, candidates
        )
        new_results = written(
            validation_results.join(processed_loads, "load_id", "anti")
        )
        accepted_loads = new_results.filter(
            F.col("verdict") == payloads.ACCEPTED
        ).select("load_id")
        bars = salted_join(
            candidates, accepted_loads, ["load_id"], spread_by="response_id"
        )
        merge_bars(store.prices, payloads.deduplicate_bars(bars))
        store.load_ledger.publish(processed_loads.unionByName(new_results))
    return store.prices.read()


def get_rejected_load_errors(store: PriceStore) -> DataFrame:
    """Return the errors that caused load rejections: invalid bars and months without responses."""
    return store.quarantined("cancelled_loads", all_runs=True).distinct()
