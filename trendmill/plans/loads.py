"""Load landed responses into the store."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trendmill.arguments import DEFAULT_TREND, MonthRange, TrendSettings
from trendmill.operators import payloads
from trendmill.operators.constituents import validate_watchlist, snapshot
from trendmill.plans.merges import MergeResult, merge_bars, prepare_merge
from trendmill.plans.signals import refresh_signals
from trendmill.plans.upserts import WATCHLIST_NOTE, merge_snapshot
from trendmill.schemas import MONTH_KEY
from trendmill.session import temporary_tables, written
from trendmill.sources.response_files import read_response_files
from trendmill.sources.store import PriceStore

log = logging.getLogger(__name__)


class LoadRejected(RuntimeError):
    """Raised when a load fails validation, before any table is modified."""


@dataclass(frozen=True)
class LoadReport:
    """Counts of symbols written, bars written and rows quarantined by a load."""

    symbols: int
    bars: int
    quarantined: int


def load_history(
    store: PriceStore,
    responses: DataFrame,
    watchlist: DataFrame,
    months: MonthRange | None,
    snapshot_date: date,
    source_note: str = WATCHLIST_NOTE,
    strict: bool = False,
) -> LoadReport:
    """Store the watchlist as a snapshot, and the responses as bars with their moving averages.

    Invalid bars, months without a usable response and invalid watchlist entries are quarantined.
    The load is rejected if it has no bars or, when `strict`, if anything was quarantined.
    """
    entries = validate_watchlist(watchlist)
    symbols = snapshot(entries, snapshot_date, source_note)
    candidate_metrics = Observation()
    invalid_entry_metrics = Observation()
    row_count = F.count("*").alias("rows")
    error_count = F.count("fault").alias("faults")
    candidates = written(
        payloads.parse_load_candidates(responses, months).observe(
            candidate_metrics, row_count, error_count
        )
    )
    store.quarantine("raw_payload", payloads.faults(candidates))
    store.quarantine(
        "watchlist",
        entries.filter("reason IS NOT NULL").observe(invalid_entry_metrics, row_count),
    )
    quarantined = candidate_metrics.get["faults"] + invalid_entry_metrics.get["rows"]
    if strict and quarantined:
        raise LoadRejected(f"{quarantined} rows were quarantined in {store.location}")
    if candidate_metrics.get["rows"] == candidate_metrics.get["faults"]:
        raise LoadRejected("the responses hold no bars for the months asked for")
    constituent_result = merge_snapshot(store, symbols)
    price_result = merge_bars(store.prices, payloads.deduplicate_bars(candidates))
    report = LoadReport(constituent_result.written, price_result.written, quarantined)
    log.info("loaded %s: %s", store.location, report)
    return report


def reload_history(
    store: PriceStore, responses: DataFrame, months: MonthRange | None = None
) -> MergeResult:
    """Merge responses into the stored prices, preserving the stored trends.

    Averages are computed over the merged history, so a partial reload never clears a valid average.
    """
    candidates = written(payloads.parse_load_candidates(responses, months))
    store.quarantine("raw_payload", payloads.faults(candidates))
    return merge_bars(store.prices, payloads.deduplicate_bars(candidates))


def load_response_files(
    store: PriceStore, folder: str, months: MonthRange | None = None
) -> DataFrame:
    """Merge a folder of saved responses into the store and return per-file load statistics.

    The many small files are read only once. Invalid bars, months without a usable file, and files
    with unrecognized paths are quarantined.
    """
    files = written(read_response_files(store.spark, folder).hint("rebalance", "path"))
    unrecognized_files = files.filter("is_stray").select(
        "path", F.lit("unknown_path").alias("reason")
    )
    store.quarantine("response_files", unrecognized_files)
    responses = files.filter("NOT is_stray")
    preferred = written(payloads.select_preferred_responses(responses))
    candidates = written(payloads.parse_candidate_bars(preferred))
    candidates_in_range = payloads.filter_by_months(candidates, months)
    store.quarantine("raw_payload", payloads.faults(candidates_in_range))
    deduplicated_bars = payloads.deduplicate_bars(candidates_in_range)
    merge_bars(store.prices, deduplicated_bars)
    return (
        responses.select(
            "response_id", *MONTH_KEY, "endpoint_rank", "http_status", "byte_count"
        )
        .join(
            payloads.summarize_response_contributions(
                preferred, candidates, deduplicated_bars
            ),
            "response_id",
            "left",
        )
        .fillna(False)
        .fillna(0, ["parsed_bars", "faulty_bars", "stored_bars", "close_sum"])
    )


def payloads_to_signals(
    store: PriceStore,
    responses: DataFrame,
    run_id: str,
    months: MonthRange | None = None,
    settings: TrendSettings = DEFAULT_TREND,
) -> DataFrame:
    """Compute and store prices, averages, trends and signals from responses; return the signals.

    Calling again with the same `run_id` resumes the run, skipping tables it already published.
    """
    if not run_id:
        raise ValueError("the run id must not be empty")
    merge = None
    with temporary_tables(store.spark):
        if store.prices.manifest().tag != run_id:
            candidates = written(payloads.parse_load_candidates(responses, months))
            store.quarantine("raw_payload", payloads.faults(candidates))
            merge = prepare_merge(
                store.prices, payloads.deduplicate_bars(candidates), settings
            )
            merge.publish(run_id)
        if store.signals.manifest().tag != run_id:
            refresh_signals(store, merge, run_id)
    return store.signals.read()
