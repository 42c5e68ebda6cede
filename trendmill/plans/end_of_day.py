"""Nightly job that loads one day's bars for the whole market and writes the closing report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.arguments import DEFAULT_TREND
from trendmill.operators.keyed import key_checked
from trendmill.operators.signals import with_signal_detections
from trendmill.plans.merges import is_maintained, market_settings, prepare_merge
from trendmill.plans.signals import replace_revised_signals
from trendmill.schemas import (
    MA_TYPES,
    BAR_KEY,
    BIGINT,
    DATE,
    PRICE,
    SYMBOL_STATES,
    TEXT,
    schema_of,
)
from trendmill.session import temporary_tables
from trendmill.sources.folders import VersionLog
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import conform_to_schema, read_parquet

CLOSING_SHEET = schema_of(
    run_date=DATE,
    stock_code=TEXT,
    first_date=DATE,
    last_date=DATE,
    bar_count=BIGINT,
    close_price=PRICE,
    **MA_TYPES,
    trend=TEXT,
    breakout_signal=TEXT,
    false_break_signal=TEXT,
)


def run_end_of_day(spark: SparkSession, location: str, bars: DataFrame) -> DataFrame:
    """Store one day's bars with averages, trends and signals; write and return the closing report.

    Earlier months are read only if corrections left stale labels in them. The job is idempotent:
    the report is written last, so a failed run is safe to retry, and rerunning a completed one
    writes nothing. Once later dates are stored, a date can only be corrected by an upsert.
    """
    store = PriceStore.open(spark, location)
    run_date, max_date = bars.agg(F.min("trade_date"), F.max("trade_date")).first()
    if run_date is None or run_date != max_date:
        raise ValueError("a run takes the bars of exactly one day")
    report_versions = _get_report_versions(store, run_date)
    settings = market_settings(store.prices) or DEFAULT_TREND
    existing_report = report_versions.latest()
    is_backdated = (_get_latest_trade_date(store) or run_date) > run_date
    is_complete = existing_report and (
        is_backdated or existing_report.tag == store.prices.manifest().folder
    )
    with temporary_tables(spark):
        revision = prepare_merge(store.prices, key_checked(bars, BAR_KEY), settings)
        if revision.changes_rows or not is_complete:
            if is_backdated:
                raise ValueError(f"the store already holds days after {run_date}")
            revision.publish()
            replace_revised_signals(store, revision)
            report = build_closing_report(
                store.prices.read_summaries(SYMBOL_STATES), run_date
            )
            report_versions.add(
                report.write.format("parquet"), tag=store.prices.manifest().folder
            )
    return read_closing_report(store, run_date)


def read_closing_report(store: PriceStore, run_date: date) -> DataFrame:
    """Read the latest version of the closing report for `run_date`."""
    if not (version := _get_report_versions(store, run_date).latest()):
        raise LookupError(f"no run has closed {run_date} in {store.location}")
    return read_parquet(store.spark, version.path, CLOSING_SHEET)


def build_closing_report(states: DataFrame, run_date: date) -> DataFrame:
    """Return each symbol's date range, bar count and latest row, regardless of age.

    Signals are included only if that row is from `run_date`.
    """
    summary_cols = "stock_code", "first_date", "last_date", "bar_count"
    context_rows = states.select(
        F.lit(run_date).alias("run_date"), *summary_cols, F.inline("context")
    )
    signals = {
        f"{signal_type}_signal": F.expr(
            f"if(trade_date = run_date, _found.{signal_type}, NULL)"
        )
        for signal_type in ("breakout", "false_break")
    }
    latest_rows = with_signal_detections(context_rows, "_found").filter(
        "trade_date = last_date"
    )
    return conform_to_schema(latest_rows.withColumns(signals), CLOSING_SHEET)


def _get_report_versions(store: PriceStore, run_date: date) -> VersionLog:
    return VersionLog(store.spark, store.path(f"closing_sheets/{run_date}"))


def _get_latest_trade_date(store: PriceStore) -> date | None:
    if is_maintained(store.prices):
        return (
            store.prices.read_summaries(SYMBOL_STATES)
            .agg(F.max("last_date"))
            .first()[0]
        )
    return store.prices.read().agg(F.max("trade_date")).first()[0]
