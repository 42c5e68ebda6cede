"""Store, export and report signals."""

from pyspark.sql import DataFrame

from trendmill.arguments import DEFAULT_TREND, TrendSettings
from trendmill.operators.averages import with_ma20
from trendmill.operators.reports import with_signal_json, with_signal_line
from trendmill.operators.signals import (
    detect_all_signals,
    detect_signals,
    compute_signals_from_bars,
    recent_signals,
)
from trendmill.plans.merges import PendingMerge
from trendmill.schemas import BAR_KEY, SIGNALS
from trendmill.session import checkpoint_reliably
from trendmill.sources.store import PriceStore
from trendmill.sources.text_files import write_lines
from trendmill.sources.versioned import VersionMetadata

DEFAULT_TOLERANCE = 1

# Manifest setting that records which price table version the signal table is in sync with.
_PRICE_VERSION = "price_version"


def recompute_signals(
    store: PriceStore, settings: TrendSettings = DEFAULT_TREND
) -> DataFrame:
    """Rebuild the signal table from the stored closes alone, and return it."""
    signals = compute_signals_from_bars(store.prices.read(), settings)
    return store.signals.publish(
        signals, VersionMetadata(settings={_PRICE_VERSION: None})
    ).rows


def refresh_signals(
    store: PriceStore, merge: PendingMerge | None = None, tag: str = ""
) -> None:
    """Sync the signal table with the stored prices and labels.

    If it was in sync before the just-published `merge`, only the affected dates are recomputed.
    """
    if merge and not merge.is_whole and _was_in_sync(store):
        replace_revised_signals(store, merge, tag)
    else:
        metadata = VersionMetadata(
            settings={_PRICE_VERSION: store.prices.manifest().number}
        )
        store.signals.publish(detect_all_signals(store.prices.read()), metadata, tag)


def replace_revised_signals(
    store: PriceStore, merge: PendingMerge, tag: str = ""
) -> None:
    """Replace signals only for the symbols and dates covered by the just-published `merge`."""
    if merge.is_whole:
        refresh_signals(store, tag=tag)
        return
    affected_keys = (
        merge.rows.filter("NOT is_context")
        .select(*BAR_KEY)
        .toDF("stock_code", "signal_date")
    )
    signals = (
        detect_all_signals(merge.rows).filter("NOT is_context").select(*SIGNALS.names)
    )
    partitions = store.signals.covering(affected_keys)
    price_version = store.prices.manifest().number if _was_in_sync(store) else None
    rows = (
        partitions.read()
        .join(affected_keys, affected_keys.columns, "anti")
        .unionByName(signals)
    )
    partitions.publish(
        rows, VersionMetadata(settings={_PRICE_VERSION: price_version}), tag
    )


def _was_in_sync(store: PriceStore) -> bool:
    synced_version = store.signals.manifest().settings.get(_PRICE_VERSION)
    return synced_version == store.prices.manifest().number - 1


def get_latest_signals(
    bars: DataFrame, tolerance: int = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the latest signals per symbol and detector, based on the stored trends."""
    return recent_signals(
        detect_signals(with_ma20(bars), tolerance=tolerance), "detector"
    )


def export_signals(
    bars: DataFrame, location: str, tolerance: int = DEFAULT_TOLERANCE
) -> str:
    """Write each symbol's latest signals as JSON Lines partitioned by detector; return the path."""
    json_rows = with_signal_json(get_latest_signals(bars, tolerance))
    return _write_by_detector(json_rows, "json_text", location)


def write_signal_lines(
    bars: DataFrame, location: str, tolerance: int = DEFAULT_TOLERANCE
) -> DataFrame:
    """Write each symbol's latest signals as report lines partitioned by detector; return them."""
    lines = with_signal_line(get_latest_signals(bars, tolerance))
    lines = checkpoint_reliably(
        lines.select("detector", "stock_code", "recency", "report_line")
    )
    _write_by_detector(lines, "report_line", location)
    return lines


def _write_by_detector(df: DataFrame, line_column: str, location: str) -> str:
    return write_lines(
        df, line_column, location, order=["stock_code", "recency"], folders=["detector"]
    )
