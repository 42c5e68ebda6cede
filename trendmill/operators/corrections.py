"""Detect changes to averages, trends and signals caused by corrected and late-arriving bars.

A corrected history holds the current bars, each with its `merge_action` and its pre-merge
`former_close`. Keeping both versions in one table lets them be compared without a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.arguments import DEFAULT_TREND, TrendSettings
from trendmill.functions.columns import make_struct
from trendmill.functions.series import series_window_sql
from trendmill.operators.deliveries import get_latest_deliveries
from trendmill.operators.keyed import INSERTED, upsert
from trendmill.operators.signals import detect_all_signals
from trendmill.operators.trend import with_indicators
from trendmill.schemas import AVERAGES, BAR_KEY, BAR_VALUE_COLUMNS, SIGNAL_KEY

ADDED = "added"
RAISED = "raised"
CHANGED = "changed"
WITHDRAWN = "withdrawn"


def apply_corrections(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest deliveries into the stored bars, keeping old closes as `former_close`."""
    incoming = get_latest_deliveries(updates).select(*BAR_KEY, *BAR_VALUE_COLUMNS)
    return upsert(
        stored.withColumn("former_close", F.col("close_price")), incoming, BAR_KEY
    )


def find_indicator_changes(
    revised: DataFrame, settings: TrendSettings | None = None
) -> DataFrame:
    """Return rows that are new, or whose averages or trend differ from their `former` struct.

    If `settings` is given, the previous indicators are recomputed from the previous closes.
    """
    indicators = F.struct(*AVERAGES, "trend")
    current = revised.select(*BAR_KEY, "former", indicators.alias("now"))
    previous = current.filter("former IS NOT NULL").select("former.*", "now")
    if settings:
        previous = with_indicators(previous, settings)
    changed = previous.filter(indicators != F.col("now"))
    return (
        current.filter("former IS NULL")
        .select(*BAR_KEY, "now.*", F.lit("new").alias("change_kind"))
        .unionByName(
            changed.select(*BAR_KEY, "now.*", F.lit("revised").alias("change_kind"))
        )
    )


def find_signal_changes(
    corrected: DataFrame,
    settings: TrendSettings = DEFAULT_TREND,
    variant_cols: Sequence[str] = (),
) -> DataFrame:
    """Diff the signals before and after corrections. `variant_cols` identify separate histories."""
    versions = F.array(
        make_struct(is_new=False, close_price=F.col("former_close")),
        make_struct(is_new=True, close_price=F.col("close_price")),
    )
    window_sql = series_window_sql(*variant_cols, "is_new")
    closes = corrected.select(
        *BAR_KEY, *variant_cols, "merge_action", F.inline(versions)
    ).filter(F.col("is_new") | (F.col("merge_action") != INSERTED))
    signals = detect_all_signals(
        with_indicators(closes, settings, [20], window_sql), window_sql
    )
    return diff_signals(signals, variant_cols)


def diff_signals(signals: DataFrame, variant_cols: Sequence[str] = ()) -> DataFrame:
    """Return signals added, changed or withdrawn between the two versions flagged by `is_new`.

    `old` and `new` are structs of the signal's values, null if it is absent from that version.
    """
    values = F.struct("close_price", "ma20", "trend", "tolerance_days")
    old = F.col("old")
    new = F.col("new")
    is_new = F.col("is_new")
    return (
        signals.groupBy(*SIGNAL_KEY, *variant_cols)
        .agg(
            F.max(F.when(~is_new, values)).alias("old"),
            F.max(F.when(is_new, values)).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "revision",
            F.when(old.isNull(), ADDED)
            .when(new.isNull(), WITHDRAWN)
            .otherwise(CHANGED),
        )
    )


def to_alert_events(signal_diffs: DataFrame) -> DataFrame:
    """Convert signal diffs to `alert_event` rows with the new values, or the old if withdrawn."""
    revision = F.col("revision")
    events = signal_diffs.withColumns(
        {
            "alert_event": F.when(revision == ADDED, RAISED).otherwise(revision),
            "signal": F.coalesce("new", "old"),
        }
    )
    return events.select("*", "signal.*").drop("revision", "old", "new", "signal")


def signal_revisions(
    corrected: DataFrame, settings: TrendSettings = DEFAULT_TREND
) -> DataFrame:
    """Return signal changes with old and new values side by side, ignoring trend-only changes."""
    value_cols = {"close": "close_price", "ma20": "ma20", "tolerance": "tolerance_days"}
    old = F.col("old").dropFields("trend")
    new = F.col("new").dropFields("trend")
    return (
        find_signal_changes(corrected, settings)
        .filter(~old.eqNullSafe(new))
        .select(
            *SIGNAL_KEY,
            "revision",
            *(
                F.col(version)[column].alias(f"{version}_{name}")
                for name, column in value_cols.items()
                for version in ("old", "new")
            ),
        )
    )
