"""Incremental replay of how each load day's deliveries changed a symbol's signals.

Recomputing the full history per load day would multiply the data by the number of load days.
Instead, one task replays a symbol's load days sequentially, which window functions cannot express,
and extracts the range of closes affected by each. The standard operators then detect signals before
and after the change. Every signal requires a moving average crossing, so other ranges are skipped.

The full history need not be read either. Monthly summaries record which bars have a close and the
latest load day, which is enough to determine where a replay has to start.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.arguments import DEFAULT_TREND, TrendSettings
from trendmill.functions.columns import with_sql
from trendmill.functions.numbers import from_cents, to_cents
from trendmill.functions.series import series_window_sql
from trendmill.operators.corrections import to_alert_events, find_signal_changes
from trendmill.operators.deliveries import DELIVERY_ORDER, has_key
from trendmill.operators.keyed import INSERTED, UPDATED, first_row_per_key
from trendmill.operators.signals import BREAKOUT_MAJORITY_ROWS, BREAKOUT_ROWS
from trendmill.schemas import BAR_KEY
from trendmill.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

# Sentinels in arrays of closes (in cents) for a missing bar and for a bar with a null close.
_NO_BAR, _NO_CLOSE = -(2**63), -(2**63) + 1

# Sentinel load day for bars from the initial load.
_MIN_DAY = -(2**31)

_REPLAY_WINDOW_SCHEMA = (
    "stock_code string, load_day int, day array<int>, old array<long>, new array<long>"
)


def get_latest_daily_deliveries(updates: DataFrame) -> DataFrame:
    """Return the latest delivery per bar and `load_day`."""
    deliveries = updates.filter(has_key()).withColumn(
        "load_day", F.to_date("loaded_at")
    )
    return first_row_per_key(
        deliveries, [*BAR_KEY, "load_day"], [F.desc(name) for name in DELIVERY_ORDER]
    )


def collect_bar_versions(closes: DataFrame) -> DataFrame:
    """Collect each bar's latest close per load day into a `versions` array, oldest first.

    The input is `get_latest_daily_deliveries` output plus earlier versions, so the number of days
    bounds the array size. A version with a null load day comes from the initial load.
    """
    version = F.struct("load_day", *DELIVERY_ORDER, "close_price")
    is_last = "place + 1 = size(versions) OR NOT get(versions, place + 1).load_day <=> own.load_day"
    return (
        closes.groupBy(*BAR_KEY)
        .agg(F.sort_array(F.collect_list(version)).alias("versions"))
        .withColumn("versions", F.expr(f"filter(versions, (own, place) -> {is_last})"))
    )


def explode_bar_versions(bars: DataFrame) -> DataFrame:
    """Explode the output of `collect_bar_versions` into one row per version."""
    return bars.select(*BAR_KEY, F.inline("versions"))


def summarize_months(bars: DataFrame) -> DataFrame:
    """Summarize full months of versioned bars as `last_load_day` and `marks` (1 = has a close)."""
    latest = F.element_at("versions", -1)
    has_close = latest["close_price"].isNotNull().cast("int").alias("mark")
    close_flags = F.sort_array(F.collect_list(F.struct("trade_date", has_close)))[
        "mark"
    ]
    return bars.groupBy(
        "stock_code", F.trunc("trade_date", "month").alias("first_day")
    ).agg(
        F.max(latest["load_day"]).alias("last_load_day"),
        F.array_join(close_flags, "").alias("marks"),
    )


def find_replay_starts(deliveries: DataFrame) -> DataFrame:
    """Return each delivered symbol's first load day (`since`) and trade date (`first_change`)."""
    min_dates = F.min("load_day").alias("since"), F.min("trade_date").alias(
        "first_change"
    )
    return deliveries.groupBy("stock_code").agg(*min_dates)


def find_months_to_replay(
    summaries: DataFrame, starts: DataFrame, settings: TrendSettings
) -> DataFrame:
    """Return the stored months needed to replay from `starts`, with the first day as `trade_date`.

    The range starts at the first month changed on any replayed load day. Earlier closes are
    unchanged, so their `marks` determine how many more months the signal lookback requires.
    """
    span, lookback = _get_lookback_sizes(settings)
    first_revised = "min(if(last_load_day >= since, first_day, NULL)) OVER (PARTITION BY stock_code)"
    is_past = f"first_day < least(trunc(first_change, 'month'), {first_revised})"
    following_window = f"{series_window_sql(order='first_day')} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    following_flags = f"array_join(collect_list(if(_is_past, marks, NULL)) OVER ({following_window}), '')"
    return (
        summaries.join(starts, "stock_code")
        .transform(with_sql, {"_is_past": is_past})
        .transform(with_sql, {"_nearer": following_flags})
        .filter(F.regexp_count("_nearer", F.lit(f"1(?=1{{{span - 1}}})")) < lookback)
        .select("stock_code", F.col("first_day").alias("trade_date"))
    )


def replay_alert_events(
    bars: DataFrame, starts: DataFrame, settings: TrendSettings = DEFAULT_TREND
) -> DataFrame:
    """Return alert events per `load_day`, from each symbol's `find_replay_starts` day onward.

    `bars` is `collect_bar_versions` output covering at least the `find_months_to_replay` months.
    """
    span, lookback = _get_lookback_sizes(settings)

    def decode_price(cents: str) -> Column:
        return from_cents(f"if({cents} > {_NO_CLOSE}, {cents}, NULL)")

    def replay(closes: pa.Table) -> pa.Table:
        return _build_replay_windows(closes, span, lookback)

    versions = explode_bar_versions(bars).join(starts, "stock_code")
    closes = versions.select(
        "stock_code",
        F.unix_date("trade_date").alias("day"),
        F.coalesce(to_cents("close_price"), F.lit(_NO_CLOSE)).alias("cents"),
        F.coalesce(F.unix_date("load_day"), F.lit(_MIN_DAY)).alias("load_day"),
        F.expr("(load_day >= since) IS TRUE AS is_wanted"),
    )
    replay_windows = closes.groupBy("stock_code").applyInArrow(
        replay, _REPLAY_WINDOW_SCHEMA
    )
    # Repartition explicitly: Spark sizes partitions without knowing how far the arrays will expand.
    corrected = (
        replay_windows.repartition(
            get_shuffle_partitions(bars.sparkSession), "stock_code", "load_day"
        )
        .select("stock_code", "load_day", F.inline(F.arrays_zip("day", "old", "new")))
        .select(
            "stock_code",
            "load_day",
            F.date_from_unix_date("day").alias("trade_date"),
            decode_price("new").alias("close_price"),
            decode_price("old").alias("former_close"),
            F.when(F.col("old") == _NO_BAR, INSERTED)
            .otherwise(UPDATED)
            .alias("merge_action"),
        )
    )
    events = to_alert_events(find_signal_changes(corrected, settings, ["load_day"]))
    return events.withColumn("load_day", F.date_from_unix_date("load_day"))


def _get_lookback_sizes(settings: TrendSettings) -> tuple[int, int]:
    """Return the longest moving average span and the signal lookback, in rows with an average."""
    return max(settings.span, 20), settings.lookback + BREAKOUT_ROWS


def _build_replay_windows(closes: pa.Table, span: int, lookback: int) -> pa.Table:
    """Return a symbol's affected days, with old and new closes, for each requested load day."""
    closes = closes.sort_by("load_day")
    cents, load_days, is_requested = (
        closes[n].to_numpy() for n in ("cents", "load_day", "is_wanted")
    )
    days, day_indices = np.unique(closes["day"].to_numpy(), return_inverse=True)
    new, windows = np.full(len(days), _NO_BAR), []
    for rows in np.split(
        np.arange(len(closes)), np.flatnonzero(np.diff(load_days)) + 1
    ):
        old = new.copy()
        new[day_indices[rows]] = cents[rows]
        changed = np.flatnonzero(old != new)
        if len(changed) and is_requested[rows[0]]:
            starts, ends = zip(
                *(
                    _find_affected_range(version, changed, span, lookback)
                    for version in (old, new)
                )
            )
            affected = min(starts) + np.flatnonzero(
                new[min(starts) : max(ends)] != _NO_BAR
            )
            versions, first_change = (
                old[affected],
                new[affected],
            ), affected.searchsorted(changed[0])
            if any(_may_signal(version, first_change) for version in versions):
                windows.append((load_days[rows[0]], days[affected], *versions))
    days_type = pa.list_(pa.int32())
    prices_type = pa.list_(pa.int64())
    row_type = pa.struct(
        {
            "load_day": pa.int32(),
            "day": days_type,
            "old": prices_type,
            "new": prices_type,
        }
    )
    table = pa.Table.from_struct_array(pa.array(windows, row_type))
    return table.add_column(0, "stock_code", closes["stock_code"][: len(windows)])


def _may_signal(closes: np.ndarray, start: int) -> bool:
    """Check for an `ma20` crossing at or after `start` that could be a breakout or false break."""
    bar_indices = (closes != _NO_BAR).nonzero()[0]
    if len(bar_indices) < 20 or bar_indices[-1] < start:
        return False
    bar_closes = closes[bar_indices]
    window = np.ones(20, np.int64)
    has_close = bar_closes != _NO_CLOSE
    cents = bar_closes * has_close
    has_average = np.correlate(has_close, window) == 20
    sides = np.sign(cents[19:] - np.rint(np.correlate(cents, window) / 20))[
        has_average
    ].tolist()
    for row in range(bar_indices[19:][has_average].searchsorted(start), len(sides)):
        side = sides[row]
        prior_sides = sides[max(row - BREAKOUT_ROWS, 0) : row]
        if side and (
            prior_sides.count(-side) >= BREAKOUT_MAJORITY_ROWS
            or prior_sides[-2:] == [-side, side]
        ):
            return True
    return False


def _find_affected_range(
    closes: np.ndarray, changed: np.ndarray, span: int, lookback: int
) -> tuple[int, int]:
    """Return the index range covering every signal the changes can affect, plus its lookback.

    A close contributes to `span` averages, and a signal depends on `lookback` rows with an average.
    """
    bar_indices = np.flatnonzero(closes != _NO_BAR)
    close_counts = np.append(0, np.cumsum(closes[bar_indices] != _NO_CLOSE))
    ma_indices = (
        np.flatnonzero(close_counts[span:] - close_counts[:-span] == span) + span - 1
    )
    first, last = np.searchsorted(bar_indices, changed[[0, -1]])
    before = ma_indices[ma_indices < first]
    after = ma_indices[ma_indices >= last + span]
    start = bar_indices[before[-lookback] - span + 1] if len(before) >= lookback else 0
    return start, bar_indices[after[lookback]] if len(after) > lookback else len(closes)
