"""Incrementally merge bars into the stored prices and refresh trend labels.

Every version written by a merge includes per-symbol state (see `operators.symbol_states`). A bar
in or after its symbol's latest month is computed from only that state and that month. An older bar
requires reading its symbol's months as far back as the average and trend lookbacks extend. Only
partitions with changed rows are rewritten. A table that was adopted or filled as is, or whose
market-wide settings change, is fully recomputed once.

Rows are shuffled once, by symbol, and keep that partitioning until they are written.
"""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trendmill.arguments import TrendSettings
from trendmill.functions.series import date_window, cumulative_frame, unbounded_frame
from trendmill.operators.averages import with_continued_averages, with_moving_averages
from trendmill.operators.keyed import INSERTED, KEPT, UPDATED, null_key_checked, upsert
from trendmill.operators.signals import BREAKOUT_ROWS
from trendmill.operators.symbol_states import (
    advance_states,
    rewound,
    effective_settings,
    apply_settings_overrides,
)
from trendmill.operators.trend import with_per_symbol_trend, with_trend
from trendmill.schemas import (
    AVERAGES,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    INDICATORS,
    LINEAGE_TYPES,
    INCOMING_BARS,
    STORED_PRICES,
    SYMBOL_STATES,
)
from trendmill.session import temporary_tables, written
from trendmill.sources.catalog import written_by
from trendmill.sources.tables import conform_to_schema, empty_table
from trendmill.sources.versioned import Publication, Table, VersionMetadata

log = logging.getLogger(__name__)

# Upsert precedence: the version of a bar that sorts last wins, regardless of arrival order.
# From highest to lowest priority: delivery, load, backfill batch, bar without lineage.
SENIORITY = ("loaded_at", "update_id", "load_id", "batch_id", "row_id DESC")

# Recorded in a manifest's `fresh` when averages and symbol states are consistent with the closes.
_MAINTAINED = "averages and states"
_MARKET_TREND = "market_trend"

# Maximum number of symbols for which a merge broadcasts the per-symbol read bounds.
BROADCAST_SYMBOLS = 500_000

# Estimated rows per symbol in a merge: its lookback context plus its latest month.
_ROWS_PER_OPENING = 40

# Columns used in merge computations. The rest pass through the windows packed in the `bar` struct.
_FIGURES = ("stock_code", *INDICATORS.names)
_PACKED = tuple(
    name for name in (*BAR_VALUE_COLUMNS, *LINEAGE_TYPES) if name not in _FIGURES
)


def is_maintained(table: Table) -> bool:
    """Return whether the table is non-empty and its averages and symbol states are up to date."""
    manifest = table.manifest()
    return manifest.row_count > 0 and _MAINTAINED in manifest.fresh


def market_settings(table: Table) -> TrendSettings | None:
    """Return the market-wide trend settings, used by symbols without an override."""
    stored_settings = table.manifest().settings.get(_MARKET_TREND)
    return stored_settings and TrendSettings(*stored_settings)


class RelabelOptions(NamedTuple):
    """Whether a write refreshes stale labels, and which settings changes it applies first.

    `market` replaces the market-wide settings. `choices` holds overrides: one row per `stock_code`
    with its new `own_settings`, or null to use the market-wide settings.
    """

    renews: bool = True
    market: TrendSettings | None = None
    choices: DataFrame | None = None

    @property
    def remembered(self) -> dict:
        return {_MARKET_TREND: astuple(self.market)} if self.market else {}

    def changes_market(self, table: Table) -> bool:
        return self.market not in (None, market_settings(table))

    def settings(self, table: Table) -> Column:
        """Return the effective settings for rows with an `own_settings` column."""
        return effective_settings(self.market or market_settings(table))

    def states(self, table: Table) -> DataFrame:
        """Return the stored symbol states with the overrides applied."""
        states = table.read_summaries(SYMBOL_STATES)
        if self.choices is None:
            return states
        return apply_settings_overrides(
            states, self.choices, self.market or market_settings(table)
        )

    def blank_states(self, table: Table) -> DataFrame:
        """Return states containing only the per-symbol settings overrides."""
        overrides = self.states(table).select("stock_code", "own_settings").dropna()
        return conform_to_schema(overrides, SYMBOL_STATES, SYMBOL_STATES.names)


@dataclass(frozen=True)
class MergeResult:
    """The result of a published merge, with row counts per merge action."""

    read_back: Callable[[], DataFrame]
    updated: int
    inserted: int
    kept: int

    @property
    def rows(self) -> DataFrame:
        """The table as of this merge, with `merge_action`. Files are listed lazily, on access."""
        return self.read_back()

    @property
    def written(self) -> int:
        return self.updated + self.inserted

    def __str__(self) -> str:
        return f"{self.updated} updated, {self.inserted} inserted, {self.kept} kept"


def _action_counts() -> dict[str, Column]:
    return {
        action: F.count_if(F.col("merge_action") == action)
        for action in (UPDATED, INSERTED, KEPT)
    }


def publish_merge(table: Table, merged: DataFrame, **labels) -> MergeResult:
    """Publish an `upsert` result as the full table. `labels` are passed to `Table.publish`."""
    publication = table.publish(
        merged,
        notes=["merge_action"],
        tallies=_action_counts(),
        is_upserted=True,
        **labels,
    )
    return MergeResult(publication.read_back, **publication.tallies)


@dataclass(frozen=True)
class PendingMerge:
    """A merge that has been prepared but not yet published.

    `rows` holds the post-merge prices with their `merge_action` and previous values in the `former`
    struct. It covers either the full table or segments that run to the end of a symbol's history.
    Rows marked `is_context` are included only for lookback. `former` contains only the key, close
    and indicators.
    """

    rows: DataFrame
    is_whole: bool
    changes_rows: bool
    write: Callable[[str], MergeResult]

    def publish(self, tag: str = "") -> MergeResult:
        result = self.write(tag)
        log.info("merged: %s", result)
        return result


def prepare_merge(
    table: Table,
    bars: DataFrame,
    settings: TrendSettings | None = None,
    reused: bool = False,
) -> PendingMerge:
    """Prepare a merge of bars, one per symbol and day, with optional lineage columns.

    Averages are always refreshed. If given, `settings` become the market-wide settings and all
    stale labels are refreshed; otherwise labels are unchanged and the states track their staleness.
    Set `reused` if the caller will also read the merge's rows, so they are worth materializing.
    """
    return _plan_merge(
        table, bars, RelabelOptions(settings is not None, settings), reused
    )


def merge_bars(
    table: Table, bars: DataFrame, settings: TrendSettings | None = None
) -> MergeResult:
    """Prepare and publish a merge."""
    with temporary_tables(table.spark):
        return prepare_merge(table, bars, settings).publish()


def refresh_labels(table: Table, options: RelabelOptions = RelabelOptions()) -> None:
    """Update all averages and labels to match the closes and the effective settings."""
    if is_maintained(table) and options.changes_market(table):
        num_tasks = table.tasks_to_rewrite(least_rows=0)
        prices = table.read().repartition(num_tasks, "stock_code")
        table.publish(
            *_relabel_history(table, prices, options), is_upserted=True, tasks=num_tasks
        )
        return
    with temporary_tables(table.spark):
        _plan_merge(
            table, empty_table(table.spark, INCOMING_BARS), options, reused=False
        ).publish()


def publish_history(
    table: Table, bars: DataFrame, settings: TrendSettings | None = None
) -> None:
    """Overwrite the table with the bars and their averages, plus trends if `settings` are given."""
    options = RelabelOptions(settings is not None, settings)
    bars, num_tasks = conform_to_schema(
        bars, table.schema, table.optional
    ), table.tasks_to_fill(bars)
    partitioned = bars.repartition(num_tasks, "stock_code") if num_tasks else bars
    table.publish(
        *_relabel_history(table, with_moving_averages(partitioned), options),
        tasks=num_tasks,
    )


def _plan_merge(
    table: Table, bars: DataFrame, options: RelabelOptions, reused: bool
) -> PendingMerge:
    bars = conform_to_schema(bars, INCOMING_BARS, LINEAGE_TYPES)
    if is_maintained(table) and not options.changes_market(table):
        return _plan_incremental_merge(table, bars, options)
    stored = table.read().withColumn("former", F.struct(*_FIGURES))
    prices = with_moving_averages(upsert(stored, bars, BAR_KEY, SENIORITY))
    rows, metadata = _relabel_history(table, prices, options)
    rows = rows.selectExpr(
        *STORED_PRICES.names, "merge_action", "former", "false AS is_context"
    )
    rows = written(rows) if reused else rows

    def write(tag: str) -> MergeResult:
        return publish_merge(table, rows, upkeep=metadata, tag=tag)

    return PendingMerge(rows, is_whole=True, changes_rows=True, write=write)


def _relabel_history(
    table: Table, prices: DataFrame, options: RelabelOptions
) -> tuple[DataFrame, VersionMetadata]:
    """Return the prices, relabeled if requested, and the version metadata to publish with them.

    `prices` must contain each symbol's full history, with moving averages.
    """
    states = options.blank_states(table)
    settings = options.settings(table)

    def with_settings(df: DataFrame) -> DataFrame:
        overrides = states.select("stock_code", "own_settings")
        return df.join(overrides, "stock_code", "left").withColumn("settings", settings)

    def build_states(publication: Publication) -> DataFrame:
        flags = {"is_carried": F.lit(False), "is_stale": F.lit(not options.renews)}
        rows = publication.rows.repartition(
            table.tasks_to_fill(publication.rows), "stock_code"
        )
        return advance_states(states, with_settings(rows).withColumns(flags))

    if options.renews and options.market and states.isEmpty():
        # All symbols share the same lookback, so no extra sort is needed.
        prices = with_trend(prices, options.market)
    elif options.renews:
        prices = with_per_symbol_trend(with_settings(prices))
    return prices, VersionMetadata([_MAINTAINED], options.remembered, build_states)


def _plan_incremental_merge(
    table: Table, bars: DataFrame, options: RelabelOptions
) -> PendingMerge:
    incoming = written(bars)
    changed_keys = incoming.select(*BAR_KEY)
    if options.renews:
        changed_keys = changed_keys.union(
            options.states(table).select("stock_code", "stale_from").dropna()
        )
    affected_symbols = changed_keys.select("stock_code")
    if options.choices is not None:
        affected_symbols = affected_symbols.union(options.choices.select("stock_code"))
    pruned_table = table.holding(affected_symbols)
    states = options.states(pruned_table)
    start_states = written(
        changed_keys.groupBy("stock_code")
        .agg(F.min("trade_date").alias("first_change"))
        .join(states, "stock_code", "left")
        .withColumn("settings", options.settings(table))
        .transform(rewound)
    )

    bounds, symbol_count = (
        start_states.select("stock_code", "changed_month", "read_from"),
        start_states.count(),
    )
    bounds = F.broadcast(bounds) if symbol_count <= BROADCAST_SYMBOLS else bounds
    months = start_states.withColumn("trade_date", F.explode("read_months"))
    recompute_partitions, lookback_partitions = (
        pruned_table.covering(months.filter(condition))
        for condition in (
            _is_in_or_after_changed_month(),
            ~_is_in_or_after_changed_month(),
        )
    )
    min_rows = max(incoming.count(), symbol_count * _ROWS_PER_OPENING)
    num_tasks = max(
        partitions.tasks_to_rewrite(min_rows)
        for partitions in (recompute_partitions, lookback_partitions)
    )

    columns = STORED_PRICES.names
    metrics = Observation()
    is_changed = F.col("differs")
    counts = _action_counts() | {"changed": F.count_if(is_changed)}
    compared_columns = [name for name in _FIGURES if name != "trend"]
    new_values, old_values = (
        F.struct(*(f"{prefix}{name}" for name in compared_columns))
        for prefix in ("", "former.")
    )
    values_changed = F.col("has_moved")
    previous = F.col("former")
    inputs = (
        _read_affected_rows(recompute_partitions, lookback_partitions, bounds),
        incoming,
        start_states,
    )
    segments = (
        _build_recompute_segments(
            *(df.repartition(num_tasks, "stock_code") for df in inputs), options.renews
        )
        .withColumn("differs", is_changed | ~F.struct(*_FIGURES).eqNullSafe(previous))
        # Avoid materializing a second copy of unchanged values.
        .withColumns(
            {
                "has_moved": ~new_values.eqNullSafe(old_values),
                "former_trend": previous["trend"],
            }
        )
        .withColumn("former", F.when(values_changed & previous.isNotNull(), old_values))
        .observe(metrics, *(counts[name].alias(name) for name in counts))
        .transform(written_by, "stock_code", num_tasks)
        .withColumn("former", F.when(values_changed, previous).otherwise(new_values))
        .withColumn("former", previous.withField("trend", F.col("former_trend")))
    )

    def build_states(_: Publication) -> DataFrame:
        null_date = F.lit(None).cast("date")
        prior_states = (
            start_states.withColumn("stale_from", null_date)
            if options.renews
            else start_states
        )
        unaffected_states = states.join(
            start_states.select("stock_code"), "stock_code", "anti"
        )
        return unaffected_states.unionByName(advance_states(prior_states, segments))

    def write(tag: str) -> MergeResult:
        partitions = pruned_table.covering(
            null_key_checked(segments.filter(is_changed), BAR_KEY)
        )
        unaffected_rows = (
            partitions.read()
            .join(bounds, "stock_code", "left")
            .filter(~_is_in_or_after_changed_month())
        )
        recomputed_rows = partitions.within(
            segments.filter(_is_in_or_after_changed_month())
        ).select(*columns)
        rows = recomputed_rows.unionByName(
            unaffected_rows.select(*columns).repartition(num_tasks, "stock_code")
        )
        partitions.publish(
            rows, VersionMetadata([_MAINTAINED], {}, build_states), tag, tasks=num_tasks
        )
        manifest = table.manifest()
        updated = metrics.get[UPDATED]
        inserted = metrics.get[INSERTED]

        def read_back() -> DataFrame:
            merged = upsert(table.read(manifest.number - 1), bars, BAR_KEY, SENIORITY)
            actions = merged.select(*BAR_KEY, "merge_action")
            rows = table.read(manifest.number).join(actions, list(BAR_KEY))
            return rows.select(*columns, "merge_action")

        return MergeResult(
            read_back, updated, inserted, manifest.row_count - updated - inserted
        )

    rows = _trim_unused_context(segments).select(
        *columns, "merge_action", "former", "is_context"
    )
    return PendingMerge(
        rows, is_whole=False, changes_rows=metrics.get["changed"] > 0, write=write
    )


def _is_in_or_after_changed_month() -> Column:
    """Match rows in or after their symbol's `changed_month`, where segments hold complete rows."""
    return F.expr("(trade_date >= changed_month) IS TRUE")


def _read_affected_rows(
    recompute_partitions: Table, lookback_partitions: Table, bounds: DataFrame
) -> DataFrame:
    """Read each symbol's rows from `read_from` on, with only indicators before `changed_month`."""

    def read_within_bounds(partitions: Table, condition: Column) -> DataFrame:
        rows = partitions.read().join(bounds, "stock_code")
        return rows.filter(condition & (F.col("trade_date") >= F.col("read_from")))

    indicators = read_within_bounds(
        lookback_partitions, ~_is_in_or_after_changed_month()
    ).select("stock_code", *INDICATORS.names)
    rows = read_within_bounds(
        recompute_partitions, _is_in_or_after_changed_month()
    ).select(*STORED_PRICES.names)
    return rows.unionByName(indicators, allowMissingColumns=True)


def _build_recompute_segments(
    stored: DataFrame, bars: DataFrame, start_states: DataFrame, relabel: bool
) -> DataFrame:
    """Upsert the bars into the stored rows and prepend the lookback context from the states.

    Rows before a symbol's first change keep their stored indicators, as their history isn't loaded.
    `differs` flags rows that are new or changed in columns other than the close and indicators.
    """

    def restore_context_values(*names: str) -> dict[str, Column]:
        return {
            name: F.expr(f"if(is_context, former.{name}, {name})") for name in names
        }

    previous = F.struct(*_FIGURES)
    bar = F.struct(*_PACKED)
    stored = stored.select(
        *INCOMING_BARS.names, previous.alias("former"), bar.alias("bar")
    )
    is_at_or_after_change = (
        F.count_if(F.col("merge_action") != KEPT).over(cumulative_frame(date_window()))
        > 0
    )
    needs_relabel = F.expr("(trade_date >= stale_from) IS TRUE") & relabel
    close_changed = F.expr("former IS NULL OR NOT close_price <=> former.close_price")
    prior_states = start_states.select(
        "stock_code", "closes", "settings", "stale_from", "changed_month"
    )
    rows = (
        upsert(stored, bars, BAR_KEY, SENIORITY)
        .withColumns({"differs": ~bar.eqNullSafe(F.col("bar")), "bar": bar})
        .select(
            *BAR_KEY,
            "close_price",
            "former.trend",
            "former",
            "bar",
            "differs",
            "merge_action",
        )
        .withColumn("is_context", ~is_at_or_after_change)
        .transform(with_continued_averages, prior_states)
        .withColumn("is_context", F.col("is_context") & ~needs_relabel)
        .withColumns(restore_context_values(*AVERAGES))
        .withColumns(
            {"is_carried": F.lit(False), "is_stale": close_changed & (not relabel)}
        )
        .drop("stale_from")
    )

    context = start_states.select(
        "stock_code", "settings", "changed_month", F.inline("context")
    )
    flags = {
        "merge_action": KEPT,
        "is_context": True,
        "is_carried": True,
        "is_stale": False,
    }
    rows = rows.unionByName(
        context.withColumns({"former": previous, "differs": F.lit(False)})
        .withColumn("bar", F.lit(None))
        .withColumns({name: F.lit(value) for name, value in flags.items()})
    )
    if relabel:
        rows = (
            with_per_symbol_trend(rows)
            .withColumns(restore_context_values("trend"))
            .drop("ma_value")
        )
    return rows.select("*", "bar.*").drop("bar")


def _trim_unused_context(segments: DataFrame) -> DataFrame:
    """Drop context rows that fall outside the trend and signal lookback windows."""
    usable_count = F.count_if(
        F.expr("is_context AND ma20 IS NOT NULL AND trend IS NOT NULL")
    )
    following_count = usable_count.over(
        unbounded_frame(date_window())
    ) - usable_count.over(cumulative_frame(date_window()))
    is_needed = (
        f"NOT is_context OR _nearer < greatest(settings.lookback, {BREAKOUT_ROWS})"
    )
    return segments.withColumn("_nearer", following_count).filter(is_needed)
