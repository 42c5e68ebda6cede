"""Configure trend settings, keep the stored labels in sync with them, and write trend reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.arguments import (
    DEFAULT_TREND,
    REPORT_ROWS,
    TrendSettings,
    parse_average_span,
    validate_code,
)
from trendmill.operators.averages import with_moving_averages
from trendmill.operators.keyed import key_checked, upsert
from trendmill.operators.reports import to_json_lines, trend_lines
from trendmill.operators.trend import relabel, settings_column, trend_summary
from trendmill.plans.merges import RelabelOptions, is_maintained, refresh_labels
from trendmill.plans.newest import newest_rows
from trendmill.schemas import BAR_KEY, SPANS, SYMBOL_STATES, TREND_SETTINGS
from trendmill.session import checkpoint_reliably, temporary_tables, written
from trendmill.sources.store import PriceStore
from trendmill.sources.text_files import write_lines
from trendmill.sources.versioned import Table, VersionMetadata


def update_trend(
    store: PriceStore, settings: TrendSettings, symbols: DataFrame | str | None = None
) -> DataFrame:
    """Recompute `trend` for the given symbols, leaving all other columns unchanged.

    `symbols` is a DataFrame with `stock_code`, a single code, or None for all symbols. The settings
    are persisted as per-symbol overrides or, for None, as the market default, clearing all
    overrides. Only months with a changed label are rewritten. Returns the stored rows with a
    `relabelled` flag and the `ma_value` used for relabelling.
    """
    symbols = _to_symbols_df(store, symbols)
    _apply_relabelling(store.prices, _build_relabel_options(store, settings, symbols))
    if symbols is None:
        prices = store.prices.read().withColumn("relabelled", F.lit(True))
    else:
        target_symbols = (
            symbols.select("stock_code")
            .distinct()
            .withColumn("relabelled", F.lit(True))
        )
        prices = store.prices.read().join(target_symbols, "stock_code", "left")
    stored_prices = prices.fillna({"relabelled": False}).withColumnRenamed(
        settings.column, "_stored"
    )
    column_renames = {settings.column: "ma_value", "_stored": settings.column}
    return with_moving_averages(stored_prices, [settings.span]).withColumnsRenamed(
        column_renames
    )


def choose_trends(store: PriceStore, overrides: DataFrame) -> None:
    """Save per-symbol trend settings and relabel the affected symbols.

    `overrides` has one row per `stock_code`, with the moving average `span`, `lookback` and
    `decision`. Settings for a symbol with no bars are retained until its bars arrive. An invalid
    row raises an error before anything is written.
    """
    settings = F.struct(*TREND_SETTINGS.names).cast(TREND_SETTINGS)
    is_valid = F.col("span").isin(*SPANS) & F.col("decision").between(
        1, F.col("lookback")
    )
    assertion = F.assert_true(
        is_valid, F.concat(F.lit("bad trend settings for "), "stock_code")
    )
    validated = key_checked(overrides, ["stock_code"]).filter(assertion.isNull())
    with temporary_tables(store.spark):
        symbol_settings = written(
            validated.select("stock_code", settings.alias("own_settings"))
        )
        _apply_relabelling(store.prices, RelabelOptions(choices=symbol_settings))


def refresh_trends(spark: SparkSession, location: str) -> None:
    """Recompute labels left stale by merges, using each symbol's persisted settings."""
    refresh_labels(PriceStore.open(spark, location).prices)


def get_symbol_settings(store: PriceStore) -> DataFrame:
    """Return each symbol's effective `settings`, override flag and first stale date."""
    return store.prices.read_summaries(SYMBOL_STATES).select(
        "stock_code",
        RelabelOptions().settings(store.prices).alias("settings"),
        F.isnotnull("own_settings").alias("is_own"),
        "stale_from",
    )


def _to_symbols_df(
    store: PriceStore, symbols: DataFrame | str | None
) -> DataFrame | None:
    if isinstance(symbols, str):
        return store.spark.sql("SELECT ? AS stock_code", [validate_code(symbols)])
    return symbols


def _build_relabel_options(
    store: PriceStore, settings: TrendSettings, symbols: DataFrame | None
) -> RelabelOptions:
    if symbols is None:
        market_settings = settings
        own_settings = None
        symbols = get_symbol_settings(store).filter("is_own")
    else:
        market_settings, own_settings = None, settings
    target_symbols = symbols.select("stock_code").dropna().distinct()
    return RelabelOptions(
        True,
        market_settings,
        target_symbols.withColumn("own_settings", settings_column(own_settings)),
    )


def _apply_relabelling(table: Table, options: RelabelOptions) -> None:
    if is_maintained(table):
        refresh_labels(table, options)
    else:
        with temporary_tables(table.spark):
            _relabel_from_closes(table, options)


def _relabel_from_closes(table: Table, options: RelabelOptions) -> None:
    """Relabel a table whose moving averages the store doesn't maintain, leaving them unchanged."""
    if options.market:
        prices = table.read().withColumn("settings", settings_column(options.market))
    else:
        overrides = options.choices.withColumnRenamed("own_settings", "settings")
        prices = table.holding(overrides).read().join(overrides, "stock_code", "left")
    relabelled = relabel(prices.withColumn("former", prices.trend))
    states = options.blank_states(table)
    metadata = VersionMetadata(settings=options.remembered)
    if table.manifest().summaries or not options.market:
        metadata = metadata._replace(summarise=lambda _: states)
    if table.manifest().number:
        changed_labels = written(
            relabelled.filter("NOT trend <=> former").select(*BAR_KEY, "trend")
        )
        table = table.covering(changed_labels)
        relabelled = upsert(table.read(), changed_labels, BAR_KEY)
    table.publish(relabelled, metadata)


def trend_report(
    store: PriceStore, settings: TrendSettings = DEFAULT_TREND, code: str | None = None
) -> DataFrame:
    """Relabel one or all symbols, write their summaries and latest rows, and return the summaries.

    Output is written to `reports/trend_summary` and `reports/trend_lines` in the store.
    """
    _apply_relabelling(
        store.prices,
        _build_relabel_options(store, settings, _to_symbols_df(store, code)),
    )
    rows_per_symbol = max(settings.lookback, REPORT_ROWS)
    with temporary_tables(store.spark):
        latest_bars = checkpoint_reliably(
            newest_rows(store.prices, settings.average, rows_per_symbol, code)
        )

    summaries = trend_summary(latest_bars, settings)
    write_lines(
        to_json_lines(summaries), "json_text", store.path("reports/trend_summary")
    )
    _write_newest_first(
        trend_lines(latest_bars, settings.average), store.path("reports/trend_lines")
    )
    return summaries


def write_trend_lines(bars: DataFrame, average: str, location: str) -> DataFrame:
    """Write and return each symbol's latest moving average values with their stored labels."""
    lines = checkpoint_reliably(
        trend_lines(with_moving_averages(bars, [parse_average_span(average)]), average)
    )
    _write_newest_first(lines, location)
    return lines


def _write_newest_first(lines: DataFrame, location: str) -> None:
    write_lines(lines, "report_line", location, order=["stock_code", "recency"])
