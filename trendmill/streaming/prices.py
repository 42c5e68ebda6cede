"""Streaming jobs that consume the live feed of typed price bars.

Each job merges micro-batches into a price table with the same logic as the batch jobs, reading and
writing only the affected data. Bars store their delivery metadata, so batch retries are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trendmill.arguments import DEFAULT_TREND, TrendSettings
from trendmill.functions.series import series_window_sql
from trendmill.operators.alert_history import (
    replay_alert_events,
    get_latest_daily_deliveries,
    summarize_months,
    find_months_to_replay,
    find_replay_starts,
    explode_bar_versions,
    collect_bar_versions,
)
from trendmill.operators.corrections import WITHDRAWN, to_alert_events, diff_signals
from trendmill.operators.deliveries import get_keyless_deliveries, get_latest_deliveries
from trendmill.operators.keyed import upsert
from trendmill.operators.signals import detect_all_signals
from trendmill.operators.trend import compute_latest_trend
from trendmill.plans.merges import merge_bars, prepare_merge
from trendmill.schemas import (
    BAR_KEY,
    BIGINT,
    DAILY_PRICE,
    DATE,
    INT,
    PRICE,
    PRICE_UPDATES,
    SIGNAL_KEY,
    SIGNALS,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from trendmill.session import written
from trendmill.sources.folders import Folder, ManifestLog
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import empty_table, read_input
from trendmill.sources.versioned import Table, VersionMetadata
from trendmill.streaming.changelog import last_batch_wins
from trendmill.streaming.job import StreamJob

CLOSE_VERSION_SCHEMA = schema_of(
    load_day=DATE, loaded_at=TIMESTAMP, update_id=BIGINT, close_price=PRICE
)
VERSIONED_BARS_SCHEMA = schema_of(
    stock_code=TEXT, trade_date=DATE, versions=ArrayType(CLOSE_VERSION_SCHEMA)
)
MONTH_SUMMARIES_SCHEMA = schema_of(
    stock_code=TEXT, first_day=DATE, last_load_day=DATE, marks=TEXT
)
ALERT_EVENTS_SCHEMA = schema_of(
    load_day=DATE,
    stock_code=TEXT,
    signal_date=DATE,
    buy_or_sell=TEXT,
    alert_event=TEXT,
    close_price=PRICE,
    ma20=PRICE,
    trend=TEXT,
    tolerance_days=INT,
)

# A PriceStore, a store location, or a path to bars stored as Parquet.
HistorySource = PriceStore | str | None

_PINNED_VERSION_KEY = "history_version"


def read_pinned_history(
    spark: SparkSession, location: str, history: HistorySource
) -> DataFrame:
    """Read the historical bars used to bootstrap the job at `location`.

    A store is read at the version pinned on the job's first run. A path with no data raises an error.
    """
    if history is None:
        return empty_table(spark, DAILY_PRICE)
    if isinstance(history, str):
        if ManifestLog(spark, history).count():
            raise ValueError(
                f"{history} is a table within a store; name the store itself"
            )
        if not PriceStore(spark, history).prices.exists():
            return read_input(spark, history, "daily_price")
        history = PriceStore(spark, history)
    if not history.prices.exists():
        raise ValueError(f"there is no price table in {history.location}")
    folder = Folder(spark, location)
    if not folder.holds(_PINNED_VERSION_KEY):
        folder.add_text(_PINNED_VERSION_KEY, str(history.prices.manifest().number))
    return history.prices.read(int(folder.read_text(_PINNED_VERSION_KEY)))


class PriceUpsert(StreamJob):
    """Upserts the latest delivery of each bar into a store and updates its moving averages.

    Trends are recomputed if `settings` is provided; otherwise the stored trends are preserved.
    """

    source = "price_updates"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        store: PriceStore,
        settings: TrendSettings | None = None,
    ):
        super().__init__(spark, location)
        if not store.prices.exists():
            raise ValueError(f"there is no price table in {store.location}")
        self.table, self.settings = store.prices, settings
        self.quarantine = self.change_log(
            "quarantine", schema_of(*PRICE_UPDATES, reason=TEXT)
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        self.quarantine.append(get_keyless_deliveries(batch_df), batch_no)
        merge_bars(self.table, get_latest_deliveries(batch_df), self.settings)


class MovingAverages(StreamJob):
    """Maintains delivered bars and their six moving averages in a store at the job's location."""

    source = "price_updates"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = PriceStore(spark, location).prices

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        merge_bars(self.table, get_latest_deliveries(batch_df))


class TrendSummary(StreamJob):
    """Maintains one row per symbol with the trend of its latest window."""

    source = "price_updates"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        settings: TrendSettings = DEFAULT_TREND,
    ):
        super().__init__(spark, location)
        self.prices = PriceStore(spark, location).prices
        self.settings = settings
        schema = schema_of(
            stock_code=TEXT,
            selected_date=DATE,
            **{settings.column: PRICE},
            total_days=INT,
            up_days=INT,
            down_days=INT,
            trend=TEXT,
        )
        self.table = self.change_log(
            "summaries", schema, last_batch_wins(["stock_code"])
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        pending_merge = prepare_merge(
            self.prices, get_latest_deliveries(batch_df), self.settings, reused=True
        )
        latest_average = F.max_by(self.settings.column, "trade_date").alias(
            self.settings.column
        )
        # A correction can leave a symbol with no moving average, in which case its summary is deleted.
        changes_df = (
            pending_merge.rows.select("stock_code")
            .distinct()
            .join(
                compute_latest_trend(pending_merge.rows, self.settings, latest_average),
                "stock_code",
                "left",
            )
            .withColumn("is_deleted", F.col("selected_date").isNull())
        )
        self.table.append(changes_df, batch_no)
        pending_merge.publish()


class SignalAlerts(StreamJob):
    """Maintains the active signals and logs an event when one is raised, changed or withdrawn.

    Signals in `history` are raised in the first batch. The job labels trends with its own settings,
    so it writes prices to a store at its own location and never modifies the history.
    """

    source = "price_updates"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        history: HistorySource = None,
        settings: TrendSettings = DEFAULT_TREND,
    ):
        super().__init__(spark, location)
        self.prices = PriceStore(
            spark, location, read_pinned_history(spark, location, history)
        ).prices
        self.settings = settings
        self.table = self.change_log("alerts", SIGNALS, last_batch_wins(SIGNAL_KEY))
        self.events = self.change_log("events", schema_of(*SIGNALS, alert_event=TEXT))

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        pending_merge = prepare_merge(
            self.prices, get_latest_deliveries(batch_df), self.settings, reused=True
        )
        unpivot_expr = """stack(2, false, former.close_price, former.ma20, former.trend,
            true, close_price, ma20, trend) AS (is_new, close_price, ma20, trend)"""
        versions_df = pending_merge.rows.selectExpr(
            *BAR_KEY, "is_context", unpivot_expr
        )
        if batch_no == 0:
            versions_df = versions_df.filter("is_new")
        signals_df = detect_all_signals(
            versions_df, series_window_sql("is_new")
        ).filter("NOT is_context")
        events_df = self.events.append(
            to_alert_events(diff_signals(signals_df)), batch_no
        )
        is_withdrawn = F.col("alert_event") == WITHDRAWN
        self.table.append(events_df.withColumn("is_deleted", is_withdrawn), batch_no)
        # Commit prices last: once they are stored, a retried batch would find no changes to log.
        pending_merge.publish()


class AlertEvents(StreamJob):
    """Maintains a log of the alerts raised, changed or withdrawn by each load day's deliveries.

    A late delivery is attributed to its own load day, so the job stores each bar's last close per
    load day. Each batch rewrites a symbol's log from that symbol's earliest load day in the batch.
    Only the first batch reads the history; later batches read the months their load days affect.
    """

    source = "price_updates"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        history: HistorySource = None,
        settings: TrendSettings = DEFAULT_TREND,
    ):
        super().__init__(spark, location)
        self.history = read_pinned_history(spark, location, history)
        self.settings = settings
        self.closes = Table(
            spark, f"{location}/closes", VERSIONED_BARS_SCHEMA, BAR_KEY, monthly=True
        )
        self.table = self.change_log(
            "events", ALERT_EVENTS_SCHEMA, _get_latest_entries_per_day
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        is_initial_load = not self.closes.exists()
        if is_initial_load and batch_no:
            raise ValueError(
                f"{self.location} lacks its earlier closes; start at a new location"
            )
        deliveries_df = written(get_latest_daily_deliveries(batch_df))
        replay_starts_df = written(find_replay_starts(deliveries_df))
        pruned_table = self.closes.holding(replay_starts_df)
        summaries_df = pruned_table.read_summaries(MONTH_SUMMARIES_SCHEMA)
        if is_initial_load:
            prior_df = self.history.select(*BAR_KEY, "close_price")
        else:
            prior_df = _read_close_versions(
                pruned_table,
                written(
                    find_months_to_replay(summaries_df, replay_starts_df, self.settings)
                ),
            )
        bars_df = written(
            collect_bar_versions(
                deliveries_df.unionByName(prior_df, allowMissingColumns=True)
            )
        )
        self.table.append(self._accounts(bars_df, replay_starts_df), batch_no)

        updated_summaries_df = upsert(
            summaries_df, summarize_months(bars_df), ["stock_code", "first_day"]
        )
        metadata = VersionMetadata(
            summarise=lambda _: updated_summaries_df.drop("merge_action")
        )
        if not is_initial_load:
            pruned_table = pruned_table.covering(deliveries_df)
            bars_df = upsert(
                pruned_table.read(),
                bars_df.join(deliveries_df, list(BAR_KEY), "semi"),
                BAR_KEY,
            )
        pruned_table.publish(bars_df, metadata, is_upserted=True)

    def _accounts(self, bars_df: DataFrame, replay_starts_df: DataFrame) -> DataFrame:
        """Return the events plus a tombstone per replayed day, to clear days that no longer have any."""
        replayed_df = (
            explode_bar_versions(bars_df)
            .join(replay_starts_df, "stock_code")
            .filter("load_day >= since")
        )
        tombstones_df = replayed_df.selectExpr(
            "stock_code", "load_day", "true AS is_deleted"
        ).distinct()
        events_df = replay_alert_events(bars_df, replay_starts_df, self.settings)
        return events_df.unionByName(tombstones_df, allowMissingColumns=True)


def _read_close_versions(table: Table, months_df: DataFrame) -> DataFrame:
    """Read all bar versions in the given months, which must extend to each symbol's latest month."""
    start_dates_df = months_df.groupBy("stock_code").agg(
        F.min("trade_date").alias("read_from")
    )
    bars_df = table.covering(months_df).read().join(start_dates_df, "stock_code")
    return explode_bar_versions(bars_df.filter("trade_date >= read_from"))


def _get_latest_entries_per_day(entries: DataFrame) -> DataFrame:
    newest_first = Window.partitionBy("stock_code", "load_day").orderBy(
        F.desc("batch_no")
    )
    return entries.withColumn("_rank", F.rank().over(newest_first)).filter("_rank = 1")
