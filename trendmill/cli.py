"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendmill.arguments import DEFAULT_TREND, REPORT_ROWS, MonthRange, TrendSettings
from trendmill.operators.averages import with_ma20
from trendmill.operators.deliveries import get_keyless_deliveries, get_latest_deliveries
from trendmill.operators.reports import to_json_lines, with_signal_line
from trendmill.operators.row_patterns import SIDE_CONDITIONS, match_patterns
from trendmill.operators.signals import DETECTORS, detect_signals
from trendmill.plans import (
    accounts,
    end_of_day,
    ledger,
    legacy_export,
    loads,
    migration,
    newest,
    replay,
    requests,
    signals,
    trends,
    upserts,
)
from trendmill.queries import catalog
from trendmill.session import build_session
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_input, table_path
from trendmill.sources.text_files import write_lines
from trendmill.streaming.job import FILES_PER_BATCH
from trendmill.streaming.prices import (
    AlertEvents,
    MovingAverages,
    PriceUpsert,
    SignalAlerts,
    TrendSummary,
)
from trendmill.streaming.responses import FallbackMatches, FetchHealth, PayloadLoad

Options = argparse.Namespace

DETECTORS_BY_JOB_NAME = {detector.job_name: detector for detector in DETECTORS}
STREAMING_JOBS = {
    "payload-load": PayloadLoad,
    "fetch-health": FetchHealth,
    "fallback-matches": FallbackMatches,
    "price-upsert": PriceUpsert,
    "moving-averages": MovingAverages,
    "trend-summary": TrendSummary,
    "signal-alerts": SignalAlerts,
    "alert-events": AlertEvents,
}


def month(text: str) -> date:
    """Parse a yyyy-MM string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def definition(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE into a (name, value) pair."""
    name, value = text.split("=", 1)
    return name, value


ARGUMENTS = {
    "store": dict(required=True, help="location of the price store"),
    "buckets": dict(
        type=int, help="split each month into this many buckets of symbols"
    ),
    "responses": dict(required=True, help="Parquet path of landed responses"),
    "updates": dict(required=True, help="Parquet path of delivered bars"),
    "watchlist": dict(required=True, help="Parquet path of the watchlist"),
    "requests": dict(required=True, help="Parquet path of the queue of calls"),
    "history": dict(
        help="existing bars to start from: a Parquet path or, for a stream, a store"
    ),
    "constituents": dict(help="Parquet path of existing snapshots to start from"),
    "folders": dict(required=True, nargs="+", help="folders of staged CSV files"),
    "months": dict(
        nargs=2, type=month, metavar="yyyy-MM", help="first and last month; else all"
    ),
    "snapshot-date": dict(
        type=date.fromisoformat, default=date.today(), help="default: today"
    ),
    "strict": dict(
        action="store_true", help="reject the load if anything is quarantined"
    ),
    "replace": dict(action="store_true", help="empty the tables if they exist"),
    "relabel": dict(
        action="store_true", help="renew the trends together with the bars"
    ),
    "price-exports": dict(
        required=True, nargs="+", help="Parquet paths of legacy prices"
    ),
    "constituent-exports": dict(
        nargs="+", default=[], help="Parquet paths of legacy snapshots"
    ),
    "symbol": dict(required=True, help="the symbol's code"),
    "run-id": dict(required=True, help="name of the run; repeat it to resume"),
    "code": dict(help="one symbol instead of all"),
    "average": dict(
        default=DEFAULT_TREND.average, help="MA5, MA10, MA20, MA60, MA120 or MA240"
    ),
    "lookback": dict(
        type=int, default=DEFAULT_TREND.lookback, help="rows in the trend window"
    ),
    "decision": dict(
        type=int, default=DEFAULT_TREND.decision, help="steps that make a trend"
    ),
    "rule": dict(required=True, choices=DETECTORS_BY_JOB_NAME),
    "tolerance": dict(
        type=int, default=signals.DEFAULT_TOLERANCE, help="days of a false break"
    ),
    "output": dict(required=True, help="where to write the result"),
    "job": dict(required=True, choices=STREAMING_JOBS),
    "landing": dict(required=True, help="folder in which Parquet files land"),
    "every": dict(help="keep running at this interval, such as '30 seconds'"),
    "files-per-batch": dict(
        type=int, default=FILES_PER_BATCH, help="most files in a batch"
    ),
    "choices": dict(
        required=True, help="Parquet path of stock_code, span, lookback and decision"
    ),
    "rows": dict(type=int, default=REPORT_ROWS, help="rows per symbol"),
    "table": dict(default="prices", help="name of the live prices in SQL"),
    "statement": dict(required=True, help="the SQL to run"),
    "patterns": dict(required=True, nargs="+", type=definition, metavar="NAME=PATTERN"),
    "conditions": dict(nargs="+", default=[], type=definition, metavar="NAME=SQL"),
    "folder": dict(required=True, help="folder of responses, saved one to a file"),
    "name": dict(required=True, help="name of the query"),
    "data": dict(required=True, help="folder of input tables"),
}


def _get_store(spark: SparkSession, options: Options) -> PriceStore:
    return PriceStore(spark, options.store)


def _open_store(spark: SparkSession, options: Options) -> PriceStore:
    return PriceStore.open(spark, options.store)


def _read_responses(spark: SparkSession, options: Options) -> DataFrame:
    return read_input(spark, options.responses, "raw_payload")


def _get_month_range(options: Options) -> MonthRange | None:
    return MonthRange(*options.months) if options.months else None


def _get_trend_settings(options: Options) -> TrendSettings:
    return TrendSettings(options.average, options.lookback, options.decision)


def _get_relabel_settings(options: Options) -> TrendSettings | None:
    return _get_trend_settings(options) if options.relabel else None


def _create(spark: SparkSession, options: Options) -> None:
    """Create the store's tables and optionally seed them with existing data."""
    store = PriceStore(spark, options.store, buckets=options.buckets)
    store.create(options.replace)
    if options.history:
        upserts.fill_table(
            store.prices, read_input(spark, options.history, "daily_price")
        )
    if options.constituents:
        snapshots_df = read_input(spark, options.constituents, "constituents")
        upserts.fill_table(store.constituents, snapshots_df)


def _load(spark: SparkSession, options: Options) -> None:
    """Load responses and the watchlist, and compute moving averages."""
    report = loads.load_history(
        PriceStore(spark, options.store, buckets=options.buckets),
        _read_responses(spark, options),
        read_input(spark, options.watchlist, "watchlist"),
        _get_month_range(options),
        options.snapshot_date,
        strict=options.strict,
    )
    print(
        f"{report.symbols} symbols, {report.bars} bars, {report.quarantined} quarantined"
    )


def _reload(spark: SparkSession, options: Options) -> None:
    """Merge responses into the stored prices, preserving their trend labels."""
    store = _get_store(spark, options)
    responses_df = _read_responses(spark, options)
    print(loads.reload_history(store, responses_df, _get_month_range(options)))


def _replay(spark: SparkSession, options: Options) -> None:
    """Replay unfinished loads, applying each one atomically."""
    replay.replay_loads(_get_store(spark, options), _read_responses(spark, options))


def _run_all(spark: SparkSession, options: Options) -> None:
    """Run the full pipeline from raw responses to stored prices, trends and signals."""
    store = _get_store(spark, options)
    responses_df = _read_responses(spark, options)
    months = _get_month_range(options)
    settings = _get_trend_settings(options)
    loads.payloads_to_signals(store, responses_df, options.run_id, months, settings)


def _upsert(spark: SparkSession, options: Options) -> None:
    """Upsert price updates with their moving averages, rewriting only the affected months."""
    updates_df = read_input(spark, options.updates, "price_updates")
    print(
        upserts.upsert_prices(
            _get_store(spark, options), updates_df, _get_relabel_settings(options)
        )
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Upsert price updates and recompute the affected moving averages, trends and signals."""
    updates_df = read_input(spark, options.updates, "price_updates")
    print(
        upserts.upsert_with_signals(
            _get_store(spark, options), updates_df, _get_trend_settings(options)
        )
    )


def _close_day(spark: SparkSession, options: Options) -> None:
    """Store one day's updates with their indicators and signals, and write the closing report."""
    updates_df = read_input(spark, options.updates, "price_updates")
    _open_store(spark, options).quarantine(
        "price_updates", get_keyless_deliveries(updates_df)
    )
    report_df = end_of_day.run_end_of_day(
        spark, options.store, get_latest_deliveries(updates_df)
    )
    print(f"{report_df.count()} symbols on the closing sheet")


def _set_trend_settings(spark: SparkSession, options: Options) -> None:
    """Set per-symbol trend settings and relabel those symbols."""
    trends.choose_trends(
        _open_store(spark, options), spark.read.parquet(options.choices)
    )


def _refresh_trends(spark: SparkSession, options: Options) -> None:
    """Recompute trend labels left stale by upserts, using the saved settings."""
    trends.refresh_trends(spark, options.store)


def _load_files(spark: SparkSession, options: Options) -> None:
    """Load a folder of saved responses and write a per-file load report as Parquet."""
    report_df = loads.load_response_files(
        _get_store(spark, options), options.folder, _get_month_range(options)
    )
    report_df.write.parquet(options.output)


def _update_ledger(spark: SparkSession, options: Options) -> None:
    """Record quarantined input rows in the ledger, and print the open and settled counts."""
    table_names = "raw_payload", "staged_bars", "price_updates"
    input_dfs = (
        read_input(spark, table_path(options.data, name), name) for name in table_names
    )
    report_df = ledger.record_deliveries(_get_store(spark, options), *input_dfs)
    for kind, reason, open_count, settled_count in sorted(report_df.collect()):
        print(f"{kind} {reason}: {open_count} open, {settled_count} settled")


def _snapshot(spark: SparkSession, options: Options) -> None:
    """Store the watchlist as a dated snapshot."""
    watchlist_df = read_input(spark, options.watchlist, "watchlist")
    print(
        upserts.upsert_constituents(
            _get_store(spark, options), watchlist_df, options.snapshot_date
        )
    )


def _import(spark: SparkSession, options: Options) -> None:
    """Cast, validate and store backfill batches."""
    print(upserts.import_staged_files(_get_store(spark, options), *options.folders))


def _migrate(spark: SparkSession, options: Options) -> None:
    """Migrate exports with legacy column names into the store."""
    store = PriceStore(spark, options.store, buckets=options.buckets)
    report = migration.migrate(
        store, options.price_exports, options.constituent_exports
    )
    for table, counts in report.items():
        print(f"{table}: {counts.read} read, {counts.stored} stored")


def _audit(spark: SparkSession, options: Options) -> None:
    """Write a Parquet report of every value that migrating the exports would change or reject."""
    migration.audit_price_exports(spark, options.price_exports).write.parquet(
        options.output
    )


def _export_legacy(spark: SparkSession, options: Options) -> None:
    """Export changes since the last legacy export, using the legacy column names."""
    for table, counts in legacy_export.export_changes(
        spark, options.store, options.output
    ).items():
        print("{}: {} to insert, {} to update, {} set aside".format(table, *counts))


def _export_latest_averages(spark: SparkSession, options: Options) -> None:
    """Write each symbol's latest moving average values and trend labels as Parquet."""
    table = _open_store(spark, options).prices
    latest_df = newest.newest_rows(table, options.average, options.rows, options.code)
    latest_df.write.parquet(options.output)


def _sql(spark: SparkSession, options: Options) -> None:
    """Run SQL against the live price table and the five procedures; write the result as Parquet."""
    requests.register_store_in_sql(_open_store(spark, options), options.table)
    spark.sql(options.statement).write.parquet(options.output)


def _match_patterns(spark: SparkSession, options: Options) -> None:
    """Match row patterns over built-in (A, B, E, U, D) and custom conditions; write as Parquet."""
    prices_df = with_ma20(_open_store(spark, options).prices.read_symbol(options.code))
    conditions = SIDE_CONDITIONS | dict(options.conditions)
    matches_df = match_patterns(
        prices_df.filter("ma20 IS NOT NULL"), conditions, dict(options.patterns)
    )
    matches_df.write.parquet(options.output)


def _replay_calls(spark: SparkSession, options: Options) -> None:
    """Replay queued requests in time order and write results. Trend requests relabel the store."""
    requests_df = read_input(spark, options.requests, "analysis_requests")
    requests.replay_calls(spark, options.store, requests_df).write.parquet(
        options.output
    )


def _lookup(spark: SparkSession, options: Options) -> None:
    """Print one symbol's latest bars with their moving averages, trend and signals."""
    latest_df = accounts.look_up_symbol(_open_store(spark, options), options.symbol)
    latest_df.orderBy("recency").show(REPORT_ROWS, truncate=False)


def _list_obsolete_folders(spark: SparkSession, options: Options) -> None:
    """List the price table's folders that its latest version no longer references."""
    table = _open_store(spark, options).prices
    for version in range(1, table.manifest().number + 1):
        for folder in table.manifest(version).obsolete:
            print(f"{table.location}/{folder}")


def _trend(spark: SparkSession, options: Options) -> None:
    """Relabel the stored history and write the trend reports."""
    store = _open_store(spark, options)
    summaries_df = trends.trend_report(
        store, _get_trend_settings(options), options.code
    )
    if options.code:
        _print_head(to_json_lines(summaries_df))


def _export_signals(spark: SparkSession, options: Options) -> None:
    """Write all of one detector's signals as JSON Lines. With --code, also print the latest."""
    detector = DETECTORS_BY_JOB_NAME[options.rule]
    bars_df = _open_store(spark, options).prices.read_symbol(options.code)
    signals_df = detect_signals(with_ma20(bars_df), (detector,), options.tolerance)
    print(
        write_lines(
            to_json_lines(detector.result(signals_df)), "json_text", options.output
        )
    )
    if options.code:
        lines_df = with_signal_line(signals_df).orderBy("signal_date", ascending=False)
        _print_head(lines_df.select("report_line"))


def _export(spark: SparkSession, options: Options) -> None:
    """Write each symbol's latest signals from every detector as JSON and text."""
    bars_df = _open_store(spark, options).prices.read()
    signals.export_signals(bars_df, f"{options.output}/json", options.tolerance)
    signals.write_signal_lines(bars_df, f"{options.output}/text", options.tolerance)


def _process_calls(spark: SparkSession, options: Options) -> None:
    """Process queued analysis requests and write the results as Parquet."""
    store = _open_store(spark, options)
    requests_df = read_input(spark, options.requests, "analysis_requests")
    requests.answer_signal_requests(store, requests_df).write.parquet(
        f"{options.output}/signals"
    )
    requests.answer_trend_requests(store, requests_df).write.parquet(
        f"{options.output}/trends"
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run or resume a streaming job. price-upsert writes to the store named by --history."""
    job_class = STREAMING_JOBS[options.job]
    if job_class is PriceUpsert:
        store = PriceStore.open(spark, options.history or options.output)
        job_args = [store, _get_relabel_settings(options)]
    elif job_class in (SignalAlerts, AlertEvents):
        job_args = [options.history, _get_trend_settings(options)]
    elif options.history:
        raise ValueError(f"{options.job} can't start from a history")
    else:
        job_args = [_get_trend_settings(options)] if job_class is TrendSummary else []
    job = job_class(spark, options.output, *job_args)
    job.start(
        options.landing, options.every, options.files_per_batch
    ).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query and write its result as Parquet."""
    query = catalog().get(options.name)
    if query is None:
        raise ValueError(
            f"unknown query {options.name!r}: choose one of {', '.join(catalog())}"
        )
    query(spark, options.data).write.parquet(options.output)


def _print_head(lines_df: DataFrame) -> None:
    for (line,) in lines_df.take(REPORT_ROWS):
        print(line)


_TREND_ARGUMENTS = "average lookback decision"
COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], str]] = {
    "create": (_create, "store buckets replace history constituents"),
    "load": (_load, "store buckets responses watchlist months snapshot-date strict"),
    "reload": (_reload, "store responses months"),
    "replay": (_replay, "store responses"),
    "run-all": (_run_all, f"store responses run-id months {_TREND_ARGUMENTS}"),
    "upsert": (_upsert, f"store updates relabel {_TREND_ARGUMENTS}"),
    "refresh": (_refresh, f"store updates {_TREND_ARGUMENTS}"),
    "close-day": (_close_day, "store updates"),
    "choose-trends": (_set_trend_settings, "store choices"),
    "refresh-trends": (_refresh_trends, "store"),
    "load-files": (_load_files, "store folder months output"),
    "ledger": (_update_ledger, "store data"),
    "snapshot": (_snapshot, "store watchlist snapshot-date"),
    "import": (_import, "store folders"),
    "migrate": (_migrate, "store buckets price-exports constituent-exports"),
    "audit": (_audit, "price-exports output"),
    "export-legacy": (_export_legacy, "store output"),
    "newest": (_export_latest_averages, "store average rows code output"),
    "sql": (_sql, "store table statement output"),
    "match": (_match_patterns, "store patterns conditions code output"),
    "replay-calls": (_replay_calls, "store requests output"),
    "lookup": (_lookup, "store symbol"),
    "obsolete": (_list_obsolete_folders, "store"),
    "trend": (_trend, f"store code {_TREND_ARGUMENTS}"),
    "signals": (_export_signals, "store rule code tolerance output"),
    "export": (_export, "store tolerance output"),
    "answer": (_process_calls, "store requests output"),
    "stream": (
        _stream,
        f"job landing output history every files-per-batch relabel {_TREND_ARGUMENTS}",
    ),
    "query": (_query, "name data output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trendmill", description="Daily stock prices on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(f"--{arg_name}", **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trendmill").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (ValueError, loads.LoadRejected) as error:
        raise SystemExit(f"trendmill: {error}") from error
