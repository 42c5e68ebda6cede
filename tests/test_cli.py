"""End-to-end CLI tests, from creating a store to printing signals."""

import json

import pytest

from trendmill.cli import main
from trendmill.sources.store import PriceStore
from trendmill.streaming.prices import SignalAlerts


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    def run_command(command):
        main(command.format(data=awkward_dir, out=tmp_path).split())
        return capsys.readouterr().out.splitlines()

    return run_command


def test_daily_workflow(spark, run, tmp_path):
    run("create --store {out}/store --history {data}/daily_price.parquet")
    (load_summary,) = run(
        "load --store {out}/store --responses {data}/raw_payload.parquet "
        "--watchlist {data}/watchlist.parquet --months 2024-01 2024-02 --snapshot-date 2024-03-01"
    )
    assert load_summary.endswith("quarantined")

    (trend_summary,) = run(
        "trend --store {out}/store --code 0050 --average ma5 --lookback 4 --decision 2"
    )
    assert json.loads(trend_summary)["MovingAverage"] == "MA5"

    path, *lines = run(
        "signals --store {out}/store --rule rule1_5 --code 0050 --output {out}/all"
    )
    signal_dates = sorted(
        (row.SignalDate for row in spark.read.json(path).collect()), reverse=True
    )
    assert (
        [line.split()[1] for line in lines]
        == [f"{day}," for day in signal_dates[:10]]
        != []
    )

    run("refresh --store {out}/store --updates {data}/price_updates.parquet")
    assert not PriceStore(spark, f"{tmp_path}/store").signals.read().isEmpty()


def test_streaming_upserts_are_visible_to_signals_and_lookup(spark, run, tmp_path):
    run("create --store {out}/store --history {data}/daily_price.parquet --buckets 2")
    run(
        "stream --job price-upsert --history {out}/store --relabel "
        "--landing {data}/price_updates.parquet --output {out}/feed"
    )
    run(
        "stream --job signal-alerts --history {out}/store "
        "--landing {data}/price_updates.parquet --output {out}/live"
    )
    path, *_ = run(
        "signals --store {out}/store --rule rule1_5 --code 0050 --output {out}/found"
    )
    alerts = SignalAlerts(spark, f"{tmp_path}/live").table.read()
    breakouts = alerts.filter(
        "stock_code = '0050' AND tolerance_days IS NULL"
    ).collect()
    signal_dates = {row.SignalDate for row in spark.read.json(path).collect()}
    assert signal_dates == {str(row.signal_date) for row in breakouts} != set()
    assert any("NEW" in line for line in run("lookup --store {out}/store --symbol NEW"))
    assert all("month=" in line for line in run("obsolete --store {out}/store"))


def test_query_and_export_commands_read_from_store(spark, run, tmp_path):
    run("create --store {out}/store --history {data}/daily_price.parquet --buckets 2")
    run(
        "newest --store {out}/store --average ma5 --rows 3 --code 50 --output {out}/newest"
    )
    run("sql --store {out}/store --table cli --statement FROM`cli` --output {out}/all")
    run(
        "match --store {out}/store --patterns up=X{{9}} --conditions X=ma20>0 --output {out}/runs"
    )
    output_paths = (f"{tmp_path}/{name}" for name in ("newest", "all", "runs"))
    latest_df, stored_df, matches_df = map(spark.read.parquet, output_paths)
    assert latest_df.count() == 3 and 0 < matches_df.count() < stored_df.count()
    prices_summary, _ = run("export-legacy --store {out}/store --output {out}/copy")
    exportable_count = stored_df.filter("length(stock_code) <= 10").count()
    assert prices_summary.startswith(
        f"prices: {exportable_count} to insert, 0 to update"
    )


def test_queries_and_streams_run_by_name(spark, run, tmp_path):
    run("query --name weekly_bars --data {data} --output {out}/weeks")
    assert not spark.read.parquet(f"{tmp_path}/weeks").isEmpty()
    run(
        "stream --job fetch-health --landing {data}/raw_payload.parquet --output {out}/live"
    )
    assert list(tmp_path.glob("live/health/*/_SUCCESS"))


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("trend --store {out}/nowhere", "no price table"),
        ("query --name nothing --data {data} --output {out}/x", "unknown query"),
        (
            "refresh --store {out} --updates {data}/price_updates.parquet --decision 9",
            "lookback",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(line)
