"""Tests for streaming jobs with out-of-order data, multiple micro-batches, restarts and replays."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.support import (
    assert_matches_sql,
    make_bar_rows,
    bars,
    body,
    column,
    day,
    make_feed_row,
    make_df,
    make_response,
    run_sql,
    collect_sorted_tuples,
    write_parquet,
)
from trendmill.queries import streams
from trendmill.schemas import BIGINT, SIGNAL_KEY, schema_of
from trendmill.sources.folders import VersionLog
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import INPUT_SCHEMAS, read_table, table_path
from trendmill.streaming.changelog import ChangeLog, last_batch_wins
from trendmill.streaming.prices import (
    AlertEvents,
    MovingAverages,
    PriceUpsert,
    SignalAlerts,
    TrendSummary,
    read_pinned_history,
)
from trendmill.streaming.responses import FallbackMatches, FetchHealth, PayloadLoad

SQL_BY_JOB = {
    PayloadLoad: streams.STREAM_PAYLOAD_LOAD_SQL,
    FetchHealth: streams.STREAM_FETCH_HEALTH_SQL,
    FallbackMatches: streams.STREAM_FALLBACK_MATCHES_SQL,
    PriceUpsert: streams.STREAM_PRICE_UPSERT_SQL,
    MovingAverages: streams.STREAM_MOVING_AVERAGES_SQL,
    TrendSummary: streams.STREAM_TREND_SUMMARY_SQL,
    SignalAlerts: streams.STREAM_SIGNAL_ALERTS_SQL,
    AlertEvents: streams.STREAM_ALERT_EVENTS_SQL,
}
KEY_VALUE_SCHEMA = schema_of(key=BIGINT, value=BIGINT)


def crash_before_commit(job, failing_batch_no):
    """Patch the job to fail after writing the given batch but before Spark commits it."""
    original_apply = job.apply

    def apply_then_fail(batch, batch_no):
        original_apply(batch, batch_no)
        if batch_no == failing_batch_no:
            raise InterruptedError

    job.apply = apply_then_fail
    return job


def ingest_rows(job, landing_dir, rows):
    file_index = len(list(landing_dir.glob("*")))
    write_parquet(
        landing_dir / f"{file_index}.parquet", rows, INPUT_SCHEMAS[job.source]
    )
    return job.catch_up(str(landing_dir))


def updates(closes, start=0, hour=1):
    rows = make_bar_rows("A", closes, start, loaded_at=datetime(2025, 1, 1, hour))
    return [{**row, "update_id": hour * 1000 + n} for n, row in enumerate(rows)]


@pytest.mark.parametrize("kind", SQL_BY_JOB)
def test_result_matches_sql_across_micro_batches_and_restart(
    spark, awkward_dir, tmp_path, kind
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    source = pq.read_table(table_path(awkward_dir, kind.source))
    for i in range(3):
        pq.write_table(
            source.take(list(range(i, len(source), 3))), landing_dir / f"{i}.parquet"
        )
    job_args = [table_path(awkward_dir, "daily_price")] * (
        kind in (SignalAlerts, AlertEvents)
    )
    if kind is PriceUpsert:
        job_args = [
            PriceStore(
                spark, str(tmp_path), read_table(spark, awkward_dir, "daily_price")
            )
        ]

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        failing_job = crash_before_commit(
            kind(spark, str(tmp_path / "job"), *job_args), 1
        )
        failing_job.catch_up(str(landing_dir), files_per_batch=1)
    job = kind(spark, str(tmp_path / "job"), *job_args)
    result_df = job.catch_up(str(landing_dir), files_per_batch=1)
    columns = run_sql(SQL_BY_JOB[kind], awkward_dir).column_names
    assert_matches_sql(result_df.select(columns), SQL_BY_JOB[kind], awkward_dir)

    if kind is SignalAlerts:
        active_alerts = Counter()
        for _, *key, event in collect_sorted_tuples(
            job.events.entries(), "batch_no", *SIGNAL_KEY, "alert_event"
        ):
            assert active_alerts[tuple(key)] == (event != "raised")
            active_alerts[tuple(key)] = event != "withdrawn"
        assert sorted(+active_alerts) == collect_sorted_tuples(result_df, *SIGNAL_KEY)


def test_superseded_response_reverts_to_previous_load(spark, tmp_path):
    job = PayloadLoad(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    previous = make_response(1, body(make_feed_row("113/01/02", "1")))
    fallback_rows = [
        make_feed_row("113/01/02", "2"),
        make_feed_row("113/01/03", "3"),
        make_feed_row("never"),
    ]
    fallback = make_response(3, body(*fallback_rows), load_id=2, endpoint_rank=1)
    busy_response = make_response(2, body(stat="BUSY"), load_id=2)

    assert column(ingest_rows(job, landing_dir, [fallback]), "close_price") == [2, 3]
    assert column(
        ingest_rows(job, landing_dir, [previous, fallback]), "close_price"
    ) == [2, 3]
    assert column(ingest_rows(job, landing_dir, [busy_response]), "close_price") == [1]
    assert collect_sorted_tuples(job.quarantine.read(), "response_id", "reason") == [
        (3, "bad_date")
    ]


def test_correction_rewrites_only_affected_month_partitions(spark, tmp_path):
    job = MovingAverages(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    ingest_rows(job, landing_dir, updates([10] * 300, hour=2))
    stale = updates([99], start=5, hour=1)
    correction = updates([250], start=298, hour=3)
    assert column(ingest_rows(job, landing_dir, stale + correction), "ma240")[-3:] == [
        10,
        11,
        11,
    ]
    assert [str(partition.month) for partition in job.table.manifest().written] == [
        f"{day(298):%Y%m}"
    ]


def test_summary_is_deleted_when_no_moving_average_remains(spark, tmp_path):
    job = TrendSummary(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    assert collect_sorted_tuples(
        ingest_rows(job, landing_dir, updates([10] * 20)), "total_days"
    ) == [(1,)]
    assert ingest_rows(job, landing_dir, updates([None], start=7, hour=2)).isEmpty()


def make_change_log(rows, spark, log_dir):
    VersionLog(spark, str(log_dir)).add(make_df(spark, rows, KEY_VALUE_SCHEMA).write)
    resolver = last_batch_wins(["key"])
    return ChangeLog(
        spark, str(log_dir), KEY_VALUE_SCHEMA, resolver, ["key"], compact_every=2
    )


def test_small_changes_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    log = make_change_log([{"key": key} for key in range(50_000)], spark, tmp_path)
    for batch_no in range(3):
        log.append(spark.range(1).selectExpr("id AS key", "0 AS value"), batch_no)
    assert (log.entries().count(), log.read().count()) == (50_003, 50_000)


def test_compaction_preserves_data_and_drops_deleted_keys(spark, tmp_path):
    log = make_change_log(
        [{"key": 0, "value": -1}, {"key": 9, "value": -1}], spark, tmp_path
    )
    for batch_no in range(4):
        changes_df = spark.range(batch_no, batch_no + 2).selectExpr(
            "id AS key", f"{batch_no} AS value", "id = 0 AS is_deleted"
        )
        log.append(changes_df, batch_no)
    assert collect_sorted_tuples(log.read()) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (9, -1),
    ]
    compacted_df = log.entries().filter("batch_no IS NULL OR batch_no < 2")
    assert collect_sorted_tuples(compacted_df, "key", "value") == [
        (1, 1),
        (2, 1),
        (9, -1),
    ]


def test_earlier_entries_filters_to_key_range_for_any_key_count(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    entries_df = spark.range(5000).selectExpr("id AS key", "0 AS value")
    log.append(entries_df, 0)
    log.append(entries_df, 1)
    for num_keys in (0, 3, 2000):
        assert (
            log.earlier_entries(1, spark.range(7, 7 + num_keys).toDF("key")).count()
            == num_keys
        )


def test_job_pins_initial_snapshot_and_rejects_missing_history(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path / "store"))
    job_dir = str(tmp_path / "job")
    with pytest.raises(ValueError, match="no price table"):
        PriceUpsert(spark, job_dir, store)
    for close in (1, 2):
        store.prices.publish(bars(spark, A=[close]))
        assert column(
            read_pinned_history(spark, job_dir, store.location), "close_price"
        ) == [1]
    for invalid_path in (store.prices.location, str(tmp_path / "nowhere")):
        with pytest.raises((AnalysisException, ValueError)):
            SignalAlerts(spark, job_dir, invalid_path)
