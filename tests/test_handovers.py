"""Tests for migrations, legacy exports, response file ingestion and the quarantine ledger."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_bar_rows,
    bars,
    body,
    day,
    make_feed_row,
    make_df,
    make_response,
    collect_sorted_tuples,
)
from trendmill.operators.averages import with_moving_averages
from trendmill.operators.constraints import find_lossy_casts
from trendmill.plans import legacy_export
from trendmill.plans.ledger import record_deliveries
from trendmill.plans.legacy_export import export_changes, read_export
from trendmill.plans.loads import load_response_files
from trendmill.plans.merges import merge_bars, publish_history
from trendmill.plans.migration import audit_price_exports, migrate
from trendmill.schemas import (
    BAR_KEY,
    CONSTITUENTS,
    DAILY_PRICE,
    PRICE_UPDATES,
    RAW_PAYLOAD,
    STAGED_BARS,
    STORED_PRICES,
)
from trendmill.sources.jdbc import build_merge_statement, map_target_columns
from trendmill.sources.legacy import EXPORT_COLUMN_MAPS, PRICE_COLUMN_MAP, legacy_schema
from trendmill.sources.response_files import read_response_files, build_response_path
from trendmill.sources.store import PriceStore


@pytest.fixture
def store(spark, tmp_path):
    return PriceStore(spark, str(tmp_path / "store"))


def make_legacy_prices(spark, **closes):
    return with_moving_averages(bars(spark, **closes)).withColumnsRenamed(
        PRICE_COLUMN_MAP
    )


def test_migration_reports_lossy_cast_before_writing(spark, store):
    lossy_df = make_legacy_prices(spark, A=[1]).withColumn("Close", F.expr("10.126"))
    lossy_df.write.parquet(export_path := store.path("export"))
    expected = ("A", day(0), "close_price", "rounded", "10.126", "10.13")
    assert collect_sorted_tuples(audit_price_exports(spark, [export_path])) == [
        expected
    ]
    with pytest.raises(
        ValueError, match="close_price 10.126 of A, 2024-01-01: rounded"
    ):
        migrate(store, [export_path])
    assert not store.prices.exists()


def test_cast_is_lossless_only_if_value_round_trips(spark):
    cases = [
        ("capacity", "1200.0", None),
        ("capacity", "-12.9", ("truncated", "-12")),
        ("capacity", "9223372036854775808", ("overflow", None)),
        ("capacity", "'1200.0'", None),
        ("close_price", "10.13D", None),
        ("close_price", "0.1D + 0.2D", ("rounded", "0.30")),
        ("close_price", "0.125", ("rounded", "0.12")),
        ("close_price", "99999999.995", ("overflow", None)),
        ("close_price", "double(NULL)", None),
        ("close_price", "'--'", ("unreadable", None)),
        ("trade_date", "TIMESTAMP_NTZ '2024-01-02 00:00:00'", None),
        (
            "trade_date",
            "TIMESTAMP_NTZ '2024-01-02 13:30:00'",
            ("truncated", "2024-01-02"),
        ),
    ]
    for name, value, expected in cases:
        lossy_casts = find_lossy_casts(
            spark.sql(f"SELECT {value} AS {name}"), STORED_PRICES, []
        )
        assert lossy_casts.select("loss", "stored_value").first() == expected, value


def test_incremental_exports_contain_only_changes_and_add_up_to_full_export(
    spark, store, monkeypatch
):
    publish_history(store.prices, bars(spark, A=[10] * 40, ELEVEN_LONG=[1]))
    constituent_rows = [
        {"stock_code": str(length), "stock_name": "𩸽" * length}
        for length in (100, 101)
    ]
    constituents = make_df(spark, constituent_rows, CONSTITUENTS).withColumn(
        "snapshot_date", F.lit(day(0))
    )
    store.constituents.publish(constituents)
    incremental_dir = store.path("copy")
    full_dir = store.path("fresh")
    first_counts = export_changes(spark, store.location, incremental_dir)
    assert first_counts == {"prices": (40, 0, 1), "constituents": (1, 0, 1)}
    (insert_dir,) = Path(incremental_dir).glob("*/prices/sync_action=insert")
    assert spark.read.parquet(str(insert_dir)).schema == legacy_schema("prices")
    rejected_df = spark.read.parquet(f"{incremental_dir}/*/set_aside/constituents")
    assert collect_sorted_tuples(rejected_df, "stock_code", "reason") == [
        ("101", "stock_name: too_long")
    ]

    merge_bars(
        store.prices,
        make_df(spark, make_bar_rows("A", [10, 30, 10, 10, 10], 36), DAILY_PRICE),
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(legacy_export, "Exported", None)
        export_changes(spark, store.location, incremental_dir)
    assert read_export(spark, incremental_dir, "prices").count() == 40
    second_counts = export_changes(spark, store.location, incremental_dir)
    assert second_counts == {"prices": (1, 3, 0), "constituents": (0, 0, 0)}

    export_changes(spark, store.location, full_dir)
    exports = [
        read_export(spark, path, "prices", version)
        for path, version in [(incremental_dir, 1), (incremental_dir, 2), (full_dir, 1)]
    ]
    initial, changes, full = (
        {row[:2]: row[2:-1] for row in collect_sorted_tuples(export)}
        for export in exports
    )
    assert initial | changes == full
    export_changes(spark, store.location, incremental_dir)
    assert read_export(spark, incremental_dir, "prices").isEmpty()


def test_merge_statement_uses_target_column_names_and_dialect_quoting(spark):
    columns = ["trade_count", "stock_code", "trend", "trade_date"]
    url = "jdbc:sqlserver://"
    column_map = map_target_columns(columns, EXPORT_COLUMN_MAPS["prices"])
    assert build_merge_statement(
        spark, url, "prices", "staged", column_map, BAR_KEY
    ) == (
        "MERGE INTO prices t USING staged s"
        ' ON (t."StockCode" = s."StockCode" AND t."Date" = s."Date")'
        ' WHEN MATCHED THEN UPDATE SET "Transaction" = s."Transaction"'
        ' WHEN NOT MATCHED THEN INSERT ("Date", "StockCode", "Transaction")'
        ' VALUES (s."Date", s."StockCode", s."Transaction");'
    )
    with pytest.raises(ValueError, match="trade_date"):
        build_merge_statement(
            spark, url, "prices", "staged", {"stock_code": "S"}, BAR_KEY
        )


def save_as_files(responses, folder):
    for path, text in responses.select(build_response_path(), "body").collect():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())


def test_response_metadata_round_trips_through_file_paths(spark, tmp_path):
    texts = [
        "",
        " 0050\t",
        "aB",
        "..",
        "_x",
        "a/code-b_load-1",
        "%41+~41*",
        "　𩸽" * 150,
    ]
    rows = [
        make_response(
            -n, "除息\n", stock_code=text, request_date=texts[-n], http_status=n or None
        )
        for n, text in enumerate(texts)
    ]
    responses = make_df(spark, rows, RAW_PAYLOAD).drop("fetched_at")
    save_as_files(responses, folder := tmp_path / "month-end 100%")
    loaded_df = read_response_files(spark, str(folder))
    assert collect_sorted_tuples(
        loaded_df, *responses.columns
    ) == collect_sorted_tuples(responses)
    assert set(collect_sorted_tuples(loaded_df, "byte_count", "is_stray")) == {
        (7, False)
    }


def test_load_uses_path_metadata_and_reports_or_quarantines_every_file(
    spark, store, tmp_path
):
    rows = [
        make_response(
            1,
            body(
                make_feed_row("113/01/02", "5"),
                make_feed_row("113/01/03", "6"),
                make_feed_row("soon"),
            ),
        ),
        make_response(2, body(make_feed_row("113/01/04")), endpoint_rank=1),
        make_response(3, body(make_feed_row("113/01/03", "7")), load_id=2),
        make_response(4, "<html>", request_date="20240201"),
    ]
    save_as_files(make_df(spark, rows, RAW_PAYLOAD), folder := tmp_path / "saved")
    (folder / "notes.txt").write_text("not a response")
    load_report = load_response_files(store, str(folder))
    metric_columns = "chosen", "parsed_bars", "faulty_bars", "stored_bars", "close_sum"
    assert collect_sorted_tuples(load_report, "response_id", *metric_columns) == [
        (1, True, 3, 1, 1, 5),
        (2, False, 0, 0, 0, 0),
        (3, True, 1, 0, 1, 7),
        (4, False, 0, 0, 0, 0),
    ]
    assert collect_sorted_tuples(store.prices.read(), "trade_date", "close_price") == [
        (day(1), 5),
        (day(2), 7),
    ]
    quarantined = collect_sorted_tuples(
        store.quarantined("raw_payload"), "response_id", "reason"
    )
    assert quarantined == [(1, "bad_date"), (4, "unanswered")]
    assert store.quarantined("response_files").first().path.endswith("notes.txt")


def test_ledger_is_idempotent_and_independent_of_delivery_order(spark, store):
    invalid_response = make_response(
        1, body(make_feed_row("113/02/30")), load_id=2, stock_code=" A"
    )
    valid_responses = [
        make_response(n + 10, body(make_feed_row("113/01/02")), load_id=n)
        for n in (1, 4, 5)
    ]
    busy_response = make_response(2, body(stat="BUSY"), load_id=3)
    base_row = {"stock_code": "A", "trade_date": "2024-01-02"}
    staged = [base_row | {"row_id": n, "batch_id": max(n, 1)} for n in range(3)]
    staged[0] |= {"close_price": "1e9"}

    def update_ledger(responses, staged_rows):
        inputs = make_df(spark, responses, RAW_PAYLOAD), make_df(
            spark, staged_rows, STAGED_BARS
        )
        return collect_sorted_tuples(record_deliveries(store, *inputs))

    assert update_ledger([busy_response, *valid_responses], staged[:2]) == [
        ("staged", "overflow", 1, 0)
    ]
    assert update_ledger([invalid_response] * 2, staged) == [
        ("bar", "bad_date", 0, 1),
        ("staged", "overflow", 0, 1),
    ]
    columns = "item_kind", "stock_code", "settled_by", "request_date", "cells"
    assert collect_sorted_tuples(store.quarantine_ledger.read(), *columns) == [
        ("bar", " A", 4, "20240101", make_feed_row("113/02/30")),
        ("staged", "A", 2, None, ["2024-01-02", "A", *[None] * 5, "1e9", None, None]),
    ]
