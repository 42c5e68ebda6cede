"""Tests for table storage and for import and export through files and JDBC."""

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    bars,
    column,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from trendmill.operators.averages import with_ma20, with_moving_averages
from trendmill.plans.merges import merge_bars, publish_history
from trendmill.plans.migration import migrate
from trendmill.schemas import BAR_KEY, DAILY_PRICE
from trendmill.sources import catalog
from trendmill.sources.clustered import (
    register_clustered_table,
    read_symbol,
    write_clustered,
)
from trendmill.sources.jdbc import read_jdbc, upsert_jdbc, write_jdbc
from trendmill.sources.legacy import (
    CONSTITUENT_COLUMN_MAP,
    EXPORT_COLUMN_MAPS,
    PRICE_COLUMN_MAP,
)
from trendmill.sources.staged_files import read_staged_files, write_staged_files
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_table


@pytest.fixture
def store(spark, tmp_path):
    return PriceStore(spark, str(tmp_path))


def closes(store):
    return collect_sorted_tuples(store.prices.read(), "stock_code", "close_price")


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.union(df),
        lambda df: df.withColumn("trade_date", F.lit(None)),
        lambda df: df.withColumn("stock_code", F.lit(None)),
        lambda df: df.withColumn("close_price", F.col("close_price") * 10**9),
    ],
    ids=["repeated key", "null day", "null code", "overflow"],
)
def test_failed_publish_preserves_previous_version(spark, store, spoil):
    store.prices.publish(bars(spark, A=[1]))
    with pytest.raises(PySparkException):
        store.prices.publish(spoil(bars(spark, A=[2])))
    assert closes(store) == [("A", 1)]
    assert spark.sql("SHOW TABLES LIKE 'trendmill_draft_*'").isEmpty()

    store.prices.publish(bars(spark, A=[3]))
    assert closes(store) == [("A", 3)]


def test_publish_supports_full_date_range(spark, store):
    dates = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    df = make_df(
        spark, [{"stock_code": "A", "trade_date": day} for day in dates], DAILY_PRICE
    )
    assert column(store.prices.publish(df).rows, "trade_date") == dates


def test_read_ignores_uncommitted_version(spark, store):
    store.prices.publish(bars(spark, A=[1]))
    uncommitted_dir = Path(store.prices.location, "v000000002")
    uncommitted_dir.mkdir()
    # Simulate a partial file left by a crashed writer.
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert closes(store) == [("A", 1)]


def test_reader_keeps_snapshot_after_new_version_is_published(spark, store):
    snapshot_df = store.prices.publish(bars(spark, A=[1])).rows
    store.prices.publish(snapshot_df.withColumn("close_price", F.lit(2)))
    assert collect_sorted_tuples(snapshot_df, "close_price") == [(1,)]
    assert closes(store) == [("A", 2)]


def test_merge_rewrites_only_affected_buckets(spark, store):
    history_df = bars(spark, **{code: [1] for code in "ABCDEFGHIJKL"})
    publish_history(PriceStore(spark, store.location, buckets=4).prices, history_df)
    for code, close in [("A", 2), ("B", 3), ("A", 4), ("NEW", 5)]:
        assert merge_bars(store.prices, bars(spark, **{code: [close]})).written == 1
        version_dir = Path(store.prices.location, store.prices.manifest().folder)
        assert len(list(version_dir.glob("month*/bucket*"))) == 1
    expected = [("A", 4), ("B", 3), *((code, 1) for code in "CDEFGHIJKL"), ("NEW", 5)]
    assert closes(store) == expected

    PriceStore(spark, store.location, buckets=3).prices.publish(store.prices.read())
    assert {partition.bucket for partition in store.prices.manifest().parts} == {
        0,
        1,
        2,
    }
    assert closes(store) == expected

    store.create(replace=True)
    assert closes(store) == []


def test_oversized_partitions_are_split_across_write_tasks(spark, store, monkeypatch):
    monkeypatch.setattr(catalog, "BUCKET_BYTES", 16)
    history_df = bars(spark, **{code: [1] for code in "ABCDEFGHIJKL"})
    PriceStore(spark, store.location, buckets=2).prices.publish(history_df)
    assert (
        len(store.prices.read().inputFiles()) > len(store.prices.manifest().parts) == 2
    )
    assert closes(store) == [(code, 1) for code in "ABCDEFGHIJKL"]
    attached_df = store.prices.attach(f"prices_{uuid.uuid4().hex}")
    assert collect_sorted_tuples(
        attached_df.filter("stock_code = 'C'"), "stock_code"
    ) == [("C",)]


def test_migrate_validates_all_exports_first_and_preserves_values(
    spark, awkward_dir, store
):
    prices_df = with_moving_averages(bars(spark, A=[1, 2])).withColumn("ma5", F.lit(7))
    legacy_df = prices_df.withColumnsRenamed(PRICE_COLUMN_MAP)
    constituents_df = read_table(spark, awkward_dir, "constituents").withColumnsRenamed(
        CONSTITUENT_COLUMN_MAP
    )
    exports = {
        "good": legacy_df,
        "cut": legacy_df.drop("MA60"),
        "members": constituents_df,
    }
    valid_path, missing_column_path, constituents_path = map(store.path, exports)
    for name, df in exports.items():
        df.write.parquet(store.path(name))
    with pytest.raises(ValueError, match="missing: MA60"):
        migrate(store, [valid_path, missing_column_path])
    with pytest.raises(PySparkException, match="repeated key"):
        migrate(store, [valid_path], [constituents_path, constituents_path])
    assert not store.prices.exists()
    for _ in range(2):
        report = migrate(store, [valid_path], [constituents_path])
        assert report == {
            "prices": (2, 2),
            "constituents": (constituents_df.count(),) * 2,
        }
    assert collect_sorted_tuples(
        store.prices.read(), *prices_df.columns
    ) == collect_sorted_tuples(prices_df)


def test_clustered_table_prunes_buckets_and_avoids_shuffle(spark, sample_dir, tmp_path):
    history_df = read_table(spark, sample_dir, "daily_price")
    table_name = f"t{uuid.uuid4().hex}"
    write_clustered(
        history_df, f"{table_name}_as_written", str(tmp_path / "table"), buckets=16
    )
    register_clustered_table(spark, table_name, str(tmp_path / "table"))
    assert read_symbol(spark, table_name, "unknown").isEmpty()
    assert "Exchange" not in get_physical_plan(with_ma20(spark.table(table_name)))

    code, bucket_file = (
        spark.table(table_name).select("stock_code", F.input_file_name()).first()
    )
    for file in (tmp_path / "table").glob("*.parquet"):
        if not bucket_file.endswith(file.name):
            # Corrupt the other buckets so the read fails unless they are pruned.
            file.write_bytes(b"damaged")
    expected = (
        history_df.filter(history_df.stock_code == code).orderBy("trade_date").collect()
    )
    assert read_symbol(spark, table_name, code).collect() == expected


def test_staged_bars_round_trip_through_csv(spark, awkward_dir, tmp_path):
    staged_df = read_table(spark, awkward_dir, "staged_bars")
    paths = [str(tmp_path / name) for name in ("early", "late")]
    write_staged_files(staged_df.filter("batch_id < 3"), paths[0])
    write_staged_files(staged_df.filter("batch_id >= 3"), paths[1])
    assert collect_sorted_tuples(
        read_staged_files(spark, *paths)
    ) == collect_sorted_tuples(staged_df)


@pytest.fixture
def url():
    """Return a JDBC URL for Spark's bundled Derby, which runs in the test JVM and opens no port."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_jdbc_upsert_overwrites_with_nulls_and_preserves_trends(spark, url):
    write_jdbc(bars(spark, A=[1, 2]).withColumn("trend", F.lit("old")), url, "prices")
    updates_df = bars(spark, A=[None], B=[3]).drop("trend")
    with pytest.raises(PySparkException, match="repeated key"):
        upsert_jdbc(updates_df.union(updates_df), url, "prices", BAR_KEY)
    for _ in range(2):
        upsert_jdbc(updates_df, url, "prices", BAR_KEY)
    stored_df = read_jdbc(spark, url, "prices", DAILY_PRICE)
    expected = [("A", 2, "old"), ("A", None, "old"), ("B", 3, None)]
    assert (
        collect_sorted_tuples(stored_df, "stock_code", "close_price", "trend")
        == expected
    )


def test_prices_round_trip_through_jdbc(spark, sample_dir, url):
    history_df = read_table(spark, sample_dir, "daily_price")
    write_jdbc(history_df, url, "daily_price")
    stored_df = read_jdbc(spark, url, "daily_price", DAILY_PRICE, connections=4)
    assert stored_df.rdd.getNumPartitions() == 4
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(history_df)


def test_jdbc_reads_and_writes_apply_column_mapping(spark, url):
    column_map = EXPORT_COLUMN_MAPS["prices"]
    write_jdbc(bars(spark, A=[1, 2]), url, "legacy", target_names=column_map)
    upsert_jdbc(
        bars(spark, A=[5], B=[3]), url, "legacy", BAR_KEY, target_names=column_map
    )
    assert spark.read.jdbc(url, "legacy").columns == list(column_map.values())[:10]
    stored_df = read_jdbc(spark, url, "legacy", DAILY_PRICE, source_names=column_map)
    assert collect_sorted_tuples(stored_df, "stock_code", "close_price") == [
        ("A", 2),
        ("A", 5),
        ("B", 3),
    ]
