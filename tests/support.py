"""Helpers for building small test inputs and comparing results."""

import json
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from trendmill.labels import DOWN, FLAT, UP
from trendmill.schemas import DAILY_PRICE
from trendmill.sources.tables import INPUT_SCHEMAS, table_path

FIRST_DAY = date(2024, 1, 1)
TREND_LABELS = {"U": UP, "D": DOWN, "F": FLAT, "-": None, "?": ""}


def day(offset):
    return FIRST_DAY + timedelta(days=offset)


def to_price(value):
    return None if value is None else Decimal(f"{value:.2f}")


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_bar_rows(code, closes, start=0, **values):
    return [
        {
            "stock_code": code,
            "trade_date": day(n),
            "close_price": to_price(close),
            **values,
        }
        for n, close in enumerate(closes, start)
    ]


def bars(spark, **closes):
    """Create a price history DataFrame from one list of closes per symbol."""
    rows = [
        row for code, series in closes.items() for row in make_bar_rows(code, series)
    ]
    return make_df(spark, rows, DAILY_PRICE)


def make_feed_row(date_text, close="101.00"):
    return [
        date_text,
        "1,200",
        "121,200",
        "100.00",
        "102.00",
        "99.50",
        close,
        "+1.00",
        "34",
    ]


def body(*rows, stat="OK"):
    return json.dumps({"stat": stat, "data": rows})


def make_response(response_id, text, **overrides):
    return {
        "response_id": response_id,
        "load_id": 1,
        "fetched_at": datetime(2024, 2, 1, 9),
        "stock_code": "A",
        "request_date": "20240101",
        "endpoint_rank": 0,
        "http_status": 200,
        "body": text,
        **overrides,
    }


def column(df, name, order_by="trade_date"):
    return [row[name] for row in df.orderBy(order_by).collect()]


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return _sorted_tuples(df.select(*columns or df.columns).toArrow())


def _sorted_tuples(table):
    rows = zip(*(values.to_pylist() for values in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(result_df, statement, data_dir):
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        _sorted_tuples(actual), _sorted_tuples(expected)
    ):
        assert actual_row == tuple(_approx_if_float(value) for value in expected_row)
    assert len(actual) == len(expected)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def unreadable(store, is_spared):
    """Temporarily corrupt partitions not matching `is_spared`, so any job that reads them fails."""
    partitions = (part for part in store.prices.manifest().parts if not is_spared(part))
    folders = (Path(store.prices.location, part.folder) for part in partitions)
    backups = {
        file: file.read_bytes()
        for folder in folders
        for file in folder.glob("*.parquet")
    }
    assert backups
    for file in backups:
        file.write_bytes(b"damaged")
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def get_bucket(store, code):
    (bucket,) = store.prices.holding(code).only_buckets
    return bucket
