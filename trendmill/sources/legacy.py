"""Column mappings and readers for files that use the legacy column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendmill.schemas import (
    CONSTITUENTS,
    MAX_CODE_LENGTH,
    MAX_NAME_LENGTH,
    STORED_PRICES,
    schema_of,
)
from trendmill.sources.tables import resolve_columns

# Store column name -> legacy column name, in legacy column order.
PRICE_COLUMN_MAP = {
    "trade_date": "Date",
    "stock_code": "StockCode",
    "capacity": "Capacity",
    "volume": "Volume",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "price_change": "Change",
    "trade_count": "Transaction",
    "ma5": "MA5",
    "ma10": "MA10",
    "ma20": "MA20",
    "ma60": "MA60",
    "ma120": "MA120",
    "ma240": "MA240",
    "trend": "Trend",
}
CONSTITUENT_COLUMN_MAP = {
    "snapshot_date": "SnapshotDate",
    "stock_code": "StockCode",
    "stock_name": "StockName",
    "source_note": "Source",
}

# Columns exported for each table. The legacy price table has no trend column.
EXPORT_COLUMN_MAPS = {
    "prices": {
        name: legacy for name, legacy in PRICE_COLUMN_MAP.items() if name != "trend"
    },
    "constituents": CONSTITUENT_COLUMN_MAP,
}

# Maximum lengths of the legacy text columns, in code points.
MAX_TEXT_LENGTHS = {
    "stock_code": MAX_CODE_LENGTH,
    "stock_name": MAX_NAME_LENGTH,
    "source_note": MAX_NAME_LENGTH,
}


def legacy_schema(table: str) -> StructType:
    """Return the schema of the legacy 'prices' or 'constituents' table."""
    types = {field.name: field.dataType for field in [*STORED_PRICES, *CONSTITUENTS]}
    return schema_of(
        **{legacy: types[name] for name, legacy in EXPORT_COLUMN_MAPS[table].items()}
    )


def read_legacy_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export of the prices, ignoring column case and order. Trend is optional."""
    return _read(spark, path, PRICE_COLUMN_MAP)


def read_legacy_constituents(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export of the constituent table."""
    return _read(spark, path, CONSTITUENT_COLUMN_MAP)


def _read(spark: SparkSession, path: str, column_map: Mapping[str, str]) -> DataFrame:
    """Read an export and rename its columns to the store's names, without casting."""
    export_df = spark.read.parquet(path, mergeSchema=True)
    resolved = resolve_columns(export_df, column_map, ["trend"], column_map)
    return export_df.selectExpr(
        *(f"{column} AS {name}" for name, column in resolved.items())
    )
