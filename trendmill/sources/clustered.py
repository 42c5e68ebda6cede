"""Price history stored as a catalog table, bucketed by symbol and sorted by symbol and date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.functions.series import date_window
from trendmill.operators.keyed import filter_by_symbol
from trendmill.operators.skew import with_running_total
from trendmill.schemas import BAR_KEY
from trendmill.session import get_shuffle_partitions
from trendmill.sources.catalog import quote_sql_literal
from trendmill.sources.folders import Folder

# Sidecar file that records the table's bucket count.
_BUCKET_COUNT_NAME = "_buckets"


def write_clustered(
    bars: DataFrame, table: str, location: str, buckets: int | None = None
) -> None:
    """Create `table` with one sorted file per bucket (default: one bucket per shuffle partition).

    Reading a symbol then opens a single file, and per-symbol windows need no shuffle.
    """
    buckets = buckets or get_shuffle_partitions(bars.sparkSession)
    (
        bars.repartition(buckets, "stock_code")
        .write.bucketBy(buckets, "stock_code")
        .sortBy(*BAR_KEY)
        .saveAsTable(table, format="parquet", path=location)
    )
    Folder(bars.sparkSession, location).add_text(_BUCKET_COUNT_NAME, str(buckets))


def register_clustered_table(spark: SparkSession, table: str, location: str) -> None:
    """Register a history written by another session as `table` in this session's catalog."""
    buckets = int(Folder(spark, location).read_text(_BUCKET_COUNT_NAME))
    spark.sql(f"""
        CREATE TABLE {table} ({spark.read.parquet(location).schema.toDDL()}) USING parquet
        CLUSTERED BY (stock_code) SORTED BY ({", ".join(BAR_KEY)}) INTO {buckets} BUCKETS
        LOCATION {quote_sql_literal(location)}""")


def read_symbol(spark: SparkSession, table: str, code: str) -> DataFrame:
    """Read one symbol's rows, oldest first. They share a bucket, so a single task reads them."""
    return (
        filter_by_symbol(spark.table(table), code)
        .coalesce(1)
        .sortWithinPartitions("trade_date")
    )


def with_positions(bars: DataFrame) -> DataFrame:
    """Add the 1-based row numbers `symbol_pos` and `overall_pos`, ordered by symbol and date."""
    counts = with_running_total(
        bars.groupBy("stock_code").count(), "count", ["stock_code"]
    )
    offsets = counts.select(
        "stock_code", (F.col("running_total") - F.col("count")).alias("_before")
    )
    return (
        bars.withColumn("symbol_pos", F.row_number().over(date_window()).cast("bigint"))
        .join(offsets, "stock_code")
        .withColumn("overall_pos", F.col("_before") + F.col("symbol_pos"))
        .drop("_before")
    )
