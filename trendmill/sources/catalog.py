"""Helpers for writing bucketed Parquet files and registering them in the session catalog.

All tables here are external, so dropping one leaves its files in place.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendmill.session import new_table_path
from trendmill.sizing import get_input_sizes
from trendmill.sources.folders import Folder

# Target input size per bucket for a new table. The count is a power of two within these bounds.
BUCKET_BYTES = 1 << 30
MIN_BUCKETS, MAX_BUCKETS = 4, 1024

_DESCRIPTION = "The newest version of a trendmill table"


def quote_sql_literal(text: str) -> str:
    """Escape and quote `text` as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def estimate_bucket_count(rows: DataFrame, at_least: int = MIN_BUCKETS) -> int:
    """Estimate a new table's bucket count from the input size of its initial rows."""
    full_buckets = sum(size or 0 for size in get_input_sizes(rows)) // BUCKET_BYTES
    return min(max(1 << full_buckets.bit_length(), at_least), MAX_BUCKETS)


def save_bucketed(rows: DataFrame, path: str, key: Sequence[str], buckets: int) -> None:
    """Write sorted, bucketed files via a staging table, since Spark only buckets table writes.

    The last two columns must be `month` and `bucket`. Rows are inserted into an empty table
    because `saveAsTable` would make Spark list all the new directories twice.
    """
    spark = rows.sparkSession
    staging_table = f"trendmill_draft_{uuid.uuid4().hex}"
    spark.sql(
        _create_table_sql(
            staging_table, rows.schema.toNullable().toDDL(), key, buckets, path
        )
    )
    try:
        rows.write.insertInto(staging_table)
    finally:
        spark.sql(f"DROP TABLE {staging_table}")


def written_by(rows: DataFrame, column: str, tasks: int) -> DataFrame:
    """Materialize like `written`, in `tasks` buckets by `column` to avoid a later shuffle."""
    spark = rows.sparkSession
    staging_table = f"trendmill_draft_{uuid.uuid4().hex}"
    path = Folder(spark, new_table_path(spark)).address()
    writer = rows.repartition(tasks, column).write.bucketBy(tasks, column)
    try:
        writer.saveAsTable(staging_table, "parquet", path=path, compression="zstd")
        return spark.table(staging_table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging_table}")


def _create_table_sql(
    name: str, columns: str, key: Sequence[str], buckets: int, location: str
) -> str:
    return f"""
        CREATE TABLE {name} ({columns}) USING parquet OPTIONS (compression 'zstd')
        PARTITIONED BY (month, bucket)
        CLUSTERED BY ({key[0]}) SORTED BY ({", ".join(key)}) INTO {buckets} BUCKETS
        LOCATION {quote_sql_literal(location)} COMMENT {quote_sql_literal(_DESCRIPTION)}"""


def define_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    key: Sequence[str],
    buckets: int,
    location: str,
    folders: Mapping[tuple[int, int], str],
) -> None:
    """Create or replace table `name`, registering each folder as a (month, bucket) partition.

    The table is built under a staging name first, so readers never see a mix of two versions.
    Raises ValueError if `name` belongs to an unrelated table or view.
    """
    if spark.catalog.tableExists(name):
        existing_table = spark.catalog.getTable(name)
        if (existing_table.tableType, existing_table.description) != (
            "EXTERNAL",
            _DESCRIPTION,
        ):
            raise ValueError(f"the name {name} is taken by another table or view")
    staging_table = f"{name}_{uuid.uuid4().hex}"
    spark.sql(
        _create_table_sql(
            staging_table,
            f"{schema.toDDL()}, month INT, bucket INT",
            key,
            buckets,
            location,
        )
    )
    partition_specs = " ".join(
        f"PARTITION (month = {month}, bucket = {bucket}) LOCATION {quote_sql_literal(folder)}"
        for (month, bucket), folder in folders.items()
    )
    if partition_specs:
        spark.sql(f"ALTER TABLE {staging_table} ADD {partition_specs}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")
