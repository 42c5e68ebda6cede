"""Read and write the price and constituent tables in a SQL database over JDBC.

`options` (user, password, fetchsize, etc.) are passed through to Spark's JDBC data source.
"""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmill.operators.keyed import key_checked
from trendmill.schemas import MAX_CODE_LENGTH
from trendmill.sources.tables import conform_to_schema

DEFAULT_CONNECTIONS = 8


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    date_column: str = "trade_date",
    connections: int = DEFAULT_CONNECTIONS,
    source_names: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Read a table in parallel, partitioned by date range, and conform it to `schema`.

    `source_names` maps schema columns to database columns; see `sources.legacy` for the legacy
    mappings. Matching is case-insensitive. Only `trend` is optional.
    """
    date_column = (source_names or {}).get(date_column, date_column)
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **options)
    min_date, max_date = (
        reader.load().agg(F.min(date_column), F.max(date_column)).first()
    )
    if min_date is not None:
        reader = reader.options(
            partitionColumn=date_column,
            lowerBound=min_date.isoformat(),
            upperBound=max_date.isoformat(),
            numPartitions=connections,
        )
    return conform_to_schema(reader.load(), schema, ["trend"], source_names)


def write_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    connections: int = DEFAULT_CONNECTIONS,
    target_names: Mapping[str, str] | None = None,
    **options: str,
) -> None:
    """Append rows in batches over at most `connections` connections, creating the table if needed.

    `target_names` maps DataFrame columns to database columns. If given, only those are written.
    """
    names = map_target_columns(rows.columns, target_names)
    # Force nullable columns, or Spark may declare them NOT NULL based on this write alone.
    nullable = rows.selectExpr(
        *(f"if(true, {name}, NULL) AS `{names[name]}`" for name in names)
    )
    nullable.write.format("jdbc").mode("append").options(
        url=url,
        dbtable=table,
        numPartitions=connections,
        createTableColumnTypes=f"`{names['stock_code']}` VARCHAR({MAX_CODE_LENGTH})",
        **options,
    ).save()


def upsert_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    connections: int = DEFAULT_CONNECTIONS,
    target_names: Mapping[str, str] | None = None,
    **options: str,
) -> None:
    """Upsert rows by key into an existing table. Columns missing from `rows` are left unchanged.

    Executors load a staging table in parallel, then a single MERGE applies it atomically.
    """
    spark = rows.sparkSession
    staging_table = f"staging_{uuid.uuid4().hex}"
    column_map = map_target_columns(rows.columns, target_names)
    merge_sql = build_merge_statement(spark, url, table, staging_table, column_map, key)
    write_jdbc(rows.limit(0), url, staging_table, connections, column_map, **options)
    try:
        write_jdbc(
            key_checked(rows, key),
            url,
            staging_table,
            connections,
            column_map,
            **options,
        )
        _execute(spark, url, merge_sql, options)
    finally:
        _execute(spark, url, f"DROP TABLE {staging_table}", options)


def map_target_columns(
    columns: Sequence[str], target_names: Mapping[str, str] | None
) -> dict[str, str]:
    """Map each column to be written to its database name, in target column order."""
    column_map = target_names or dict(zip(columns, columns))
    return {name: target for name, target in column_map.items() if name in columns}


def build_merge_statement(
    spark: SparkSession,
    url: str,
    table: str,
    staging_table: str,
    column_map: Mapping[str, str],
    key: Sequence[str],
) -> str:
    """Build a MERGE from the staging table, quoted for the URL's dialect, without connecting."""
    if missing := [name for name in key if name not in column_map]:
        raise ValueError(
            f"the key is not among the written columns: {', '.join(missing)}"
        )
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    columns = {name: quote(target) for name, target in column_map.items()}
    merge_condition = " AND ".join(
        f"t.{columns[name]} = s.{columns[name]}" for name in key
    )
    updates = ", ".join(
        f"{col} = s.{col}" for name, col in columns.items() if name not in key
    )
    values = ", ".join(f"s.{col}" for col in columns.values())
    return (
        f"MERGE INTO {table} t USING {staging_table} s ON ({merge_condition})"
        + (f" WHEN MATCHED THEN UPDATE SET {updates}" if updates else "")
        + f" WHEN NOT MATCHED THEN INSERT ({', '.join(columns.values())}) VALUES ({values})"
        + (";" if url.startswith("jdbc:sqlserver") else "")
    )


def _execute(spark: SparkSession, url: str, sql: str, options: dict[str, str]) -> None:
    jvm_sql = spark._jvm.org.apache.spark.sql
    jdbc_options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
        spark._jvm.PythonUtils.toScalaMap({**options, "url": url, "dbtable": "unused"})
    )
    conn_factory = jvm_sql.jdbc.JdbcDialects.get(url).createConnectionFactory(
        jdbc_options
    )
    with closing(conn_factory.apply(-1)) as conn, closing(
        conn.createStatement()
    ) as statement:
        statement.executeUpdate(sql)
