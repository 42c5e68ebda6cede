"""Read the input tables from Parquet using their declared schemas."""

import posixpath
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmill import schemas
from trendmill.sources.folders import Folder

INPUT_SCHEMAS = {
    "daily_price": schemas.DAILY_PRICE,
    "price_updates": schemas.PRICE_UPDATES,
    "raw_payload": schemas.RAW_PAYLOAD,
    "staged_bars": schemas.STAGED_BARS,
    "constituents": schemas.CONSTITUENTS,
    "watchlist": schemas.WATCHLIST,
    "analysis_requests": schemas.ANALYSIS_REQUESTS,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's file or folder under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with the given schema."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input table from `path`, failing if it has no data or lacks a required column."""
    return conform_to_schema(
        spark.read.parquet(path), INPUT_SCHEMAS[name], optional=["trend"]
    )


def stream_input(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from a landing folder or a single file."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if Folder(spark, path).is_file():
        # File streams require a folder or a glob, so use a glob that matches only this file.
        folder, file_name = posixpath.split(path)
        return reader.parquet(posixpath.join(folder, f"{{{file_name}}}"))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def resolve_columns(
    df: DataFrame,
    names: Collection[str],
    optional: Collection[str] = (),
    source_names: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Map each requested column that exists in `df` to its quoted SQL identifier.

    Matching is case-insensitive. `source_names` maps requested names to those in `df` where they
    differ. Raise ValueError if a column is missing and not `optional`.
    """
    identifiers = {name.lower(): f"`{name}`" for name in df.columns}
    sources = {name: (source_names or {}).get(name, name) for name in names}
    found = {name: identifiers.get(source.lower()) for name, source in sources.items()}
    if missing := [
        sources[name] for name in sources if not found[name] and name not in optional
    ]:
        raise ValueError(f"required columns are missing: {', '.join(missing)}")
    return {name: column for name, column in found.items() if column}


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    optional: Collection[str] = (),
    source_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the schema's columns via `resolve_columns`; absent optional ones are null."""
    found = resolve_columns(df, schema.names, optional, source_names)
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    return df.selectExpr(
        *(
            f"CAST({found.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in dtypes.items()
        )
    )


def rename_columns(df: DataFrame, target_names: Mapping[str, str] | None) -> DataFrame:
    """Rename the columns listed in `target_names`, leaving the others unchanged."""
    return df.toDF(*((target_names or {}).get(name, name) for name in df.columns))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return conform_to_schema(spark.range(0).filter(F.lit(False)), schema, schema.names)
