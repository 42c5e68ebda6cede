"""Export store changes incrementally to keep a copy in the legacy layout in sync.

Each export is a new folder containing `prices` and `constituents`, partitioned into
`sync_action=insert` and `sync_action=update`, plus `set_aside` for rows that don't fit the legacy
types. An export is committed once a manifest records its folder and the store versions it covers.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendmill.operators.constraints import Constraint, with_rejection_reason
from trendmill.schemas import TEXT, schema_of
from trendmill.sources.folders import ManifestLog, new_version_folder_name
from trendmill.sources.legacy import EXPORT_COLUMN_MAPS, MAX_TEXT_LENGTHS, legacy_schema
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import read_parquet, rename_columns
from trendmill.sources.versioned import Table

log = logging.getLogger(__name__)

INSERT, UPDATE = "insert", "update"


class Exported(NamedTuple):
    """Counts of inserted, updated and rejected rows for one exported table."""

    inserted: int
    updated: int
    set_aside: int


def export_changes(
    spark: SparkSession, store_location: str, location: str
) -> dict[str, Exported]:
    """Export rows added or changed since the last export to `location`, or all on the first run.

    Reads the old and new versions of only the partitions written since that export, so obsolete
    folders must be retained until the next export has run.
    """
    store = PriceStore.open(spark, store_location)
    export_log = ManifestLog(spark, location)
    tables = {"prices": store.prices, "constituents": store.constituents}
    number = export_log.count()
    watermarks = (
        export_log.read(number)["reached"] if number else dict.fromkeys(tables, (0, ""))
    )
    if any(
        tables[name].manifest(version).folder != folder
        for name, (version, folder) in watermarks.items()
    ):
        raise ValueError(f"{location} holds the exports of another store")

    folder = new_version_folder_name(number + 1)
    report = {}
    manifests = {name: table.manifest() for name, table in tables.items()}
    for name, table in tables.items():
        old, new = _versions(
            table, EXPORT_COLUMN_MAPS[name], watermarks[name][0], manifests[name].number
        )
        report[name] = _write(old, new, table.key, f"{location}/{folder}", name)
    watermarks = {
        name: (manifest.number, manifest.folder) for name, manifest in manifests.items()
    }
    export_log.add(number + 1, {"folder": folder, "reached": watermarks})
    log.info("exported to %s: %s", location, report)
    return report


def read_export(
    spark: SparkSession, location: str, table: str, number: int | None = None
) -> DataFrame:
    """Read 'prices' or 'constituents' with `sync_action` from an export (default: the latest)."""
    export_log = ManifestLog(spark, location)
    folder = export_log.read(number or export_log.count())["folder"]
    schema = schema_of(*legacy_schema(table), sync_action=TEXT)
    return read_parquet(spark, f"{location}/{folder}/{table}", schema)


def _versions(
    table: Table, column_map: Mapping[str, str], from_version: int, to_version: int
) -> list[DataFrame]:
    """Read the changed partitions at both versions, adding a rejection `reason` to invalid rows."""
    constraints = [
        Constraint(name, "too_long", F.length(name) > max_length)
        for name, max_length in MAX_TEXT_LENGTHS.items()
        if name in column_map
    ]
    partitions = table.changed_since(from_version)
    return [
        with_rejection_reason(partitions.read(number).select(*column_map), constraints)
        for number in (from_version, to_version)
    ]


def _find_changed_rows(
    old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return rows that are new or differ in `columns`, with their `sync_action`."""
    values = F.struct(*(name for name in columns if name not in key))
    previous = old.select(
        *key, values.alias("former"), F.isnull("reason").alias("was_exported")
    )
    return (
        new.join(previous, list(key), "left")
        .filter(~values.eqNullSafe(F.col("former")))
        .withColumn(
            "sync_action", F.when(F.col("was_exported"), UPDATE).otherwise(INSERT)
        )
        .drop("former", "was_exported")
    )


def _write(
    old: DataFrame, new: DataFrame, key: Sequence[str], folder: str, table: str
) -> Exported:
    """Write valid and rejected changes without materializing the diff, and return their counts.

    A rejected row can only equal another rejected row, so those rows can be diffed separately.
    """
    column_map = EXPORT_COLUMN_MAPS[table]
    is_valid = F.isnull("reason")
    metrics = Observation()
    counts = (
        F.count_if(is_valid & (F.col("sync_action") == action)).alias(action)
        for action in (INSERT, UPDATE)
    )
    changes = _find_changed_rows(old, new, key, list(column_map))
    changes = changes.observe(metrics, *counts, F.count("reason").alias("set_aside"))
    valid_rows = rename_columns(
        changes.filter(is_valid).select(*column_map, "sync_action"), column_map
    )
    valid_rows.write.partitionBy("sync_action").parquet(f"{folder}/{table}")
    is_rejected = ~is_valid & F.lit(metrics.get["set_aside"] > 0)
    rejected_rows = _find_changed_rows(
        old.filter(is_rejected), new.filter(is_rejected), key, list(column_map)
    )
    rejected_rows.drop("sync_action").write.parquet(f"{folder}/set_aside/{table}")
    return Exported(metrics.get[INSERT], metrics.get[UPDATE], metrics.get["set_aside"])
