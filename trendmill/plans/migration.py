"""Migrate legacy table exports into the store."""

import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators.constraints import find_lossy_casts
from trendmill.operators.keyed import key_checked
from trendmill.plans.upserts import fill_table
from trendmill.schemas import BAR_KEY, STORED_PRICES
from trendmill.sources.legacy import read_legacy_constituents, read_legacy_prices
from trendmill.sources.store import PriceStore
from trendmill.sources.tables import conform_to_schema
from trendmill.sources.versioned import Table

log = logging.getLogger(__name__)


class MigrationCounts(NamedTuple):
    """Counts of rows read from a table's exports and rows in the table after migration."""

    read: int
    stored: int


def audit_price_exports(spark: SparkSession, price_exports: Sequence[str]) -> DataFrame:
    """Return each exported value that casting to the price schema would alter, with its key."""
    exports = (read_legacy_prices(spark, path) for path in price_exports)
    return reduce(
        DataFrame.union,
        (find_lossy_casts(df, STORED_PRICES, BAR_KEY) for df in exports),
    )


def migrate(
    store: PriceStore,
    price_exports: Sequence[str],
    constituent_exports: Sequence[str] = (),
) -> dict[str, MigrationCounts]:
    """Store the exported values unchanged, including averages, and return row counts per table.

    The job fails before writing if any export has a missing column, a null or duplicate key, or a
    lossy cast. Rerunning the migration does not overwrite later corrections.
    """
    exports = {
        "prices": [read_legacy_prices(store.spark, path) for path in price_exports],
        "constituents": [
            read_legacy_constituents(store.spark, path) for path in constituent_exports
        ],
    }
    tables = {"prices": store.prices, "constituents": store.constituents}
    counts = {
        name: _validate_and_count_keys(tables[name], dfs)
        for name, dfs in exports.items()
        if dfs
    }
    for name in counts:
        fill_table(tables[name], *exports[name])
    report = {
        name: MigrationCounts(counts[name], tables[name].manifest().row_count)
        for name in counts
    }
    log.info("migrated into %s: %s", store.location, report)
    return report


def _validate_and_count_keys(table: Table, exports: Sequence[DataFrame]) -> int:
    for export in exports:
        if lossy_cast := find_lossy_casts(export, table.schema, table.key).first():
            key = ", ".join(str(lossy_cast[name]) for name in table.key)
            raise ValueError(
                f"{lossy_cast.column_name} {lossy_cast.export_value} of {key}: {lossy_cast.loss}"
            )
    conformed = (
        conform_to_schema(export, table.schema, table.optional) for export in exports
    )
    return key_checked(reduce(DataFrame.union, conformed), table.key).count()
